"""Removing passages that repeat across documents, by winnowing.

A text is a sequence of short pieces. It is cut at line breaks, after
punctuation and after words with certain last letters, so a passage pasted into
the middle of a sentence soon yields the same pieces as its source; of passages
of 50 words without any punctuation, about one in a hundred is missed. Every
``WINDOW`` neighbouring pieces have a hash, and every ``GROUP`` neighbouring
windows are represented by their smallest hash. Two texts that share a group of windows share its representative, so only
windows near a representative that several documents have are compared. This
extends a match both ways, as far as an earlier document has the same windows.
If the run is long enough, the later document loses it. Every window is compared
with all documents, so neither the document that holds a passage first nor the
number of copies in one text matters.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Ends of pieces: a stop and the blanks after it, or a blank after one of these last letters of a word. About every
# third word ends like that. One set of characters in front lets the search pass over all others fast.
CUT = r"[ \t\n.,;:!?](?:(?<=[nrstNRST][ \t])|(?<=[\n.,;:!?])[\n.,;:!? \t\r\x0b\f]*+)"
# Stops of East Asian scripts, which need no blank. Few texts have them, and looking for them takes long.
WIDE_STOPS = "、。！，：；？"
# The first bytes of their UTF-8 forms. Few texts hold these, and two are found faster than seven stops.
WIDE_BYTES = (b"\xe3\x80", b"\xef\xbc")
# Marks the cuts while a text is split. Unicode keeps this code free of characters; a text that is cut loses it.
_MARK = "\uffff"
# Characters of a repeated run from which it counts as a copied passage (some 25 words).
MIN_CHARACTERS = 150
WINDOW, GROUP = 3, 6


def _document() -> Column:
    """``doc`` out of its two fields. Rows of hashes carry these as plain columns, which are smaller and sort faster."""
    return F.struct("id", "version").alias("doc")


def _pieces(text: str, whole: bool) -> Column:
    """Pieces of a text: ``whole`` ones add up to the text, others lack what the cut matched."""
    has_wide = F.lit(False)
    for first in WIDE_BYTES:
        has_wide = has_wide | F.contains(F.col(text).cast("binary"), F.lit(first))
    has_wide = (F.octet_length(text) > F.length(text)) & has_wide  # plain ASCII texts have none
    split = lambda cut: F.split(F.regexp_replace(text, cut, "$0" + _MARK), _MARK) if whole else F.split(text, cut)
    return F.when(has_wide, split(f"{CUT}|[{WIDE_STOPS}]")).otherwise(split(CUT))


def _with_later(values: str, distance: int, combine: Callable[[Column, Column], Column]) -> Column:
    """Each element combined with the one ``distance`` later, or with null at the end."""
    return F.zip_with(values, F.slice(values, distance + 1, F.greatest(F.size(values), F.lit(1))), combine).alias(values)


def _windows(texts: DataFrame, *others: str) -> DataFrame:
    """``doc``, ``others`` and the hashes of all ``windows`` of three pieces."""
    keys = texts.select("doc", *others, F.transform(
        _pieces("text", whole=False), lambda piece: F.xxhash64(piece)).alias("windows"))
    for _ in range(WINDOW - 1):
        keys = keys.select("doc", *others, _with_later("windows", 1, lambda a, b: F.xxhash64(a, b)))
    return keys


def shared_places(texts: DataFrame) -> DataFrame:
    """Per ``doc`` the windows (``places``, from 0) near a representative that several documents have."""
    least = _windows(texts.where("text != ''")).withColumnRenamed("windows", "least")
    for distance in (1, 2, 2):  # the smallest of 2, 4 and then 6 windows
        least = least.select("doc", _with_later("least", distance, lambda a, b: F.least(a, b)))
    # A representative counts once for all the groups in a row that it stands for.
    new = lambda hash, i: F.when((i == 0) | (F.get("least", i - 1) != hash), F.struct(hash.alias("hash"), i.alias("at")))
    prints = least.select("doc.*", F.inline(F.array_compact(F.transform("least", new))))
    shared = prints.withColumn("holders", F.count("*").over(Window.partitionBy("hash"))).where("holders > 1")
    return shared.groupBy(_document()).agg(F.collect_list("at").alias("starts")).select(
        "doc", F.array_distinct(F.flatten(F.transform(
            "starts", lambda at: F.sequence(at, at + 2 * GROUP - 2)))).alias("places"))


def repeated_runs(texts: DataFrame) -> DataFrame:
    """Runs of pieces that earlier documents have too: ``doc`` and ``runs``.

    ``texts`` has the columns ``doc`` and ``text``; documents are ordered by
    ``doc``. ``runs`` lists the first and last piece (from 0) of each run.
    Every window within a run is in an earlier document.
    """
    near = _windows(texts.join(shared_places(texts), "doc"), "places")
    windows = near.select("doc", F.explode(F.filter("places", lambda at: at < F.size("windows"))).alias("at"),
                          "windows").select("doc.*", F.get("windows", F.col("at")).alias("hash"), "at")
    rank = F.rank().over(Window.partitionBy("hash").orderBy("id", "version"))
    found = windows.withColumn("rank", rank).where("rank > 1").groupBy(_document()).agg(
        F.sort_array(F.collect_list("at")).alias("at"))
    firsts = F.filter("at", lambda s, i: (i == 0) | (F.get("at", i - 1) < s - 1))
    lasts = F.filter("at", lambda s, i: (i == F.size("at") - 1) | (F.get("at", i + 1) > s + 1))
    return found.select("doc", F.zip_with(firsts, lasts, lambda a, b: F.struct(
        a.alias("first"), (b + WINDOW - 1).alias("last"))).alias("runs"))


def drop_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                           min_characters: int = MIN_CHARACTERS) -> DataFrame:
    """``docs`` with passages removed that an earlier document (smaller id) has.

    A passage is a run of whole pieces with at least ``min_characters``, every
    ``WINDOW`` neighbours of which an earlier document has, found if it holds
    ``WINDOW + GROUP - 1`` pieces or is a whole text. The first document keeps
    it. A later copy of a whole text becomes empty; no row is dropped. Null and
    empty texts stay as they are. Rows that are equal in id and text count as
    one document. Rows with a null id come first in the order. All columns are
    kept.
    """
    # The version tells rows of one id apart.
    document = F.struct(F.col(doc_id).alias("id"), F.hash(text).alias("version"))
    texts = docs.select(document.alias("doc"), F.col(text).alias("text"))
    out = texts.join(repeated_runs(texts), "doc", "left")
    out = out.withColumn("pieces", F.when(F.col("runs").isNotNull(), _pieces("text", whole=True)))
    size = lambda r: F.length(F.array_join(F.slice("pieces", r["first"] + 1, r["last"] - r["first"] + 1), ""))
    out = out.withColumn("runs", F.filter("runs", lambda r: size(r) >= min_characters))
    kept = F.filter("pieces", lambda piece, i: ~F.exists("runs", lambda r: i.between(r["first"], r["last"])))
    cut = out.select("doc", F.when(F.size("runs") > 0, F.array_join(kept, "")).otherwise(F.col("text")).alias("text"))
    # The other columns meet the texts again here, so that only one shuffle carries the texts.
    rows = docs.select(document.alias("_doc_"), *[F.col(f"`{c}`") for c in docs.columns if c != text]).alias("rows")
    cut = cut.dropDuplicates(["doc"]).select(F.col("doc").alias("_cut_doc_"), F.col("text").alias("_cut_text_"))
    return rows.join(cut, F.col("_doc_") == F.col("_cut_doc_")).select(
        *[F.col("_cut_text_").alias(c) if c == text else F.col(f"rows.`{c}`") for c in docs.columns])
