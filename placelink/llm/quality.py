"""Quality rules with thresholds that adapt to each language and source.

Every text is measured (word length, symbols, repeated lines and phrases,
shouting). Fixed cutoffs would reject whole languages or sources whose normal
texts look unusual, so the limit of each measure comes from the measure's own
distribution: mergeable quantile sketches are built per language and source,
merged upwards for the language and the corpus, and joined back to filter.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelink.llm.columns import add_columns, binary_array, row_sums, utf8, words

COUNTS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "n_lines long, n_upper long, n_marks long")

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_MARK = np.zeros(256, bool)
_MARK[list(b"!\"#$%&()*+/:;<=>?@[\\]^_`{|}~")] = True


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number each key by its distinct value, and count each value."""
    _, place, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return place, counts


def _measure(texts: pa.Array) -> list:
    data, offsets = utf8(texts)
    starts, ends, first = words(data, offsets)
    n_rows, n = len(offsets) - 1, len(starts)
    row = np.repeat(np.arange(n_rows), np.diff(first))
    character = (data & 0xC0) != 0x80
    inside = np.zeros(len(data) + 1, np.int8)
    inside[starts] += 1
    inside[ends] -= 1
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)

    # Words occurring in a window of three that the text holds twice or more.
    lengths = ends - starts
    code = pc.dictionary_encode(binary_array(
        data[inside], np.concatenate([[0], np.cumsum(lengths)]))).indices.to_numpy().astype(np.int64)
    repeated = np.zeros(n, bool)
    head = np.flatnonzero(row[2:] == row[:-2]) if n > 2 else np.zeros(0, np.int64)
    if len(head):
        pair, _ = _distinct(code[head] * (code.max() + 1) + code[head + 1])
        triple, _ = _distinct(pair * (code.max() + 1) + code[head + 2])
        window, count = _distinct(triple * n_rows + row[head])
        again = head[count[window] > 1]
        for k in range(3):
            repeated[again + k] = True

    # Lines with a word that equal an earlier line of the text.
    breaks = np.flatnonzero(data == 10)
    line_start = np.unique(np.concatenate([offsets[:-1][np.diff(offsets) > 0], breaks + 1]))
    line_start = line_start[line_start < len(data)]
    kept = np.concatenate([[0], np.cumsum(data != 10)])
    line_row = np.searchsorted(offsets, line_start, side="right") - 1
    line = pc.dictionary_encode(binary_array(
        data[data != 10], np.append(kept[line_start], kept[-1]))).indices.to_numpy().astype(np.int64)
    worded = np.diff(np.searchsorted(starts, np.append(line_start, len(data)))) > 0
    line, line_row = line[worded], line_row[worded]
    _, once = np.unique(line * max(n_rows, 1) + line_row, return_index=True)
    n_lines = np.bincount(line_row, minlength=n_rows)

    total = lambda mask: row_sums(mask, offsets)
    return [np.diff(first), total(character & inside), total(_SYMBOL[data]),
            n_lines - np.bincount(line_row[once], minlength=n_rows), row_sums(repeated, first),
            n_lines, total(_UPPER[data]), total(_MARK[data])]


def measured(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` plus the counts named in ``COUNTS`` for every whole text.

    A word is a run of characters other than the ASCII separators. A null or
    empty text has zero counts.
    """
    return add_columns(docs, text, lambda: _measure, COUNTS, keep)


# ------------------------------------------------------------------- rules

# Measures with an adaptive upper limit: expression over the counts, and the
# smallest spread the limit allows for, so a group of nearly equal texts
# rejects nothing over a small difference.
MEASURES = {
    "symbols_per_word": ("n_symbols / greatest(n_words, 1)", 0.04),
    "marks_per_word": ("n_marks / greatest(n_words, 1)", 0.1),
    "repeated_lines": ("n_dup_lines / greatest(n_lines, 1)", 0.1),
    "upper_case": ("n_upper / greatest(word_chars, 1)", 0.08),
    "word_length": ("word_chars / greatest(n_words, 1)", 0.5),
}
# A limit lies this many spreads (median less lower quartile) above the median.
SPREADS = 5.0
# A group's limit is at most this many times its language's, which holds back
# sources that are mostly junk.
LOOSEST = 2.0


def _limits(sketches: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    """Merge sketches for each value of ``keys`` and read the limits off them."""
    merged = sketches.groupBy(*keys).agg(*[F.kll_merge_agg_double(m).alias(m) for m in MEASURES])
    at = lambda m, q: F.kll_sketch_get_quantile_double(m, F.lit(q))
    return merged.select(*[F.col(k).alias(f"_{prefix}_{k}") for k in keys], *[
        (at(m, 0.5) + SPREADS * F.greatest(at(m, 0.5) - at(m, 0.25), F.lit(floor))).alias(f"_{prefix}_{m}")
        for m, (_, floor) in MEASURES.items()])


def judged(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
           min_words: int = 50, max_repeated_percent: int = 50, keep: list[str] | None = None) -> DataFrame:
    """``docs`` plus the counts, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than ``min_words`` words, or over
    ``max_repeated_percent`` of the words in repeated three-word windows.
    ``kept``: the base rules hold and every measure is within the limit of the
    document's language and source. The limits come from all documents that
    pass the base rules. Null languages and sources are groups of their own.
    Columns of ``docs`` with the name of a new one are replaced by it.
    """
    counts = [c.split()[0] for c in COUNTS.split(", ")]
    columns = [c for c in (docs.columns if keep is None else keep) if c.lower() not in (*counts, "base_failed", "kept")]
    base = docs.select(*[F.col(f"`{c}`") for c in columns], F.col(text).alias("_body"),
                       F.col(lang).cast("string").alias("_lang"), F.col(source).cast("string").alias("_source"))
    rows = measured(base, "_body", columns + ["_lang", "_source"])
    rows = rows.withColumn("base_failed", (F.col("n_words") < min_words)
                           | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words")))
    sketches = rows.where(~F.col("base_failed")).groupBy("_lang", "_source").agg(
        *[F.kll_sketch_agg_double(F.expr(e).cast("double")).alias(m) for m, (e, _) in MEASURES.items()])
    group, whole = _limits(sketches, ["_lang", "_source"], "g"), _limits(sketches, ["_lang"], "l")
    limits = group.join(whole, F.col("_g__lang").eqNullSafe(F.col("_l__lang")))
    rows = rows.join(limits, F.col("_lang").eqNullSafe(F.col("_g__lang"))
                     & F.col("_source").eqNullSafe(F.col("_g__source")), "left")
    fine = ~F.col("base_failed")
    for m, (e, _) in MEASURES.items():
        fine = fine & (F.expr(e) <= F.least(F.col(f"_g_{m}"), LOOSEST * F.col(f"_l_{m}")))
    return rows.select(*[F.col(f"`{c}`") for c in columns], *counts, "base_failed",
                       F.coalesce(fine, F.lit(False)).alias("kept"))
