"""Near-duplicate documents by SimHash fingerprints.

Each text gets a 64-bit fingerprint of its word shingles. Fingerprints that
differ in at most ``max_bits`` bits are linked, and linked documents form a
group. Links are found by a self-join of the binary trie of all distinct
fingerprints: node pairs are traversed together, the bits in which they
differ add up, and a pair is dropped as soon as they exceed ``max_bits``.

The trie is spread over the cluster by blocks of bits. Of ``max_bits + 2``
equal blocks, two linked fingerprints agree in at least two, so the trie is
laid out once for each pair of blocks with those bits first, where only equal
nodes can pair up. Every subtree below such a prefix is joined on its own.
A subtree with too many fingerprints is split into its node pairs a few
levels further down, until each part is small.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelink.llm.columns import add_columns, utf8, words
from placelink.operators.components import connected_components
from placelink.session import work_root

# Fingerprints of one subtree that are joined in one task.
SUBTREE_ROWS = 50_000
# Trie levels by which a larger subtree is split at a time.
SPLIT_LEVELS = 8
# Shingles whose bits are counted at once.
_CHUNK = 1 << 16
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


# ------------------------------------------------------------ fingerprints

def _fingerprinter(shingle: int, seed: int):
    import xxhash

    hash_bytes = xxhash.xxh64_intdigest

    def compute(texts: pa.Array) -> list:
        data, offsets = utf8(texts)
        data = _LOWER[data]
        starts, ends, first = words(data, offsets)
        # Words of a row joined by single spaces.
        lengths = ends - starts + 1
        place = np.cumsum(lengths) - lengths
        joined = np.full(int(lengths.sum()), 32, np.uint8)
        inside = np.ones(len(joined), bool)
        inside[place + lengths - 1] = False
        mark = np.zeros(len(data) + 1, np.int8)
        np.add.at(mark, starts, 1)
        np.add.at(mark, ends, -1)
        joined[inside] = data[np.cumsum(mark[:-1]).astype(bool)]
        text = joined.tobytes()

        n_words = np.diff(first)
        n_shingles = np.where(n_words > 0, np.maximum(n_words - shingle + 1, 1), 0)
        edges = np.concatenate([[0], np.cumsum(n_shingles)])
        row = np.repeat(np.arange(len(n_words)), n_shingles)
        head = first[:-1][row] + np.arange(len(row)) - edges[:-1][row]
        tail = np.minimum(head + shingle, first[1:][row]) - 1
        begin, end = place[head], place[tail] + lengths[tail] - 1
        counts = np.zeros((len(n_words), 64), np.int64)
        for at in range(0, len(row), _CHUNK):
            part = slice(at, at + _CHUNK)
            h = np.array([hash_bytes(text[b:e], seed) for b, e in zip(begin[part].tolist(), end[part].tolist())],
                         np.uint64)
            bits = np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            rows = row[part]
            heads = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]]))
            counts[rows[heads]] += np.add.reduceat(bits, heads, axis=0, dtype=np.int64)
        majority = 2 * counts > n_shingles[:, None]
        return [np.packbits(majority, axis=1, bitorder="little").reshape(-1).view(np.int64)]
    return compute


def with_fingerprints(docs: DataFrame, text: str = "text", shingle: int = 3, seed: int = 42,
                      keep: list[str] | None = None) -> DataFrame:
    """``docs`` plus the 64-bit ``fingerprint`` (long) of each text.

    ASCII letters are lower-cased; shingles are ``shingle`` consecutive words
    joined by spaces, counted as often as they occur, or the whole word
    sequence of a shorter text. A bit is set if it is set in more than half of
    the shingles' XXH64 values. A text without words (also null) gets 0.
    """
    return add_columns(docs, text, lambda: _fingerprinter(shingle, seed), "fingerprint long", keep)


# -------------------------------------------------------------- trie join

def join_trie(prefix: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of positions whose ``prints`` differ in at most ``max_bits`` bits,
    within runs of equal ``prefix``. Prints must be sorted within each run."""
    edge = np.flatnonzero(np.concatenate([[True], prefix[1:] != prefix[:-1], [True]]))
    # A node is a range of sorted prints; a node pair starts as a subtree with itself.
    a0, a1 = edge[:-1], edge[1:]
    a0, a1 = a0[a1 - a0 > 1], a1[a1 - a0 > 1]
    b0, b1, spent = a0, a1, np.zeros(len(a0), np.int64)
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for level in range(63, -1, -1):
        if not len(a0):
            break
        ones = np.concatenate([[0], np.cumsum((prints >> np.uint64(level)) & np.uint64(1), dtype=np.int64)])
        # Within a node the prints without this bit come first.
        cut_a, cut_b = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
        same = a0 == b0
        children = [(a0, cut_a, b0, cut_b, spent), (cut_a, a1, cut_b, b1, spent),
                    (a0, cut_a, cut_b, b1, spent + 1),
                    (cut_a[~same], a1[~same], b0[~same], cut_b[~same], spent[~same] + 1)]
        a0, a1, b0, b1, spent = (np.concatenate(c) for c in zip(*children))
        alone = (a0 == b0) & (a1 - a0 == 1)
        live = (a1 > a0) & (b1 > b0) & (spent <= max_bits) & ~alone
        a0, a1, b0, b1, spent = (v[live] for v in (a0, a1, b0, b1, spent))
        # A pair of single fingerprints is decided at once.
        leaf = (a1 - a0 == 1) & (b1 - b0 == 1)
        x, y = a0[leaf], b0[leaf]
        near = np.bitwise_count(prints[x] ^ prints[y]) <= max_bits
        left.append(x[near])
        right.append(y[near])
        a0, a1, b0, b1, spent = (v[~leaf] for v in (a0, a1, b0, b1, spent))
    return np.concatenate(left), np.concatenate(right)


def _forest(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest position reachable from each of ``n`` positions."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[left], root[right])
        before = root.copy()
        np.minimum.at(root, root[left], low)
        np.minimum.at(root, root[right], low)
        root = root[root]
        if (root == before).all():
            return root


def _join_subtrees(max_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by subtree and fingerprint; whole subtrees are joined
        together, and each fingerprint is linked to the first one it reaches."""
        rest: list[pa.RecordBatch] = []
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                rest.append(batch)
                if sum(b.num_rows for b in rest) < SUBTREE_ROWS:
                    continue
            if not rest:
                return
            table = pa.Table.from_batches(rest).combine_chunks()
            prefix, prints = (table.column(c).to_numpy() for c in ("subtree", "fingerprint"))
            stop = len(prefix)
            if batch is not None:
                stop = int(np.flatnonzero(np.concatenate([[True], prefix[1:] != prefix[:-1]]))[-1])
                rest = table.slice(stop).to_batches()
                if not stop:
                    continue
            prefix, prints = prefix[:stop], prints[:stop]
            order = np.lexsort((prints.view(np.uint64), prefix))
            prefix, prints = prefix[order], prints[order]
            root = _forest(stop, *join_trie(prefix, prints.view(np.uint64), max_bits))
            linked = np.flatnonzero(root != np.arange(stop))
            yield pa.RecordBatch.from_arrays(
                [pa.array(prints[linked]), pa.array(prints[root[linked]])], ["a", "b"])
            if batch is None:
                return
    return run


def fingerprint_links(prints: DataFrame, max_bits: int = 2, subtree_rows: int = SUBTREE_ROWS) -> DataFrame:
    """Links ``a``, ``b`` between the distinct longs of column ``fingerprint``.

    Not every close pair is returned, but following the links reaches from
    each fingerprint all those that chains of close pairs connect it with.
    """
    blocks = max_bits + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    layouts = list(itertools.combinations(range(blocks), 2))
    bits = lambda block: (1 << edges[block + 1]) - (1 << edges[block])
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    rows = prints.select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(k).alias("layout"),
                 F.col("fingerprint").bitwiseAND(F.lit(signed(bits(i) | bits(j)))).alias("prefix"))
        for k, (i, j) in enumerate(layouts)])).alias("_p"))
    rows = rows.select("_p.layout", F.xxhash64("_p.layout", "_p.prefix").alias("subtree"), "fingerprint")

    # Windows of bits below the prefix, by which subtrees that are too large are split.
    windows = [[(at, min(SPLIT_LEVELS, edges[c + 1] - at)) for c in range(blocks) if c not in pair
                for at in range(edges[c], edges[c + 1], SPLIT_LEVELS)] for pair in layouts]
    near = F.array(*[F.lit(m).cast("long") for m in range(1 << SPLIT_LEVELS) if m.bit_count() <= max_bits])
    for window in itertools.zip_longest(*windows, fillvalue=(0, 0)):
        large = rows.groupBy("subtree").count().where(F.col("count") > subtree_rows).select(
            "subtree", F.lit(True).alias("large"))
        if large.isEmpty():
            break
        of_layout = lambda values: F.element_at(F.array(*[F.lit(v).cast("long") for v in values]), F.col("layout") + 1)
        ones = of_layout([(1 << width) - 1 for _, width in window])
        node = F.expr("shiftrightunsigned(fingerprint, cast(at as int))").bitwiseAND(ones)
        marked = rows.join(large, "subtree", "left")
        split = marked.where("large").withColumn("at", of_layout([at for at, _ in window])).withColumn(
            "node", node).withColumn("other", F.explode(F.filter(near, lambda m: m <= ones)))
        split = split.withColumn("other", F.col("node").bitwiseXOR(F.col("other"))).select(
            "layout", F.xxhash64("subtree", F.least("node", "other"), F.greatest("node", "other")).alias("subtree"),
            "fingerprint")
        rows = marked.where("large is null").select("layout", "subtree", "fingerprint").unionByName(split).checkpoint()
    rows = rows.select("subtree", "fingerprint")
    return (rows.repartition("subtree").sortWithinPartitions("subtree")
            .mapInArrow(_join_subtrees(max_bits), "a long, b long"))


# ------------------------------------------------------------------ groups

def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3,
                          max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id``, the smallest id of
    the document's group, for every document.

    Equal fingerprints are joined first, so copies cost no links. Texts
    without words share fingerprint 0 and are one group. Rows with a null id
    get a fingerprint and count as members, but name no group; a group of
    such rows only has a null ``component_id``.
    """
    prints = with_fingerprints(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")),
                               shingle=shingle, keep=["doc_id"])
    work_root(docs.sparkSession)
    prints = prints.checkpoint()
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    links = fingerprint_links(classes.select("fingerprint"), max_bits)
    groups = connected_components(links, "a", "b", "fingerprint", "_root")
    member = classes.join(groups, "fingerprint", "left").withColumn("_root", F.coalesce("_root", "fingerprint"))
    named = member.groupBy("_root").agg(F.min("first_id").alias("component_id"))
    member = member.join(named, "_root").select("fingerprint", "component_id")
    return prints.join(member, "fingerprint").select("doc_id", "fingerprint", "component_id")
