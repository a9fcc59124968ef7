"""Packing tokenised documents into training sequences of fixed length.

A document longer than a sequence fills whole sequences; what remains of each
document is packed by cutting-stock column generation. A linear program over
the histogram of remainder lengths finds patterns, that is, sets of lengths
that fill a sequence; a knapsack dynamic program prices new patterns. Cutting
a document is allowed at a small extra cost, so lengths without partners do
not waste space. Only the histogram (at most ``CLASSES`` rows) reaches the
driver. Each task then ranks its documents by length class, assigns them to
the rounded patterns, and cuts what is left over.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from placelink.llm.bpe import load_bpe
from placelink.llm.columns import add_columns, binary_array, ragged
from placelink.session import new_run_folder

# Length classes of a sequence: lengths are rounded up to 1/CLASSES of it.
CLASSES = 256
# Extra cost of cutting a document, as a share of the space it takes.
CUT_COST = 0.015
# Tokens that a task packs together.
BLOCK_TOKENS = 4_000_000


# ---------------------------------------------------------------- patterns

def _best_pattern(prices: np.ndarray, sizes: np.ndarray) -> tuple[float, np.ndarray]:
    """Most valuable multiset of classes that fits a sequence (knapsack)."""
    value, choice = np.zeros(CLASSES + 1), np.full(CLASSES + 1, -1)
    fitting = np.searchsorted(sizes, np.arange(CLASSES + 1), side="right")
    for room in range(1, CLASSES + 1):
        value[room] = value[room - 1]
        if n := fitting[room]:
            offers = prices[:n] + value[room - sizes[:n]]
            best = int(offers.argmax())
            if offers[best] > value[room] + 1e-12:
                value[room], choice[room] = offers[best], best
    pattern, room = np.zeros(len(sizes)), CLASSES
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            pattern[choice[room]] += 1
            room -= sizes[choice[room]]
    return float(value[CLASSES]), pattern


def find_patterns(histogram: dict[int, int]) -> list[tuple[dict[int, int], float]]:
    """Patterns (class: count) and how often each is used, for documents whose
    lengths are ``class / CLASSES`` of a sequence.

    Revised simplex method: the first basis cuts every document; each step
    brings in the pattern that saves most at current prices.
    """
    sizes = np.array(sorted(c for c, n in histogram.items() if n > 0), np.int64)
    if not len(sizes):
        return []
    amounts = np.array([histogram[c] for c in sizes], float)
    cut = sizes / CLASSES * (1 + CUT_COST)
    inverse, cost, used = np.eye(len(sizes)), cut.copy(), amounts.copy()
    columns: list[np.ndarray | None] = [None] * len(sizes)
    last, idle = float(cost @ used), 0
    while idle < 2 * len(sizes):  # no gain for so long: as good as optimal
        prices = cost @ inverse
        value, pattern = _best_pattern(prices, sizes)
        again = int((prices - cut).argmax())
        gain_cut = prices[again] - cut[again]
        if max(value - 1, gain_cut) < 1e-7:
            break
        if gain_cut > value - 1:
            pattern, price, column = np.eye(len(sizes))[again], cut[again], None
        else:
            price, column = 1.0, pattern
        step = inverse @ pattern
        ratio = np.where(step > 1e-9, used / np.where(step > 1e-9, step, 1), np.inf)
        out = int(ratio.argmin())
        amount = ratio[out]
        used = np.maximum(used - amount * step, 0)
        used[out] = amount
        row = inverse[out] / step[out]
        inverse -= np.outer(step, row)
        inverse[out] = row
        cost[out], columns[out] = price, column
        now = float(cost @ used)
        idle = idle + 1 if last - now < 1e-6 * last else 0
        last = min(last, now)
    return [({int(c): int(k) for c, k in zip(sizes, column) if k}, float(n))
            for column, n in zip(columns, used) if column is not None and n > 0]


# -------------------------------------------------------------- assignment

def assign(lengths: np.ndarray, patterns: list[tuple[dict[int, int], float]], capacity: int
           ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Pieces of documents of the given token counts, ordered by document and
    start: document, start, length and sequence. Sequences are numbered from 0."""
    whole, rest = lengths // capacity, lengths % capacity
    doc = np.repeat(np.arange(len(lengths)), whole)
    start = ragged(np.zeros(len(lengths), np.int64), whole) * capacity
    pieces = [(doc, start, np.full(len(doc), capacity), np.arange(len(doc)))]
    used = len(doc)

    width = capacity / CLASSES
    size = np.ceil(rest / width).astype(np.int64)
    # Documents by class, longest first within a class.
    order = np.lexsort((-rest, size))
    order = order[size[order] > 0]
    begin = np.searchsorted(size[order], np.arange(CLASSES + 2))
    at, end = begin[:-1].copy(), begin[1:]
    total = sum(sum(p.values()) * n for p, n in patterns)
    for exact in (True, False):  # first by the program's shares, then as often as documents last
        for pattern, often in sorted(patterns, key=lambda p: -p[1]):
            times = min((end[c] - at[c]) // k for c, k in pattern.items())
            if exact:
                times = min(times, int(often * len(order) / total))
            if times <= 0:
                continue
            for c, k in pattern.items():
                doc = order[at[c]:at[c] + k * times]
                at[c] += k * times
                pieces.append((doc, lengths[doc] - rest[doc], rest[doc], used + np.arange(k * times) % times))
            used += times

    # The others are laid end to end and cut. The end is split into powers of
    # two, which need no padding.
    left = np.sort(np.concatenate([order[a:e] for a, e in zip(at, end)]))
    amount = int(rest[left].sum())
    tail, position = amount % capacity, amount - amount % capacity
    bounds = [*range(0, position + 1, capacity)]
    for bit in range(capacity.bit_length(), -1, -1):
        if tail >> bit & 1:
            position += 1 << bit
            bounds.append(position)
    ends = np.cumsum(rest[left])
    cuts = np.unique(np.concatenate([np.array(bounds, np.int64), ends]))
    owner = np.searchsorted(ends, cuts[:-1], side="right")
    if len(owner):
        doc = left[owner]
        pieces.append((doc, lengths[doc] - rest[doc] + cuts[:-1] - (ends - rest[left])[owner], np.diff(cuts),
                       used + np.searchsorted(bounds, cuts[:-1], side="right") - 1))
    doc, start, length, sequence = (np.concatenate(v).astype(np.int64) for v in zip(*pieces))
    order = np.lexsort((start, doc))
    return doc[order], start[order], length[order], sequence[order]


def _packer(patterns, capacity: int, kind: str, columns: list[str]):
    def block(batches: list[pa.RecordBatch], first: int) -> tuple[pa.RecordBatch, int]:
        table = pa.Table.from_batches(batches).combine_chunks()
        ids = table.column("ids").combine_chunks()
        ids = ids.chunk(0) if isinstance(ids, pa.ChunkedArray) else ids
        joined = np.frombuffer(b"".join(ids.to_pylist()), kind).astype("<u4")
        lengths = table.column("n_tokens").to_numpy()
        doc, start, length, sequence = assign(lengths, patterns, capacity)
        # Offset in the sequence: pieces in order of document and start.
        order = np.argsort(sequence, kind="stable")
        before = np.cumsum(length[order]) - length[order]
        heads = np.concatenate([[True], np.diff(sequence[order]) > 0])
        offset = np.empty_like(length)
        offset[order] = before - np.maximum.accumulate(np.where(heads, before, 0))
        # All ids in order of document and start are the input's ids in order.
        tokens = binary_array(joined.view(np.uint8), 4 * np.concatenate([[0], np.cumsum(length)]), pa.binary())
        kept = table.select(columns).take(pa.array(doc)).combine_chunks()
        kept = [c.chunk(0) if c.num_chunks else pa.array([], c.type) for c in kept.columns]
        return pa.RecordBatch.from_arrays(
            [*kept, *(pa.array(v) for v in (start, length, lengths[doc], first + sequence, offset)), tokens],
            [*columns, "start", "length", "doc_tokens", "sequence_id", "offset", "token_ids"]
        ), int(sequence.max(initial=-1)) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 36
        waiting, tokens = [], 0
        for batch in batches:
            sizes = np.cumsum(batch.column("n_tokens").to_numpy())
            at = 0
            while at < batch.num_rows:
                done = sizes[at - 1] if at else 0
                stop = max(at + 1, int(np.searchsorted(sizes, done + BLOCK_TOKENS - tokens, side="right")))
                waiting.append(batch.slice(at, stop - at))
                tokens += int(sizes[stop - 1] - done)
                at = stop
                if tokens >= BLOCK_TOKENS or at < batch.num_rows:
                    packed, n = block(waiting, first)
                    yield packed
                    first, waiting, tokens = first + n, [], 0
        if waiting:
            yield block(waiting, first)[0]
    return run


def tokenised(docs: DataFrame, vocabulary: str, text: str, end_token: int, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``n_tokens`` and ``ids``, the little-endian token ids
    (two bytes each if the vocabulary allows it) with ``end_token`` at the end."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def make():
        bpe = load_bpe(shared.value)
        kind = id_type(bpe.size)

        def compute(texts: pa.Array) -> list:
            tokens, offsets = bpe.encode(texts)
            out = np.full(len(tokens) + len(texts), end_token, kind)
            inside = np.ones(len(out), bool)
            ends = offsets[1:] + np.arange(1, len(texts) + 1)
            inside[ends - 1] = False
            out[inside] = tokens
            ends = np.concatenate([[0], ends])
            return [np.diff(ends), binary_array(out.view(np.uint8), ends * out.itemsize, pa.binary())]
        return compute
    return add_columns(docs, text, make, "n_tokens long, ids binary", keep)


def id_type(vocabulary_size: int) -> str:
    return "<u2" if vocabulary_size <= 1 << 16 else "<u4"


def pack(docs: DataFrame, vocabulary: str, text: str = "text", capacity: int = 2048, end_token: int = 1,
         keep: list[str] | None = None) -> DataFrame:
    """Pack every token of every document into sequences of at most ``capacity``.

    Returns one row per piece of a document: the ``keep`` columns (by default
    all but the text), ``start`` (the document's tokens before the piece),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and
    ``token_ids`` (little-endian unsigned 32-bit). Each document ends with
    ``end_token``; a null text is empty, so it is that one token. Sequences
    shorter than ``capacity`` are to be padded, except those whose length is a
    power of two. ``vocabulary`` is the content of a tokenizer's JSON file.

    The token ids are written once to the shared work folder, then read for the
    histogram and for packing.
    """
    spark = docs.sparkSession
    columns = [c for c in docs.columns if c != text] if keep is None else keep
    taken = {"start", "length", "doc_tokens", "sequence_id", "offset", "token_ids", "n_tokens", "ids"}
    columns = [c for c in columns if c.lower() not in taken]
    folder = posixpath.join(new_run_folder(spark, "tokens"), "ids")
    tokenised(docs, vocabulary, text, end_token, columns).write.parquet(folder)
    tokens = spark.read.parquet(folder)
    size = F.ceil(F.col("n_tokens") % capacity * CLASSES / capacity)
    histogram = {r["size"]: r["count"] for r in tokens.groupBy(size.alias("size")).count().collect() if r["size"]}
    patterns = find_patterns(histogram)
    schema = StructType([tokens.schema[c] for c in columns] + StructType.fromDDL(
        "start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary").fields)
    return tokens.mapInArrow(_packer(patterns, capacity, id_type(load_bpe(vocabulary).size), columns), schema)
