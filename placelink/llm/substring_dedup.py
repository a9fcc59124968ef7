"""Removing passages that repeat word for word across documents, by suffix trees.

Every word starts a suffix of its text. In the tree of all suffixes, a node
that lies ``window`` words deep is a sequence of that many words, and its leaves
are the places where the sequence starts. Where leaves of several documents
meet, all but the first document lose the words. Neighbouring windows overlap,
so a whole repeated passage goes, however long it is.

The tree is never built as a whole. Its leaves, sorted by the hashes of their
first word, first words and whole window, are cut into ranges: short prefixes
where few suffixes share them, longer ones where many do. Each task reads the
subtrees of one range as a stream.

Most suffixes cannot repeat and stay out of the tree. Every window is
represented by the smallest hash among its short word runs, which equal windows
have in common and neighbouring windows mostly share. Only windows whose
representative occurs in several documents become leaves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelink.llm.columns import binary_array, ragged, slices, utf8, words

WINDOW = 13
# Words of the runs that represent a window, and of a suffix's longer prefix.
RUN = 5

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BYTE = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_LEAF = "path long, key long, doc long, known boolean"
# Place in the order of documents for those without an id.
_NO_ID = -(1 << 63)


# ------------------------------------------------------------------ hashes

def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * _ODD
    return h ^ (h >> np.uint64(29))


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of every word, from all of its bytes."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    powers = np.cumprod(np.full(int(lengths.max()), _ODD, np.uint64), dtype=np.uint64)
    total = _BYTE[data[ragged(starts, lengths)]] * powers[ragged(np.zeros(len(starts), np.int64), lengths)]
    return _mix(np.add.reduceat(total, np.cumsum(lengths) - lengths) + lengths.astype(np.uint64))


def _run_hashes(word: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each word on."""
    h = np.zeros(max(len(word) - size + 1, 0), np.uint64)
    for i in range(size):
        h = h * _ODD + word[i:i + len(h)]
    return _mix(h)


def _windows(first: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """First word of every window that lies within one text, and its text."""
    n = np.maximum(np.diff(first) - window + 1, 0)
    return ragged(first[:-1], n), np.repeat(np.arange(len(n)), n)


def _representatives(word: np.ndarray, at: np.ndarray, window: int) -> np.ndarray:
    runs = _run_hashes(word, RUN)
    least = runs[at]
    for i in range(1, window - RUN + 1):
        np.minimum(least, runs[at + i], out=least)
    return least


def _is_listed(row: np.ndarray, key: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Whether each ``key`` is in the list of its ``row``."""
    sizes = lists.value_lengths().fill_null(0).to_numpy()
    of_row = lambda rows, keys: _mix(keys + (rows.astype(np.uint64) + np.uint64(1)) * _ODD)
    listed = np.sort(of_row(np.repeat(np.arange(len(sizes)), sizes), lists.flatten().to_numpy().view(np.uint64)))
    if not len(listed):
        return np.zeros(len(key), bool)
    wanted = of_row(row, key)
    return listed[np.minimum(np.searchsorted(listed, wanted), len(listed) - 1)] == wanted


# ------------------------------------------------------------------ leaves

def _leaves(path: np.ndarray, key: np.ndarray, doc: np.ndarray, all_holders: bool) -> pa.RecordBatch:
    """Rows of one slice, once per key and document.

    Only the first document that has a key needs to be compared with other
    slices. What is known of the others already is passed on under a path of
    its own, so a key that very many documents have does not gather in a task.
    """
    order = np.lexsort((doc, key, path))
    path, key, doc = path[order], key[order], doc[order]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (path[1:] != path[:-1])
    once = new.copy()
    once[1:] |= doc[1:] != doc[:-1]
    path, key, doc, new = path[once], key[once], doc[once], new[once]
    known = ~new
    spread = np.where(new, path, _mix(key + doc.view(np.uint64) * _ODD))
    if all_holders:
        known[:-1] |= known[1:]
    return pa.RecordBatch.from_arrays(
        [pa.array(spread.view(np.int64)), pa.array(key.view(np.int64)), pa.array(doc), pa.array(known)],
        ["path", "key", "doc", "known"])


def _by_texts(f: Callable) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Apply ``f`` to each slice's batch, bytes, words and word hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                data, offsets = utf8(part.column("text"))
                starts, ends, first = words(data, offsets)
                yield f(part, data, starts, ends, first, _word_hashes(data, starts, ends))
    return run


def _run_leaves(window: int) -> Callable:
    def compute(part, data, starts, ends, first, word):
        at, row = _windows(first, window)
        runs = _representatives(word, at, window)
        return _leaves(runs, runs, part.column("doc").to_numpy()[row], all_holders=True)
    return _by_texts(compute)


def _suffix_leaves(window: int) -> Callable:
    def compute(part, data, starts, ends, first, word):
        at, row = _windows(first, window)
        may_repeat = _is_listed(row, _representatives(word, at, window), part.column("keys"))
        at, row = at[may_repeat], row[may_repeat]
        high = np.uint64(32)
        path = (word[at] >> high << high) | (_run_hashes(word, RUN)[at] >> high)
        return _leaves(path, _run_hashes(word, window)[at], part.column("doc").to_numpy()[row], all_holders=False)
    return _by_texts(compute)


def _shared(all_holders: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Keys that several documents have, with every document or all but the first.

    Leaves come sorted by path, key and document, so those of a node follow
    each other; the node's first leaf is carried over to the next batch.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            path, key, doc = (batch.column(c).to_numpy() for c in ("path", "key", "doc"))
            known = batch.column("known").to_numpy(zero_copy_only=False)
            if held is not None:
                path, key, doc, known = (np.concatenate([[h], v]) for h, v in zip(held, (path, key, doc, known)))
            if not len(key):
                continue
            new = np.ones(len(key), bool)
            new[1:] = (key[1:] != key[:-1]) | (path[1:] != path[:-1])
            node, heads = np.cumsum(new) - 1, np.flatnonzero(new)
            found = known | (doc > doc[heads][node])
            if all_holders:
                found |= np.maximum.reduceat(found, heads)[node] & (doc == doc[heads][node])
            # The first leaf of the last node comes again with the next batch.
            held = path[heads[-1]], key[heads[-1]], doc[heads[-1]], known[heads[-1]]
            yield pa.RecordBatch.from_arrays([pa.array(doc[found]), pa.array(key[found])], ["doc", "key"])
    return run


# --------------------------------------------------------------- DataFrames

def _order(doc_id: str) -> Column:
    return F.coalesce(F.col(doc_id).cast("long"), F.lit(_NO_ID)).alias("doc")


def _keys_by_document(found: DataFrame) -> DataFrame:
    return found.groupBy("doc").agg(F.collect_set("key").alias("keys"))


def repeated_windows(texts: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document (``doc``) the hashes of its windows that start in an earlier one too (``keys``).

    ``texts`` has the columns ``doc`` (a long, never null) and ``text``.
    """
    runs = (texts.mapInArrow(_run_leaves(window), _LEAF).repartition("path")
            .sortWithinPartitions("path", "key", "doc").mapInArrow(_shared(True), "doc long, key long"))
    suffixes = texts.join(_keys_by_document(runs), "doc").mapInArrow(_suffix_leaves(window), _LEAF)
    repeated = (suffixes.repartitionByRange("path", "key").sortWithinPartitions("path", "key", "doc")
                .mapInArrow(_shared(False), "doc long, key long"))
    return _keys_by_document(repeated)


def _cut(window: int) -> Callable:
    def compute(part, data, starts, ends, first, word):
        at, row = _windows(first, window)
        gone = at[_is_listed(row, _run_hashes(word, window)[at], part.column("keys"))]
        depth = np.zeros(len(word) + 1, np.int64)
        depth[gone] += 1
        np.add.at(depth, gone + window, -1)
        kept = np.cumsum(depth[:-1]) == 0
        count = np.concatenate([[0], np.cumsum(kept)])[first]

        # Kept words with a space after each, less the last one of a text.
        lengths = ends[kept] - starts[kept] + 1
        last = np.zeros(len(lengths), bool)
        last[count[1:][np.diff(count) > 0] - 1] = True
        place = np.cumsum(lengths) - lengths
        joined = np.append(data, np.uint8(32))[ragged(starts[kept], lengths)]
        joined[place + lengths - 1] = 32
        joined = np.delete(joined, (place + lengths - 1)[last])
        edges = np.concatenate([[0], np.cumsum(lengths - last)])[count]
        return pa.RecordBatch.from_arrays(
            [part.column("doc"), pa.array(np.diff(first)), pa.array(np.diff(first) - np.diff(count)),
             binary_array(joined, edges, pa.string())], ["doc", "n_words", "n_removed", "text"])
    return _by_texts(compute)


def drop_repeated_windows(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          window: int = WINDOW) -> DataFrame:
    """Every document without the words that an earlier one has in the same order.

    Returns ``doc_id`` (long), ``n_words``, ``n_removed`` and ``text``, the kept
    words joined by single spaces, for each row. A word goes if it lies in a
    run of ``window`` words that also starts in a document with a smaller id.
    Words are separated by ASCII white space. Null and empty texts have no
    words. Rows with the same id are one document; rows without an id are the
    first one.
    """
    if window <= RUN:
        raise ValueError(f"a window needs more than {RUN} words")
    texts = docs.select(_order(doc_id), F.col(text).cast("string").alias("text"))
    cut = texts.join(repeated_windows(texts, window), "doc", "left").mapInArrow(
        _cut(window), "doc long, n_words long, n_removed long, text string")
    return cut.select(F.when(F.col("doc") != _NO_ID, F.col("doc")).alias("doc_id"), "n_words", "n_removed", "text")
