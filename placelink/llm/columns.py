"""Arrow helpers shared by the text operators.

Text columns are processed as UTF-8 byte arrays in numpy: a batch is cut into
slices of bounded size, and each slice exposes its bytes and row offsets
without making one Python object per row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Text bytes handled at once. A single longer text is handled whole.
SLICE_BYTES = 4 << 20

# Separators of words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD_SEPARATORS = b" \t\n\x0b\x0c\r"

_TEXT = "__text"
_IS_SEPARATOR = np.zeros(256, bool)
_IS_SEPARATOR[list(WORD_SEPARATORS)] = True


def utf8(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and row offsets of a string array; a null counts as empty."""
    strings = pc.fill_null(strings, "").cast(pa.large_string())
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset:strings.offset + len(strings) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``size`` bytes of text, or one row."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def by_slices(f: Callable[[pa.RecordBatch], pa.RecordBatch], column: str,
              size: int = SLICE_BYTES) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``mapInArrow`` function applying ``f`` to every slice of every batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, column, size):
                yield f(part)
    return run


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions ``starts[i], starts[i]+1, ...`` (``lengths[i]`` of them) for every i, joined."""
    ends = np.cumsum(lengths, dtype=np.int64)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)


def binary_array(data: np.ndarray, offsets: np.ndarray, kind: pa.DataType = pa.large_binary()) -> pa.Array:
    """Binary (or string) array over existing bytes; item i is ``data[offsets[i]:offsets[i+1]]``."""
    width = np.int64 if kind in (pa.large_binary(), pa.large_string()) else np.int32
    return pa.Array.from_buffers(
        kind, len(offsets) - 1,
        [None, pa.py_buffer(np.ascontiguousarray(offsets, width)), pa.py_buffer(np.ascontiguousarray(data))])


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end bytes of every word, and per row the index of its first word.

    A word is a maximal run of bytes other than the six ASCII separators; no
    word spans two rows. The last array has one entry more than there are rows.
    """
    inside = ~_IS_SEPARATOR[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    starts[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def row_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``values[first[i]:first[i+1]]`` for every row i."""
    total = np.concatenate([np.zeros(1, np.int64), np.cumsum(values, dtype=np.int64)])
    return total[first[1:]] - total[first[:-1]]


def add_columns(df: DataFrame, column: str, make: Callable[[], Callable[[pa.Array], list]],
                fields: str, keep: list[str] | None = None, size: int = SLICE_BYTES) -> DataFrame:
    """Append columns computed from a text column in Arrow batches.

    ``make`` is called once per task and returns the function from a slice of
    texts to one array per field of ``fields`` (a DDL string). ``keep`` names
    the input columns to carry along (all by default); an input column with
    the name of a new one is replaced by it. ``size`` bounds the text bytes
    handled at once, and so a task's memory.
    """
    new = StructType.fromDDL(fields)
    names = {f.name.lower() for f in new}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in names]
    rows = df.select(*[F.col(f"`{c}`") for c in kept], F.col(column).cast("string").alias(_TEXT))
    schema = StructType([rows.schema[c] for c in kept] + new.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            for part in slices(batch, _TEXT, size):
                arrays = [part.column(c) for c in kept] + [pa.array(a) for a in compute(part.column(_TEXT))]
                yield pa.RecordBatch.from_arrays(arrays, [f.name for f in schema])

    return rows.mapInArrow(run, schema)
