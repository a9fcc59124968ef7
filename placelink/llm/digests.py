"""Digests of long sequences that are spread over many rows."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

EMPTY_SHA256 = hashlib.sha256(b"").hexdigest()


def joined_sha256(rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column | str, separator: str,
                  name: str = "sha256") -> DataFrame:
    """``keys`` and the SHA-256 (hex) of each group's values in ``order``, joined by ``separator``.

    Rows are sorted by Spark and read as a stream, so a group of any size
    takes no more memory than a batch. A null value counts as empty.
    """
    keys = list(keys)
    ordered = (rows.select(*keys, *order, F.coalesce((F.col(value) if isinstance(value, str) else value).cast("string"), F.lit("")).alias("_value"))
               .repartition(*keys).sortWithinPartitions(*keys, *order).select(*keys, "_value"))
    schema = StructType([ordered.schema[k] for k in keys] + [StructField(name, StringType())])
    between = separator.encode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for *key, value in zip(*[c.to_pylist() for c in batch.columns]):
                if digest is None or key != current:
                    if digest is not None:
                        done.append((*current, digest.hexdigest()))
                    current, digest = key, hashlib.sha256()
                else:
                    digest.update(between)
                digest.update(value.encode())
            yield _batch(done, batch.schema, name)
        if digest is not None:
            yield _batch([(*current, digest.hexdigest())], batch.schema, name)

    return ordered.mapInArrow(run, schema)


def _batch(rows: list[tuple], schema: pa.Schema, name: str) -> pa.RecordBatch:
    """Finished groups, with the key types of the input."""
    columns = list(zip(*rows)) or [()] * len(schema)
    types = [*schema.types[:-1], pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [*schema.names[:-1], name])
