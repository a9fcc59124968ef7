"""Exact top-k search by inner product.

Vectors are processed by descending length. After a rotation (from a singular
value decomposition) the first coordinates hold most of a vector, so a partial
product over them plus the lengths of the two rests bounds the whole product
(Cauchy-Schwarz). Only pairs whose bound reaches a query's k-th best score so
far are multiplied out, in integers.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placelink.session import work_root

# Vectors of a block; a pair of blocks is one unit of work.
BLOCK = 4096
QUERY_BLOCK = 1024
# Candidates compared between two updates of the k-th best scores.
STEP = 512
# Vectors the rotation is fitted on. Any rotation gives exact results.
SAMPLE = 4096


def _blocks(size: int):
    """Pack rows, which come by descending length, into blocks of ``size``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                waiting.append(batch)
                if sum(b.num_rows for b in waiting) < size:
                    continue
            if waiting:
                table = pa.Table.from_batches(waiting)
                whole = table.num_rows if batch is None else table.num_rows // size * size
                for at in range(0, whole, size):
                    yield _block(table.slice(at, min(size, whole - at)))
                waiting = table.slice(whole).to_batches()
    return run


def _block(rows: pa.Table) -> pa.RecordBatch:
    vectors = rows.column("vector").to_pylist()
    width = max(map(len, vectors))
    matrix = np.zeros((len(vectors), width), np.int64)
    for i, v in enumerate(vectors):
        matrix[i, :len(v)] = v
    return pa.RecordBatch.from_arrays(
        [pa.array([v]) for v in (rows.column("id").to_numpy().astype(np.int64).tobytes(), matrix.tobytes(), width,
                                 float(np.sqrt((matrix.astype(float) ** 2).sum(axis=1)).max()))],
        ["ids", "vectors", "width", "longest"])


def _unpack(ids: bytes, vectors: bytes, width: int, d: int) -> tuple[np.ndarray, np.ndarray]:
    own = np.frombuffer(ids, np.int64)
    matrix = np.zeros((len(own), d), np.int64)
    matrix[:, :width] = np.frombuffer(vectors, np.int64).reshape(len(own), width)
    return own, matrix


def best_products(query_ids, queries, ids, vectors, least, k: int, rotation: np.ndarray):
    """The ``k`` best products of each query with ``vectors``: query position, id
    and score. Scores below ``least`` may be left out."""
    d = queries.shape[1]
    turn = np.eye(d)
    n = min(d, len(rotation))
    turn[:n, :n] = rotation[:n, :n] if n == len(rotation) else np.eye(n)
    head = max(1, d // 4)
    q, v = queries @ turn, vectors @ turn
    rest = lambda m: np.sqrt((m[:, head:] ** 2).sum(axis=1))
    q_length, v_length = np.sqrt((q ** 2).sum(axis=1)), np.sqrt((v ** 2).sum(axis=1))
    q_rest, v_rest = rest(q), rest(v)
    order = np.argsort(-v_length, kind="stable")
    least = least.astype(float)
    best = (np.zeros(0, np.int64),) * 3
    for at in range(0, len(order), STEP):
        part = order[at:at + STEP]
        slack = 0.5 + 1e-9 * q_length * v_length[part[0]]  # scores are whole numbers
        alive = np.flatnonzero(q_length * v_length[part[0]] >= least - slack)
        if not len(alive):
            break
        bound = q[alive, :head] @ v[part, :head].T + q_rest[alive, None] * v_rest[part]
        a, b = np.nonzero(bound >= (least - slack)[alive, None])
        a, b = alive[a], part[b]
        other = query_ids[a] != ids[b]
        a, b = a[other], b[other]
        score = np.einsum("ij,ij->i", queries[a], vectors[b])
        row, item, score = (np.concatenate(x) for x in zip(best, (a, ids[b], score)))
        sort = np.lexsort((item, -score, row))
        row, item, score = row[sort], item[sort], score[sort]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        best = tuple(x[place < k] for x in (row, item, score))
        full = best[0][np.arange(len(best[0])) - np.searchsorted(best[0], best[0]) == k - 1]
        last = best[2][np.searchsorted(best[0], full) + k - 1]
        least[full] = np.maximum(least[full], last)
    return best


def _pairs(batches: Iterator[pa.RecordBatch]):
    """Unpack rows that hold a block of queries and a block of candidates."""
    for batch in batches:
        for r in batch.to_pylist():
            d = max(r["q_width"], r["width"])
            query_ids, queries = _unpack(r["q_ids"], r["q_vectors"], r["q_width"], d)
            least = np.frombuffer(r["least"], float) if r["least"] else np.full(len(query_ids), -np.inf)
            yield r, query_ids, queries, *_unpack(r["ids"], r["vectors"], r["width"], d), least


def _search(k: int, rotation: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, query_ids, queries, ids, vectors, least in _pairs(batches):
            row, item, score = best_products(query_ids, queries, ids, vectors, least, k, rotation)
            yield pa.RecordBatch.from_arrays(
                [pa.array(query_ids[row]), pa.array(item), pa.array(score)], ["query_id", "id", "score"])
    return run


def _first_scores(k: int, rotation: np.ndarray, names: list[str]):
    """Add to each block of queries their k-th best scores against one block of
    candidates, and the length a vector needs to reach one of them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for r, query_ids, queries, ids, vectors, least in _pairs(batches):
            row, _, score = best_products(query_ids, queries, ids, vectors, least, k, rotation)
            full = np.flatnonzero(np.bincount(row, minlength=len(query_ids)) == k)
            least[full] = score[np.searchsorted(row, full) + k - 1]
            length = np.sqrt((queries.astype(float) ** 2).sum(axis=1))
            reach = np.where(length > 0, (least - 1) / np.maximum(length, 1e-300), -np.inf).min()
            yield pa.RecordBatch.from_arrays(
                [*(pa.array([r[c]]) for c in names), pa.array([least.tobytes()]), pa.array([float(reach)])],
                [*names, "least", "reach"])
    return run


def top_products(vectors: DataFrame, is_query: Column, vector_id: str, vector: str, k: int = 5) -> DataFrame:
    """The ``k`` other vectors with the highest inner product for each query row.

    ``vector`` holds arrays of whole numbers; shorter arrays count as filled
    up with zeros. Queries are the rows where ``is_query`` holds, candidates
    all rows but those with the query's id. Rows with a null id or vector, or a
    null component, take no part. Ties go to the smaller id. Returns
    ``query_id``, ``rank`` (from 1), ``id`` and ``score``.
    """
    spark = vectors.sparkSession
    work_root(spark)
    rows = vectors.select(F.col(vector_id).cast("long").alias("id"), F.col(vector).cast("array<long>").alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("is_query"))
    rows = rows.where(F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull()))
    rows = rows.withColumn("length", F.sqrt(F.aggregate(
        "vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))))
    sample = [r["vector"] for r in rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").collect()]
    d = max([1, *map(len, sample)])
    whole = np.array([v + [0] * (d - len(v)) for v in sample], float).reshape(-1, d)
    rotation = np.linalg.svd(whole.T @ whole)[0]

    blocks = _by_length(rows, BLOCK).checkpoint()
    queries = _by_length(rows.where("is_query"), QUERY_BLOCK)
    queries = queries.select(*[F.col(c).alias(f"q_{c}") for c in queries.columns]).checkpoint()
    # The longest vectors set the scores that the others must reach.
    longest = blocks.orderBy(F.desc("longest"), "ids").limit(1)
    queries = longest.crossJoin(queries.withColumn("least", F.lit(None).cast("binary"))).mapInArrow(
        _first_scores(k, rotation, queries.columns),
        "q_ids binary, q_vectors binary, q_width long, q_longest double, least binary, reach double").checkpoint()
    # Every block of queries meets the blocks of candidates that are long enough.
    found = blocks.join(queries, F.col("longest") >= F.col("reach")).mapInArrow(
        _search(k, rotation), "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "id", "score")


def _by_length(rows: DataFrame, size: int) -> DataFrame:
    """Blocks of ``size`` vectors of similar length."""
    tasks = max(1, rows.count() // (2 * size))
    return (rows.select("id", "vector", "length").repartitionByRange(F.desc("length"))
            .sortWithinPartitions(F.desc("length"), "id").coalesce(tasks)
            .mapInArrow(_blocks(size), "ids binary, vectors binary, width long, longest double"))
