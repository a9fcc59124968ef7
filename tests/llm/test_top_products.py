"""Top inner products against all products."""

import random

from pyspark.sql import functions as F

from placelink.llm.top_products import top_products


def test_equals_all_products(spark):
    rng = random.Random(5)
    rows = [(i, [rng.randint(-300, 300) >> (i % 5) for _ in range(12)]) for i in range(700)]
    rows += [(700 + i, rows[10][1]) for i in range(40)]  # ties
    rows += [(800, None), (801, [1, None]), (None, [1] * 12), (850, [0] * 12)]
    vectors = spark.createDataFrame(rows, "id long, vector array<long>")
    found = {}
    for r in top_products(vectors, F.col("id") % 50 == 0, "id", "vector", 5).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["id"], r["score"]))
    valid = [(i, v) for i, v in rows if i is not None and v is not None and None not in v]
    assert set(found) == {i for i, _ in valid if i % 50 == 0}
    for q, vector in valid:
        if q % 50 == 0:
            scores = sorted((-sum(a * b for a, b in zip(vector, v)), i) for i, v in valid if i != q)[:5]
            assert sorted(found[q]) == [(n + 1, i, -s) for n, (s, i) in enumerate(scores)]


def test_few_or_no_vectors(spark):
    two = spark.createDataFrame([(0, [2]), (1, [3])], "id long, vector array<long>")
    assert [(r["query_id"], r["id"], r["score"]) for r in top_products(two, F.col("id") == 0, "id", "vector").collect()] == [
        (0, 1, 6)]
    assert top_products(two.limit(0), F.col("id") == 0, "id", "vector").count() == 0
