import datetime as dt
import random

from pyspark.sql import functions as F

from placelink.operators.sequence import hour_bucket, last_marked_before, previous_value


def _rows(seed):
    rng = random.Random(seed)
    t0 = dt.datetime(2025, 1, 1)
    rows = []
    for i in range(600):
        key = 1 if i % 3 else rng.randint(2, 40)  # key 1 holds two thirds of the rows
        rows.append((key, t0 + dt.timedelta(minutes=rng.randint(0, 60 * 48)), f"r{rng.randint(0, 5)}",
                     rng.choice([None, 1.0, 2.0])))
    return rows


def test_previous_value_equals_plain_scan(spark):
    rows = _rows(1)
    df = spark.createDataFrame(rows, "k long, t timestamp_ntz, r string, v double")
    got = previous_value(df, "k", ["t", "r"], "v", hour_bucket("t"), out="p").select("k", "t", "r", "v", "p", "has_previous")
    want = []
    for k in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == k), key=lambda r: (r[1], r[2]))
        for j, r in enumerate(seq):
            want.append((*r, seq[j - 1][3] if j else None, j > 0))
    norm = lambda xs: sorted(xs, key=lambda x: (x[0], x[1], x[2], str(x[3]), str(x[4]), x[5]))
    assert norm([tuple(r) for r in got.collect()]) == norm(want)


def test_last_marked_before_equals_plain_scan(spark):
    rows = _rows(2)
    marked = [(k, t, 0 if r < "r3" else 1, (t, r) if r < "r3" else None) for k, t, r, _ in rows]
    df = spark.createDataFrame(marked, "k long, t timestamp_ntz, kind int, m struct<at:timestamp_ntz,loc:string>")
    got = last_marked_before(df, "k", ["t", "kind", F.col("m.loc").asc_nulls_first()], "m", hour_bucket("t"), out="p")
    got_rows = sorted((r["k"], r["t"], r["kind"], tuple(r["p"]) if r["p"] else None) for r in got.collect()
                      if r["kind"] == 1)
    want = []
    for k, t, kind, m in marked:
        if kind != 1:
            continue
        earlier = [x[3] for x in marked if x[0] == k and x[3] is not None and x[1] <= t]
        want.append((k, t, kind, max(earlier) if earlier else None))
    assert got_rows == sorted(want)
