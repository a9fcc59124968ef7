"""Repeated word windows against a comparison of all windows."""

import random
import re

import pytest

from placelink.llm.substring_dedup import drop_repeated_windows

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _expected(rows, window):
    first = {}
    texts = [(i, WORD.findall(t or "")) for i, t in rows]
    order = lambda i: -1 if i is None else i
    for i, words in texts:
        for at in range(len(words) - window + 1):
            key = tuple(words[at:at + window])
            first[key] = min(first.get(key, order(i)), order(i))
    out = []
    for i, words in texts:
        gone = set()
        for at in range(len(words) - window + 1):
            if first[tuple(words[at:at + window])] < order(i):
                gone |= set(range(at, at + window))
        out.append((i, len(words), len(gone), " ".join(w for at, w in enumerate(words) if at not in gone)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("window", [13, 6])
def test_equals_comparing_all_windows(spark, window):
    rng = random.Random(window)
    vocabulary = ["tram", "la", "Été", "寿司", "x" * 300, "a", "b", "c d", "12", "the"]
    passages = [[rng.choice(vocabulary) for _ in range(n)] for n in (5, 6, 7, 12, 13, 14, 30, 80)]
    rows = [(1, None), (2, ""), (3, " \n\t "), (None, " ".join(passages[6])), (4, " ".join(passages[7])),
            (4, " ".join(passages[7])), (4, " ".join(passages[5] + passages[5]))]
    for i in range(5, 400):
        words = [w for _ in range(rng.randint(0, 4)) for w in rng.choice(
            [rng.choice(passages), [rng.choice(vocabulary) + str(rng.random()) for _ in range(rng.randint(1, 30))]])]
        rows.append((i * 7 % 401, rng.choice([" ", "\n", " \t "]).join(words)))
    docs = spark.createDataFrame([(*r, "other", 1) for r in rows], "doc_id int, text string, keys string, doc int")
    got = drop_repeated_windows(docs.repartition(5), window=window).collect()
    assert sorted((tuple(r) for r in got), key=repr) == _expected(rows, window)


def test_a_passage_that_every_document_has(spark):
    passage = " ".join(f"word{i}" for i in range(20))
    docs = spark.range(3000).selectExpr("id as doc_id", f"concat('start', id, ' {passage}') as text")
    got = {r["doc_id"]: r["text"] for r in drop_repeated_windows(docs).collect()}
    assert got.pop(0) == f"start0 {passage}"
    assert got == {i: f"start{i}" for i in range(1, 3000)}


def test_no_documents(spark):
    assert drop_repeated_windows(spark.createDataFrame([], "doc_id long, text string")).count() == 0
