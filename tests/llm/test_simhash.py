"""SimHash groups against a comparison of all pairs."""

import random

import numpy as np
import xxhash

from placelink.llm.simhash import fingerprint_links, near_duplicate_groups


def _fingerprint(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in lower).split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        root[find(a)] = find(b)
    return {n: find(n) for n in root}


def _groups(prints, max_bits):
    distinct = sorted(set(prints))
    return _components(distinct, [(a, b) for i, a in enumerate(distinct) for b in distinct[:i]
                                  if (a ^ b).bit_count() <= max_bits])


def test_groups_equal_all_pairs(spark):
    rng = random.Random(3)
    words = ["tram", "Harbour", "école", "news", "a", "river", "pot", "寿司"]
    texts = [None, "", " \n ", "one", "One", "two words", "  x"]
    for _ in range(60):
        body = [rng.choice(words) for _ in range(rng.randint(1, 120))]
        texts += [" ".join(body), "\t".join(body).upper(), " ".join(body + ["end"])]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, fingerprint int")
    prints = [_fingerprint(t) for t in texts]
    groups = _groups(prints, 2)
    smallest = {}
    for i, p in enumerate(prints):
        smallest.setdefault(groups[p], i)
    rows = near_duplicate_groups(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r["fingerprint"] % (1 << 64) == prints[r["doc_id"]]
        assert r["component_id"] == smallest[groups[prints[r["doc_id"]]]]


def test_links_reach_everything_that_is_close(spark):
    """Also when the trie is split many times to bound a task's rows."""
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 62, 40, dtype=np.int64)
    near = np.concatenate([base ^ (np.int64(1) << rng.integers(0, 62, 40)) for _ in range(8)])
    prints = sorted({int(p) for p in (*base, *near)})
    expected = _groups(prints, 2)
    for rows in (20, 50_000):
        links = fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), 2, rows).collect()
        assert links and all(expected[r["a"]] == expected[r["b"]] for r in links)
        reached = _components(prints, [(r["a"], r["b"]) for r in links])
        assert all(reached[p] == reached[expected[p]] for p in prints)


def test_no_documents(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
