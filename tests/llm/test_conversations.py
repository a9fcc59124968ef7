"""Conversation repair and the prefix trie against brute force. All turns are made up."""

import hashlib
import heapq
import random
from collections import Counter

from placelink.llm.conversation_repair import cheapest_edits, diagnose, fault_counts, plan_repairs, repaired_turns
from placelink.llm.digests import joined_sha256
from placelink.llm.prefix_trie import prefixes, trie_nodes

NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}


def _cheapest(codes):
    """Least (cost, letters) over all edits, by Dijkstra's algorithm."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, letters, at, last = heapq.heappop(heap)
        if at == len(codes) and last in ("", "a"):
            return cost, letters
        if (at, last) in done:
            continue
        done.add((at, last))
        heapq.heappush(heap, (cost + 3, letters + "I", at, NEXT[last]))
        if at < len(codes):
            code, extra = codes[at].lower(), 3 * codes[at].isupper()
            heapq.heappush(heap, (cost + 4, letters + "D", at + 1, last))
            if code != "x":
                heapq.heappush(heap, (cost + 3 + extra, letters + "R", at + 1, NEXT[last]))
                if code == NEXT[last] or (code == "s" and not last):
                    heapq.heappush(heap, (cost + extra, letters + "K", at + 1, code))


def test_edits_equal_a_full_search():
    rng = random.Random(5)
    cases = ["", "x", "s", "a", "A", "o", "su", "ua" * 200, "ua" * 40 + "u" * 9 + "ua" * 40]
    cases += ["".join(rng.choice("suaSUAox" + "ua" * 4) for _ in range(rng.randint(1, 90))) for _ in range(400)]
    for codes in cases:
        assert cheapest_edits(codes) == _cheapest(codes), codes


def test_repaired_conversations(spark):
    rows = [
        (1, 0, "user", "Where is the tram?"), (1, 1, "assistant", "On the left."), (1, 1, "assistant", "On the left."),
        (1, 4, "user", "thanks"), (2, 0, "assistant", " \t "), (3, None, None, None), (3, 1, "system", "Be brief."),
        (3, 2, "user", "Hello!"), (None, 0, "user", "Is anyone here?")]
    turns = diagnose(spark.createDataFrame(
        [(*r, 0, "x") for r in rows], "conv_id long, turn int, role string, text string, number int, fault string"))
    plans = plan_repairs(turns).checkpoint()
    edits = {r["conv_id"]: (r["cost"], r["edits"]) for r in plans.collect()}
    assert edits == {1: (8, "KKDD"), 2: (4, "D"), 3: (7, "DKKI"), None: (3, "KI")}
    fixed = sorted((r["conv_id"] or 0, r["place"], r["role"], r["text"]) for r in repaired_turns(turns, plans).collect())
    assert fixed == [(0, 1, "user", "Is anyone here?"), (0, 2, "assistant", ""), (1, 1, "user", "Where is the tram?"),
                     (1, 2, "assistant", "On the left."), (3, 1, "system", "Be brief."), (3, 2, "user", "Hello!"),
                     (3, 3, "assistant", "")]
    counts = {r["conv_id"]: tuple(r)[1:] for r in fault_counts(turns).collect()}
    assert counts == {1: (2, 0, 1, 1, 1), 2: (0, 1, 0, 0, 0), 3: (0, 1, 0, 0, 1), None: (0, 0, 0, 0, 0)}


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    turns = diagnose(none)
    assert repaired_turns(turns, plan_repairs(turns)).count() == fault_counts(turns).count() == 0
    assert trie_nodes(prefixes(none)).count() == 0


def test_trie_equals_counting_all_prefixes(spark):
    rng = random.Random(8)
    talks = {c: [(rng.choice("ua"), rng.choice(["", "yes", "no", "été"])) for _ in range(rng.randint(1, 6))]
             for c in rng.sample(range(300_000), 300)}
    talks[7] = [("u", "yes")] * 120
    rows = [(c, i, role or None, text or None, 0) for c, talk in talks.items() for i, (role, text) in enumerate(talk)]
    rows.append((None, 0, "u", "left out", 0))
    ids = spark.createDataFrame([(c,) for c in [*talks, 5, 5]], "conv_id long")
    talks[5] = []
    members = prefixes(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth int"), ids)

    groups = {}
    for c, talk in talks.items():
        for d in range(len(talk) + 1):
            groups.setdefault(tuple(talk[:d]), []).append(c)
    children = Counter(p[:-1] for p in groups if p)
    want = set()
    for p, group in groups.items():
        below = [q for q in groups if q[:len(p)] == p]
        want.add((min(group), len(p), min(groups[p[:-1]]) if p else None, len(group), children[p],
                  sum(not children[q] for q in below),
                  sum((len(groups[q]) - 1) * len(q[-1][1]) for q in below if q)))
    got = trie_nodes(members).drop("node").collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_digest_of_joined_values(spark):
    rows = [(k, i, None if i == 3 else f"é{i}") for k in (None, 1, 2) for i in range(11_000 if k == 1 else 4)]
    got = joined_sha256(spark.createDataFrame(rows, "k int, i int, v string").repartition(4), ["k"], ["i"], "v", "\n")
    digest = lambda n: hashlib.sha256("\n".join("" if i == 3 else f"é{i}" for i in range(n)).encode()).hexdigest()
    assert {tuple(r) for r in got.collect()} == {(None, digest(4)), (1, digest(11_000)), (2, digest(4))}
