"""Byte-pair encoding and packing against the tokenizers library."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from placelink.llm.bpe import with_tokens
from placelink.llm.packing import assign, find_patterns, pack

TEXTS = ["Hello  world, it's 2024!\n\n\tdef f(x):", "", None, "É à ß 寿司 🍣 é ​", "a" * 5000, "  ", "<pad></s><s>",
         "don't WON'T \r\n x y", "the the the " * 900, "\x00\x01 end", "Hello  world, it's 2024!\n\n\tdef f(x):"]


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def _expected(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    ids = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS]
    return ids, [tokenizer.decode(i, skip_special_tokens=False) for i in ids]


def _docs(spark):
    # ``token_ids`` and ``length`` clash with names that the operators add.
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, token_ids string, length int")


def test_ids_and_decoded_text_equal_the_library(spark, vocabulary):
    ids, decoded = _expected(vocabulary)
    rows = {r["doc_id"]: r for r in with_tokens(_docs(spark), vocabulary, keep=["doc_id"]).collect()}
    for i in range(len(TEXTS)):
        assert rows[i]["token_ids"] == ids[i], TEXTS[i]
        assert rows[i]["decoded"] == decoded[i], TEXTS[i]


def test_every_token_is_packed_once(spark, vocabulary):
    ids, _ = _expected(vocabulary)
    pieces, room = defaultdict(list), defaultdict(list)
    for r in pack(_docs(spark), vocabulary, capacity=256).collect():
        pieces[r["doc_id"]].append(r)
        room[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, expected in enumerate(ids):
        found, at = sorted(pieces[i], key=lambda r: r["start"]), 0
        for r in found:
            assert r["start"] == at and r["doc_tokens"] == len(expected) + 1
            at += r["length"]
        packed = b"".join(bytes(r["token_ids"]) for r in found)
        assert zlib.crc32(packed) == zlib.crc32(np.array([*expected, 1], "<u4").tobytes())
    for spans in room.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= 256


def test_no_documents(spark, vocabulary):
    assert pack(_docs(spark).limit(0), vocabulary).count() == 0


def test_little_padding():
    lengths = np.random.default_rng(0).integers(1, 2048, 5000)
    sizes, counts = np.unique(np.ceil(lengths * 256 / 2048).astype(int), return_counts=True)
    patterns = find_patterns(dict(zip(sizes.tolist(), counts.tolist())))
    assert patterns and all(sum(size * n for size, n in p.items()) <= 256 for p, _ in patterns)
    assert callable(assign)
