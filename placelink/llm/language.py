"""Language identification by naive Bayes over hashed character n-grams.

A multinomial model is counted from a bounded sample of labelled documents.
The matrix of log-probabilities (one column per language) is broadcast, and
whole texts are scored in numpy: each n-gram picks its row of the matrix.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelink.llm.columns import add_columns, slices, utf8

# Lengths in bytes of the n-grams, and the number of hash buckets they share.
SIZES = (3,)
BUCKETS = 1 << 16
# Labelled documents per language that the model is counted from, on average.
DOCUMENTS_PER_LANGUAGE = 3000
# Text bytes scored at once; scoring needs some 40 times as much memory.
SCORED_BYTES = 1 << 20
# Language of a text that is null or has no letter.
UNDETERMINED = "und"

_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[:128] = 32
_LETTERS[97:123] = np.arange(97, 123)


@dataclass
class LanguageModel:
    """Languages, and the log-probability of each bucket in each language."""

    languages: list[str]
    log_probability: np.ndarray  # languages x buckets
    log_prior: np.ndarray


def _grams(texts: pa.Array):
    """Bucket of every n-gram by its first byte, for each size, and the row offsets."""
    data, offsets = utf8(pc.utf8_lower(texts))
    data = _LETTERS[data].astype(np.uint32)
    value = np.zeros(len(data), np.uint32)
    for size in range(1, max(SIZES) + 1):
        if len(data) < size:
            return
        value = value[:len(data) - size + 1] * np.uint32(0x01000193) + data[size - 1:]
        if size in SIZES:
            mixed = (value ^ (value >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            begin = np.minimum(offsets[:-1], len(value))
            yield (mixed >> np.uint32(16)).astype(np.int32) % BUCKETS, begin, np.clip(
                offsets[1:] - size + 1, begin, None)


def _count(key: tuple, rows: pa.Table) -> pa.Table:
    counts = np.zeros(BUCKETS, np.int64)
    for batch in rows.select(["_body"]).to_batches():
        for part in slices(batch, "_body"):
            for bucket, begin, end in _grams(part.column("_body").cast(pa.string())):
                inside = np.zeros(len(bucket) + 1, np.int64)
                np.add.at(inside, begin, 1)
                np.add.at(inside, end, -1)
                counts += np.bincount(bucket[np.cumsum(inside[:-1]) > 0], minlength=BUCKETS)
    return pa.table({"lang": [key[0].as_py()], "counts": pa.array([counts.tolist()], pa.list_(pa.int64()))})


def train(labelled: DataFrame, text: str = "text", lang: str = "lang",
          per_language: int = DOCUMENTS_PER_LANGUAGE) -> LanguageModel:
    """Count the model from rows with a non-null language and text.

    Languages with more than ``per_language`` rows are sampled down to about
    that many, chosen by a hash of the text's start and length, so the same
    input gives the same model. The model's size depends on the number of
    languages only.
    """
    rows = labelled.select(F.col(lang).cast("string").alias("lang"), F.col(text).cast("string").alias("_body"))
    rows = rows.where("lang is not null and _body is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((0, BUCKETS)), np.zeros(0))
    share = F.create_map(*[F.lit(v) for k, n in sizes.items() for v in (k, min(1.0, per_language / n))])
    draw = F.pmod(F.xxhash64(F.substring("_body", 1, 200), F.length("_body")), F.lit(1_000_000)) / 1e6
    counted = rows.where(draw < F.element_at(share, F.col("lang"))).groupBy("lang").applyInArrow(
        _count, "lang string, counts array<long>").collect()
    counted.sort(key=lambda r: r["lang"])
    counts = np.array([r["counts"] for r in counted], np.float64).reshape(-1, BUCKETS) + 0.5
    prior = np.array([sizes[r["lang"]] for r in counted], np.float64)
    return LanguageModel([r["lang"] for r in counted], np.log(counts / counts.sum(axis=1, keepdims=True)),
                         np.log(prior / prior.sum()))


def score_texts(model: LanguageModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Index of the likeliest language of each text (-1: no letter or no model)
    and its posterior probability."""
    total = np.repeat(model.log_prior[:, None], len(texts), axis=1)
    for bucket, begin, end in _grams(texts):
        for i, column in enumerate(model.log_probability):
            sums = np.concatenate([[0.0], np.cumsum(column[bucket])])
            total[i] += sums[end] - sums[begin]
    data, offsets = utf8(texts)
    lower = data | 32
    latin = np.concatenate([[0], np.cumsum((lower >= 97) & (lower <= 122))])
    known = latin[offsets[1:]] > latin[offsets[:-1]]
    for i in np.flatnonzero(~known & (np.diff(offsets) > 0)):
        known[i] = any(map(str.isalpha, texts[i].as_py()))
    if not len(model.languages):
        return np.full(len(texts), -1), np.zeros(len(texts))
    best = total.argmax(axis=0)
    probability = 1 / np.exp(total - total.max(axis=0)).sum(axis=0)
    return np.where(known, best, -1), np.where(known, probability, 0.0)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` plus ``lang_pred`` and ``score`` (the posterior probability, 0 to 1)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        names = np.array([*shared.value.languages, UNDETERMINED], object)

        def compute(texts: pa.Array) -> list:
            best, probability = score_texts(shared.value, texts)
            return [pa.array(names[best], pa.string()), probability]
        return compute
    return add_columns(docs, text, make, "lang_pred string, score double", keep, SCORED_BYTES)


def held_out(doc_id: str, parts: int, part: int) -> Column:
    """Whether a document belongs to the test part of a split by CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % parts == part, F.lit(False))
