"""Toxicity classifier: a small convolutional network over hashed words.

Every word is embedded as the sum of hashed vectors of the word and of its
beginnings, so unseen forms of a known word are recognised. Filters of several
widths slide over the words, each keeps its highest response in the text, and
a logistic layer turns these into a score. The network is trained in numpy on
a bounded sample; then a threshold is set for each language, and scores are
rescaled so that the threshold becomes 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelink.llm.columns import add_columns, binary_array, ragged, utf8, words
from placelink.llm.language import LanguageModel, score_texts

BUCKETS = 1 << 15
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 6
# Bytes of the word beginnings that are embedded beside the whole word.
BEGINNINGS = (4, 6)
# Labelled documents of each class that the network is trained on, on average.
DOCUMENTS_PER_CLASS = 4000

_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def _hash(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, seed: int) -> np.ndarray:
    """Bucket of each byte range."""
    place = ragged(starts, lengths)
    within = ragged(np.zeros(len(starts), np.int64), lengths)
    mixed = (data[place].astype(np.uint64) + np.uint64(1)) * _POWERS[within % len(_POWERS)]
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed, dtype=np.uint64)])
    ends = np.cumsum(lengths)
    h = (total[ends] - total[ends - lengths] + np.uint64(seed)) * np.uint64(0x9E3779B97F4A7C15)
    return (h >> np.uint64(40)).astype(np.int64) % BUCKETS


_POWERS = np.cumprod(np.full(64, 0x100000001B3, np.uint64), dtype=np.uint64)


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of the distinct words (one column per feature), the distinct word
    at every place, and the first place of each text."""
    data, offsets = utf8(pc.utf8_lower(texts))
    data = _LETTERS[data]
    starts, ends, first = words(data, offsets)
    lengths = ends - starts
    coded = pc.dictionary_encode(binary_array(
        data[ragged(starts, lengths)], np.concatenate([[0], np.cumsum(lengths)])))
    own, place = utf8(coded.dictionary.cast(pa.large_string(), safe=False))
    sizes = np.diff(place)
    features = [_hash(own, place[:-1], sizes, 1)] + [
        _hash(own, place[:-1], np.minimum(sizes, n), n) for n in BEGINNINGS]
    return np.stack(features, axis=1), coded.indices.to_numpy().astype(np.int64), first


@dataclass
class ToxicityModel:
    """Network weights, and the threshold of each language (and of the rest, ``''``)."""

    embedding: np.ndarray
    filters: list[np.ndarray]  # per width: width x dimensions x filters
    bias: np.ndarray
    output: np.ndarray
    intercept: float
    languages: LanguageModel
    thresholds: dict[str, float] = field(default_factory=dict)

    def _respond(self, features: np.ndarray, word: np.ndarray, first: np.ndarray):
        """Highest response of every filter in each text, and where it is."""
        vectors = self.embedding[features].sum(axis=1)
        n = np.diff(first)
        pooled, places = [], []
        for width, weights in zip(WIDTHS, self.filters):
            response = np.zeros((len(word), FILTERS), np.float32)
            for k in range(width):
                response[:len(word) - k] += (vectors @ weights[k])[word[k:]]
            # A filter that would reach beyond the text does not count.
            size = np.maximum(n - width + 1, 0)
            best = np.zeros((len(n), FILTERS), np.float32)
            at = np.full((len(n), FILTERS), -1)
            some = np.flatnonzero(size)
            if len(some):
                inside = response[ragged(first[:-1][some], size[some])]
                heads = np.cumsum(size[some]) - size[some]
                best[some] = np.maximum.reduceat(inside, heads, axis=0)
                at = (some, inside, heads, size[some])
            pooled.append(best)
            places.append(at)
        return vectors, np.concatenate(pooled, axis=1), places

    def raw_scores(self, texts: pa.Array) -> np.ndarray:
        features, word, first = _words(texts)
        _, pooled, _ = self._respond(features, word, first)
        return _sigmoid(np.maximum(pooled + self.bias, 0) @ self.output + self.intercept)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Score of each text; the threshold of its (predicted) language is at 0.5."""
        raw = self.raw_scores(texts)
        language, _ = score_texts(self.languages, texts)
        limits = np.array([self.thresholds.get(x, self.thresholds.get("", 0.5)) for x in [*self.languages.languages, ""]])
        limit = limits[language]
        return np.where(raw < limit, 0.5 * raw / limit, 0.5 + 0.5 * (raw - limit) / (1 - limit)).astype(float)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(texts: list[str], labels: np.ndarray, languages: LanguageModel, rounds: int = 4, batch: int = 64,
        rate: float = 0.05, seed: int = 7) -> ToxicityModel:
    """Train the network and set the thresholds on a fifth of the texts."""
    rng = np.random.default_rng(seed)
    scale = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    model = ToxicityModel(scale(BUCKETS, DIMENSIONS) * 0.3, [scale(w, DIMENSIONS, FILTERS) for w in WIDTHS],
                          np.zeros(len(WIDTHS) * FILTERS, np.float32), scale(len(WIDTHS) * FILTERS), 0.0, languages)
    labels = np.asarray(labels, np.float32)
    if not len(texts) or labels.min() == labels.max():
        model.output[:] = 0
        model.intercept = -1.0 if not len(texts) or labels.max() == 0 else 1.0
        return model
    order = rng.permutation(len(texts))
    test, learn = order[:len(order) // 5], order[len(order) // 5:]
    squares: dict[str, np.ndarray] = {}

    def move(name: str, value: np.ndarray, gradient: np.ndarray, rows=slice(None)) -> None:
        past = squares.setdefault(name, np.full_like(value, 1e-6))
        past[rows] += gradient ** 2
        value[rows] -= rate * gradient / np.sqrt(past[rows])

    coded = {i: _words(pa.array([texts[i]])) for i in learn}
    # Start from what single words tell: the first dimension holds how far a
    # bucket is over-represented in toxic texts, and the first filter reads it.
    model.embedding[:, 0] = _surplus([coded[i][0] for i in learn], labels[learn])
    model.filters[0][0, :, 0] = np.eye(DIMENSIONS, dtype=np.float32)[0]
    model.output[0] = 1.0
    for _ in range(rounds):
        rng.shuffle(learn)
        for at in range(0, len(learn), batch):
            part = learn[at:at + batch]
            sizes = [len(coded[i][0]) for i in part]
            base = np.cumsum(sizes) - sizes
            features = np.concatenate([coded[i][0] for i in part])
            word = np.concatenate([coded[i][1] + b for i, b in zip(part, base)])
            first = np.concatenate([[0], np.cumsum([len(coded[i][1]) for i in part])])
            vectors, pooled, places = model._respond(features, word, first)
            active = np.maximum(pooled + model.bias, 0)
            error = (_sigmoid(active @ model.output + model.intercept) - labels[part]) / len(part)
            back = np.outer(error, model.output) * (active > 0)
            word_back = np.zeros_like(vectors)
            for w, (width, weights, at_) in enumerate(zip(WIDTHS, model.filters, places)):
                if not isinstance(at_, tuple):
                    continue
                some, inside, heads, size = at_
                change = np.zeros_like(weights)
                for f in range(FILTERS):
                    column = w * FILTERS + f
                    hit = np.flatnonzero(inside[:, f] == np.repeat(pooled[some, column], size))
                    owner = np.searchsorted(heads, hit, side="right") - 1
                    owner, one = np.unique(owner, return_index=True)
                    place = hit[one] - heads[owner] + first[:-1][some][owner]
                    slope = back[some[owner], column]
                    for k in range(width):
                        used = word[place + k]
                        change[k, :, f] = slope @ vectors[used]
                        np.add.at(word_back, used, slope[:, None] * weights[k, :, f])
                move(f"filter{w}", weights, change)
            touched = np.flatnonzero(np.abs(word_back).sum(axis=1))
            rows, place = np.unique(features[touched], return_inverse=True)
            change = np.zeros((len(rows), DIMENSIONS), np.float32)
            np.add.at(change, place.reshape(-1), np.repeat(word_back[touched], features.shape[1], axis=0))
            move("embedding", model.embedding, change, rows)
            move("bias", model.bias, back.sum(axis=0))
            move("output", model.output, active.T @ error)
            model.intercept -= rate * float(error.sum())
    _calibrate(model, [texts[i] for i in test], labels[test])
    return model


def _surplus(features: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Standardised surplus of toxic texts among those with each bucket, from 0 to 2."""
    count = np.zeros((2, BUCKETS))
    for rows, label in zip(features, labels):
        count[int(label), np.unique(rows)] += 1
    expected = count.sum(axis=0) * labels.mean()
    return np.clip((count[1] - expected) / np.sqrt(expected + 1) - 1, 0, 8).astype(np.float32) / 4


def _calibrate(model: ToxicityModel, texts: list[str], labels: np.ndarray) -> None:
    """Threshold of each language with the fewest errors; of several, the middle."""
    array = pa.array(texts, pa.string())
    raw = model.raw_scores(array)
    language, _ = score_texts(model.languages, array)
    for i, name in [(-1, ""), *enumerate(model.languages.languages)]:
        own = np.ones(len(raw), bool) if i < 0 else language == i
        if labels[own].min(initial=1) == labels[own].max(initial=0):
            continue
        order = np.argsort(raw[own])
        score, label = raw[own][order], labels[own][order]
        # Errors if the first i texts count as harmless and the others as toxic.
        errors = np.concatenate([[0], np.cumsum(label)]) + (1 - label).sum() - np.concatenate(
            [[0], np.cumsum(1 - label)])
        cut = np.flatnonzero(errors == errors.min())
        cut = cut[len(cut) // 2]
        low, high = (score[cut - 1] if cut else 0.0), (score[cut] if cut < len(score) else 1.0)
        model.thresholds[name] = float(np.clip((low + high) / 2, 0.02, 0.98))


def draw(labelled: DataFrame, key: str, label: str = "toxic", per_class: int = DOCUMENTS_PER_CLASS) -> DataFrame:
    """About ``per_class`` rows of each label (0 or 1), chosen by a hash of ``key``.

    Labels can be drawn before they meet their texts, so that no text has to move.
    """
    rows = labelled.where(F.col(key).isNotNull() & F.col(label).isin(0, 1))
    sizes = {r["label"]: r["count"] for r in rows.groupBy(F.col(label).cast("int").alias("label")).count().collect()}
    share = F.when(F.col(label) == 1, min(1.0, per_class / sizes.get(1, 1))).otherwise(
        min(1.0, per_class / sizes.get(0, 1)))
    return rows.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) / 1e6 < share)


def train(labelled: DataFrame, languages: LanguageModel, text: str = "text", label: str = "toxic",
          per_class: int = DOCUMENTS_PER_CLASS) -> ToxicityModel:
    """Train on rows with a non-null text and label (0 or 1), about ``per_class``
    of each label. Only this sample is collected."""
    rows = labelled.select(F.col(text).cast("string").alias("text"), F.col(label).cast("int").alias("label"))
    sample = sorted((r["text"], r["label"]) for r in draw(rows, "text", "label", per_class).collect())
    return fit([t for t, _ in sample], np.array([y for _, y in sample]), languages)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text",
                   keep: list[str] | None = None) -> DataFrame:
    """``docs`` plus ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5).

    Only the text is used. Null counts as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        def compute(texts: pa.Array) -> list:
            score = shared.value.scores(pc.fill_null(texts, ""))
            return [score, (score >= 0.5).astype(np.int32)]
        return compute
    return add_columns(docs, text, make, "score double, predicted int", keep)
