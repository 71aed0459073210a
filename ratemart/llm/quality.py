"""Quality of whole texts by a factorisation machine over words, structure and metadata.

The features of a text are its words, hashed into buckets and weighed by their share in the
text, figures about its structure (letters in upper case, symbols, repetition, lines) and
figures stored with it, such as its length. Each feature has a weight and a short vector; a
pair of features counts by the product of their vectors, so that a pair never seen together in
training still has a weight. The sum over all pairs is half of the squared sum of the vectors
less the sum of their squares, which takes time in proportion to the features of a text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratemart.llm.textblocks import Words, blocks, byte_table, mix, text_buffer

TRAINING_TEXTS = 3000  # labelled texts to learn from, chosen by a hash of their id
TRAINING_BYTES = 20_000  # longer texts are scored like all others but not learned from
GOOD = 0.7  # score from which a text counts as good
BUCKETS = 1 << 15
RANK = 4  # length of the vectors
STEPS, PACE, SHRINK = 80, 0.05, 1.0
MIN_TEXTS = 3  # words of fewer texts say nothing

_FOLD, _SAME = byte_table(lower=True), byte_table(lower=False)
_codes = np.arange(256)
_UPPER = (_codes >= 65) & (_codes <= 90)
_LETTER = ((_codes | 32) >= 97) & ((_codes | 32) <= 122)
_DIGIT = (_codes >= 48) & (_codes <= 57)
_IS_WORD = _LETTER | _DIGIT | (_codes >= 128)
_STOP, _CALL = np.isin(_codes, list(b".,;:'\"-()")), np.isin(_codes, list(b"!?"))
_SYMBOL = ~(_IS_WORD | _STOP | _CALL) & (_codes > 32)
_IN_LINE = _codes != 10


def _structure(words: Words, data: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
    """Figures about the structure of each text; 0 for a text without bytes."""
    texts = len(at) - 1

    def per_text(kind: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(kind[data]), at))

    def repeated(hashes: np.ndarray, doc: np.ndarray) -> np.ndarray:
        """Log of how often each text has its words, phrases or lines on average."""
        _, first = np.unique(hashes ^ mix(doc.astype(np.uint64)), return_index=True)
        distinct, count = (np.bincount(d, minlength=texts) for d in (doc[first], doc))
        return np.log(np.maximum(count, 1) / np.maximum(distinct, 1))

    n = np.maximum(np.diff(words.first), 1)
    lines = Words(data, at, _IN_LINE, _SAME)
    phrases, start = words.grams(3)
    return [
        np.log(n),
        per_text(_UPPER) / np.maximum(per_text(_LETTER), 1),
        per_text(_IS_WORD) / n,
        per_text(_DIGIT) / n,
        per_text(_SYMBOL) / n,
        per_text(_STOP) / n,
        per_text(_CALL) / n,
        np.diff(lines.first) / n,
        repeated(words.hash, words.doc),
        repeated(phrases, words.doc[start]),
        repeated(lines.hash, lines.doc),
    ]


class Features:
    """The features of a block of texts: ``value[i]`` of feature ``feature[i]`` in text ``text[i]``.

    The first BUCKETS features are words, the others figures.
    """

    def __init__(self, block: pa.RecordBatch, scale: np.ndarray | None = None):
        data, at = text_buffer(block.column("text"))
        words = Words(data, at, _IS_WORD, _FOLD)
        self.texts, n = len(at) - 1, np.diff(words.first)
        bucket = (words.hash >> np.uint64(49)).astype(np.int64)
        own, count = np.unique(words.doc * BUCKETS + bucket, return_counts=True)
        stored = [np.log1p(np.maximum(c.to_numpy(zero_copy_only=False).astype(float), 0)) for c in block.columns[2:]]
        figures = np.stack([*_structure(words, data, at), *stored])
        if scale is None:
            scale = np.stack([np.nanmean(figures, 1), np.nanstd(figures, 1) + 1e-6], 1) if self.texts else np.ones((len(figures), 2))
        self.scale = np.nan_to_num(scale, nan=1.0)
        figures = np.clip(np.nan_to_num((figures - self.scale[:, :1]) / self.scale[:, 1:]), -4, 4)  # unknown: the mean
        figures[:, n == 0] = 0
        number, text = np.indices(figures.shape)
        self.text = np.concatenate([own // BUCKETS, text.ravel()])
        self.feature = np.concatenate([own % BUCKETS, BUCKETS + number.ravel()])
        self.value = np.concatenate([count / n[own // BUCKETS], figures.ravel()])


@dataclass
class Model:
    """Weight and vector of each feature, and the mean and spread of the figures in training."""

    bias: float
    weight: np.ndarray
    vector: np.ndarray
    scale: np.ndarray

    def sums(self, of: Features) -> tuple[np.ndarray, np.ndarray]:
        """Each text's log-odds of being good, and its sum of vectors."""
        total = np.stack([np.bincount(of.text, v[of.feature] * of.value, of.texts) for v in self.vector])
        single = self.weight[of.feature] * of.value - (self.vector**2).sum(0)[of.feature] * of.value**2 / 2
        return self.bias + np.bincount(of.text, single, of.texts) + (total**2).sum(0) / 2, total

    def score(self, of: Features) -> np.ndarray:
        return _probability(self.sums(of)[0])


def _probability(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def train(texts: pa.RecordBatch, good: np.ndarray) -> Model:
    """Fit a model to texts (doc_id, text and stored figures) labelled good (1) or not (0)."""
    own = Features(texts)
    size = BUCKETS + len(own.scale)
    share = float(np.clip(good.mean(), 0.001, 0.999)) if len(good) else 0.5
    model = Model(np.log(share / (1 - share)), np.zeros(size), np.zeros((RANK, size)), own.scale)
    if 0 < good.sum() < len(good):
        used = np.flatnonzero((np.bincount(own.feature, minlength=size) >= MIN_TEXTS) | (np.arange(size) >= BUCKETS))
        place = np.full(size, -1)
        place[used] = np.arange(len(used))
        known = place[own.feature] >= 0
        own.text, own.feature, own.value = own.text[known], place[own.feature[known]], own.value[known]
        small = _descend(own, good, Model(model.bias, np.zeros(len(used)), np.random.default_rng(7).normal(0, 0.05, (RANK, len(used))), own.scale))
        model.bias, model.weight[used], model.vector[:, used] = small.bias, small.weight, small.vector
    return model


def _descend(own: Features, good: np.ndarray, model: Model) -> Model:
    """Gradient descent on all texts at once, with steps of like size for all features (Adam)."""
    state = np.concatenate([[model.bias], model.weight, model.vector.ravel()])
    mean, spread, features = np.zeros_like(state), np.zeros_like(state), len(model.weight)
    for step in range(1, STEPS + 1):
        model.bias, model.weight, model.vector = state[0], state[1 : 1 + features], state[1 + features :].reshape(RANK, -1)
        odds, total = model.sums(own)
        error = (_probability(odds) - good) / len(good)
        push = error[own.text] * own.value
        square = np.bincount(own.feature, push * own.value, features)
        pairs = [np.bincount(own.feature, t[own.text] * push, features) - v * square for t, v in zip(total, model.vector, strict=True)]
        slope = np.concatenate([[error.sum()], np.bincount(own.feature, push, features), *pairs]) + SHRINK * state / len(good)
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        state = state - PACE * mean / (1 - 0.9**step) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return Model(state[0], state[1 : 1 + features], state[1 + features :].reshape(RANK, -1), model.scale)


def fit(docs: DataFrame, labels: DataFrame, figures: Sequence[str] = ()) -> Model:
    """Train on at most TRAINING_TEXTS rows of ``docs`` that ``labels`` (doc_id, quality) marks 0 or 1.

    ``figures`` are numeric columns of ``docs`` that say something about the text, such as its
    length. Where labels or texts repeat a doc_id, the highest label counts, for each text.
    """
    known = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    usable = docs.where(F.octet_length("text").between(1, TRAINING_BYTES))
    # Texts are not shuffled: the ids are chosen first, and there are few of them.
    chosen = known.join(usable.select("doc_id"), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_TEXTS)
    rows = usable.select("doc_id", "text", *figures).join(F.broadcast(chosen), "doc_id")
    found = rows.orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(TRAINING_TEXTS).toArrow().combine_chunks()
    batches = found.drop_columns("quality").to_batches()
    empty = pa.RecordBatch.from_pylist([], found.drop_columns("quality").schema)
    return train(batches[0] if batches else empty, found.column("quality").to_numpy().astype(np.int64))


def scores(docs: DataFrame, model: Model, figures: Sequence[str] = ()) -> DataFrame:
    """Per row of ``docs`` (doc_id, text and ``figures``): doc_id, score (0 to 1) and predicted
    (1 from GOOD).

    Whole texts are scored. A text that is NULL, empty or without words gets the score of one
    about which nothing is known, a NULL figure counts as the mean.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            score = shared.value.score(Features(block, shared.value.scale))
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(score), pa.array((score >= GOOD).astype(np.int32))],
                names=["doc_id", "score", "predicted"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *figures)
    return rows.mapInArrow(score, "doc_id long, score double, predicted int")
