"""Toxicity of whole texts from subword embeddings and a linear softmax.

A word is the bag of its character n-grams; its vector is the mean of their embeddings, so
that a misspelling never seen in training still shares most of its n-grams with the word it
stands for. A passage of a few words is the mean of its words, and a softmax over two
classes scores it. A text is as toxic as its worst passage, since an insult in a long text
counts as much as in a short one. Embeddings and softmax are trained together in numpy.

Labels belong to whole texts, so training first takes every passage of a toxic text as
toxic, and then, round by round, only those that the model itself finds toxic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratemart.llm.textblocks import Words, blocks, byte_table, mix, text_buffer

TRAINING_TEXTS = 3000  # labelled texts to learn from, chosen by a hash of their id
TRAINING_BYTES = 20_000  # longer texts are scored like all others but not learned from
PASSAGE = 2  # words
BUCKETS = 1 << 17
GRAMS = (3, 4, 5)
DIMENSIONS = 8
ROUNDS, STEPS = 3, 30
RATE, RARE = 0.5, 0.05
MIN_TEXTS = 3  # n-grams of fewer texts say nothing

_FOLD = byte_table(lower=True)
_codes = np.arange(256)
_IS_WORD = ((_codes | 32) >= 97) & ((_codes | 32) <= 122) & (_codes < 128) | (_codes >= 128) | (_codes >= 48) & (_codes <= 57)


@dataclass
class Model:
    """``gram`` is what each n-gram bucket adds to the toxic log-odds of a word that has only it."""

    gram: np.ndarray
    bias: float
    slope: float
    shift: float

    def score(self, logit: np.ndarray) -> np.ndarray:
        """Probability from the log-odds of a text's worst passage."""
        return 1 / (1 + np.exp(-np.clip(self.slope * logit + self.shift, -30, 30)))


def word_grams(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """n-gram buckets of words with a mark before and after each, and each word's first place."""
    size = end - start + 2
    first = np.cumsum(size) - size
    place = np.arange(size.sum()) - np.repeat(first, size)
    last = np.repeat(size, size) - 1
    marked = np.full(len(place) + max(GRAMS), 1, np.uint64)
    inner = (place > 0) & (place < last)
    marked[: len(place)][inner] = _FOLD[data[(np.repeat(start, size) + place - 1)[inner]]]
    grams, owner = [], []
    word = np.repeat(np.arange(len(size)), size)
    for n in GRAMS:
        at = np.flatnonzero(place + n - 1 <= np.maximum(last, 0))
        h = np.full(len(at), n, np.uint64)
        for i in range(n):
            h = h * np.uint64(0x100000001B3) + marked[at + i]
        grams.append((mix(h) >> np.uint64(64 - 17)).astype(np.int32))
        owner.append(word[at])
    grams, owner = np.concatenate(grams), np.concatenate(owner)
    order = np.argsort(owner, kind="stable")
    return grams[order], np.searchsorted(owner[order], np.arange(len(size) + 1))


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return total[first[1:]] - total[first[:-1]]


class Passages:
    """The distinct words of a block of texts, their n-grams, and the passages they form."""

    def __init__(self, column: pa.Array):
        data, at = text_buffer(column)
        words = Words(data, at, _IS_WORD, _FOLD)
        _, where, self.word = np.unique(words.hash, return_index=True, return_inverse=True)
        self.grams, self.first_gram = word_grams(data, words.start[where], words.end[where])
        place = np.arange(len(words)) - words.first[words.doc]
        starts = np.flatnonzero(place % PASSAGE == 0)
        self.first_word = np.append(starts, len(words))
        self.doc = words.doc[starts]
        self.texts = len(at) - 1

    def logits(self, of_gram: np.ndarray, bias: float) -> np.ndarray:
        of_word = _sums(of_gram[self.grams], self.first_gram) / np.maximum(np.diff(self.first_gram), 1)
        return _sums(of_word[self.word], self.first_word) / np.diff(self.first_word) + bias

    def worst(self, logits: np.ndarray, bias: float) -> np.ndarray:
        """The highest log-odds among each text's passages; ``bias`` for a text without words."""
        worst = np.full(self.texts, bias)
        if len(logits):
            first = np.flatnonzero(np.diff(self.doc, prepend=-1))
            worst[self.doc[first]] = np.maximum.reduceat(logits, first)
        return worst


def train(texts: pa.Array, toxic: np.ndarray) -> Model:
    """Fit embeddings and softmax to whole texts labelled toxic (1) or not (0)."""
    if not len(texts) or toxic.min() == toxic.max():
        share = float(toxic.mean()) if len(texts) else 0.0
        return Model(np.zeros(BUCKETS, np.float32), 0.0, 0.0, 30.0 if share > 0.5 else -30.0)
    own = Passages(texts)
    active = np.flatnonzero(_texts_with(own) >= MIN_TEXTS)
    to_active = np.full(BUCKETS, len(active))
    to_active[active] = np.arange(len(active))
    rng = np.random.default_rng(7)
    embedding = rng.normal(0, 0.01, (len(active) + 1, DIMENSIONS))
    softmax = rng.normal(0, 0.5, (2, DIMENSIONS))
    bias = np.zeros(2)
    rows = np.arange(len(own.doc))
    positive = toxic[own.doc] == 1
    for _ in range(ROUNDS):
        part = _Part(own, rows, to_active)
        label = positive[rows].astype(np.float64)
        weight = np.where(label == 1, 0.5 / max(label.sum(), 1), 0.5 / max((1 - label).sum(), 1))
        for _ in range(STEPS):
            side = softmax[1] - softmax[0]
            odds = part.means(embedding @ side) + bias[1] - bias[0]
            error = weight * (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - label)
            of_gram = part.spread(error)
            of_gram[-1] = 0  # n-grams of too few texts keep their place near zero
            # Steps of like size for all n-grams that matter, and small ones for rare n-grams.
            step = of_gram / (np.abs(of_gram) + RARE * np.abs(of_gram).max() + 1e-12)
            to_side = (of_gram @ embedding) / (np.linalg.norm(of_gram) * np.linalg.norm(embedding) + 1e-12)
            embedding -= RATE * step[:, None] * side
            softmax -= RATE * np.stack([-to_side, to_side])
            bias -= np.array([-error.sum(), error.sum()])
        gram = np.zeros(BUCKETS, np.float32)
        gram[active] = (embedding @ (softmax[1] - softmax[0]))[:-1]
        base = float(bias[1] - bias[0])
        odds = own.logits(gram, base)
        worst = own.worst(odds, base)
        near_worst = odds >= base + 0.6 * (worst[own.doc] - base)
        positive = near_worst & (toxic[own.doc] == 1)
        rows = np.flatnonzero(near_worst)
    slope, shift = _calibrate(worst, toxic)
    return Model(gram, base, slope, shift)


class _Part:
    """Some of the passages, with means over their n-grams and the way back for the errors."""

    def __init__(self, own: Passages, rows: np.ndarray, to_active: np.ndarray):
        size = np.diff(own.first_word)[rows]
        place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        used, self.word = np.unique(own.word[np.repeat(own.first_word[rows], size) + place], return_inverse=True)
        self.passage, self.size = np.repeat(np.arange(len(rows)), size), size
        grams = np.diff(own.first_gram)[used]
        place = np.arange(grams.sum()) - np.repeat(np.cumsum(grams) - grams, grams)
        self.gram = to_active[own.grams[np.repeat(own.first_gram[used], grams) + place]]
        self.owner, self.grams = np.repeat(np.arange(len(used)), grams), np.maximum(grams, 1)
        self.count = to_active.max() + 1

    def means(self, of_gram: np.ndarray) -> np.ndarray:
        of_word = np.bincount(self.owner, of_gram[self.gram], len(self.grams)) / self.grams
        return np.bincount(self.passage, of_word[self.word], len(self.size)) / self.size

    def spread(self, error: np.ndarray) -> np.ndarray:
        of_word = np.bincount(self.word, (error / self.size)[self.passage], len(self.grams)) / self.grams
        return np.bincount(self.gram, of_word[self.owner], self.count)


def _texts_with(own: Passages) -> np.ndarray:
    """For each n-gram bucket, in how many texts it occurs."""
    counts = np.zeros(BUCKETS, np.int64)
    text_at = own.first_word[np.searchsorted(own.doc, np.arange(own.texts + 1))]
    for text in range(own.texts):
        word = np.unique(own.word[text_at[text] : text_at[text + 1]])
        size = own.first_gram[word + 1] - own.first_gram[word]
        place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        counts[np.unique(own.grams[np.repeat(own.first_gram[word], size) + place])] += 1
    return counts


def _calibrate(logit: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn log-odds of worst passages into probabilities for texts."""
    centre, scale = logit.mean(), logit.std() + 1e-9
    x, w = (logit - centre) / scale, np.zeros(2)
    design = np.stack([x, np.ones_like(x)], 1)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        slope = design.T @ (p - label) + 0.01 * w
        curve = (design * (p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2)
        w -= np.linalg.solve(curve, slope)
    return float(w[0] / scale), float(w[1] - w[0] * centre / scale)


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """Train on at most TRAINING_TEXTS rows of ``docs`` that ``labels`` (doc_id, toxic) marks 0 or 1."""
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    usable = docs.where(F.octet_length("text").between(1, TRAINING_BYTES))
    # Texts are not shuffled: the ids are chosen first, and there are few of them.
    ids = known.join(usable.select("doc_id"), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_TEXTS)
    rows = usable.select("doc_id", "text").join(F.broadcast(ids), "doc_id")
    chosen = rows.orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(TRAINING_TEXTS).toArrow()
    return train(chosen.column("text").combine_chunks(), chosen.column("toxic").to_numpy().astype(np.int64))


def scores(docs: DataFrame, model: Model) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, score (0 to 1) and predicted (1 from 0.5).

    Whole texts are scored. A NULL or empty text, or one without words, gets the score of a
    text in which nothing is toxic. Only the text is looked at.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        quiet = min(model.bias, -10.0)
        for block in blocks(batches):
            own = Passages(block.column("text"))
            score = model.score(own.worst(own.logits(model.gram, model.bias), quiet))
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(score), pa.array((score >= 0.5).astype(np.int32))],
                names=["doc_id", "score", "predicted"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double, predicted int")


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents whose text the model finds toxic; rows without doc_id stay."""
    toxic = scores(docs, fit(docs, labels)).where("predicted = 1").select("doc_id").distinct()
    return docs.join(toxic, "doc_id", "left_anti").select(docs.columns)
