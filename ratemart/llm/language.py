"""Language of whole texts by error-correcting output codes.

Every language has a codeword of bits, chosen far apart. One binary classifier over
character n-grams learns each bit, and a text gets the language whose codeword fits all
their outputs best, each weighted by its loss. A few wrong bits therefore do not change the
answer, and a second codeword that fits about as well marks the text as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratemart.llm.textblocks import blocks, mix, text_buffer

UNDETERMINED = "und"
TEXTS_PER_LANGUAGE = 400  # labelled texts to learn from, chosen by a hash of their id
TRAINING_TEXTS = 40_000  # of all languages together; with many of them, fewer of each
CODE_BITS = 24  # at least; each doubling of the languages takes four bits
FEATURE_BITS = 12
AMBIGUOUS = 0.6  # a score below this marks a text as ambiguous

_codes = np.arange(256)
_ASCII_LETTER = ((_codes | 32) >= 97) & ((_codes | 32) <= 122) & (_codes < 128)
_LETTER = np.where(_ASCII_LETTER, _codes | 32, np.where(_codes >= 128, _codes, 32)).astype(np.int64)  # all else is a gap
_AT = [mix(np.arange(256, dtype=np.uint64), 21 + i)[_LETTER] for i in range(3)]


@dataclass
class Model:
    languages: list[str]
    codes: np.ndarray  # languages x bits, -1 or 1
    weights: np.ndarray  # features x bits
    bias: np.ndarray


def features(column: pa.Array) -> np.ndarray:
    """Per text, the length-normalised square roots of its counts of letter trigrams and pairs."""
    data, at = text_buffer(column)
    found = np.zeros((len(at) - 1, 1 << FEATURE_BITS), np.float32)
    if len(data) > 2:
        pairs = _AT[0][data[:-1]] + _AT[1][data[1:]]
        triples = pairs[:-1] + _AT[2][data[2:]]
        shift = np.uint64(64 - FEATURE_BITS)
        pairs, triples = (pairs >> shift).astype(np.int64), (triples >> shift).astype(np.int64)
        for i, (a, b) in enumerate(zip(at[:-1].tolist(), at[1:].tolist(), strict=True)):
            if b - a > 1:
                found[i] = np.bincount(pairs[a : b - 1], minlength=found.shape[1])
                if b - a > 2:
                    found[i] += np.bincount(triples[a : b - 2], minlength=found.shape[1])
        np.sqrt(found, out=found)
        found /= np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)
    return found


def codewords(languages: int) -> np.ndarray:
    """One codeword of -1 and 1 per language, from many draws the set with the largest least distance."""
    rng, best, most = np.random.default_rng(3), None, -1
    bits = max(CODE_BITS, 4 * languages.bit_length())
    for _ in range(200):
        codes = rng.choice([-1, 1], (languages, bits))
        if languages > 1:
            fixed = np.flatnonzero(np.abs(codes.sum(0)) == languages)
            codes[rng.integers(languages, size=len(fixed)), fixed] *= -1  # each bit must tell some apart
        least = ((bits - codes @ codes.T) // 2 + np.eye(languages, dtype=int) * bits).min()
        if least > most:
            best, most = codes, least
    return best


def train(found: np.ndarray, language: list[str]) -> Model:
    """Fit one logistic classifier per bit of the codewords."""
    languages = sorted(set(language))
    codes = codewords(len(languages)) if languages else np.zeros((0, CODE_BITS))
    weights, bias = np.zeros((found.shape[1], codes.shape[1]), np.float32), np.zeros(codes.shape[1], np.float32)
    if len(languages) > 1:
        which = np.array([languages.index(x) for x in language])
        target = codes[which].astype(np.float32)
        share = (1 / np.bincount(which))[which].astype(np.float32)[:, None] / len(languages)
        pace, pace_bias = np.zeros_like(weights), np.zeros_like(bias)
        for _ in range(150):
            pull = share * target / (1 + np.exp(np.clip(target * (found @ weights + bias), -30, 30)))
            pace = 0.9 * pace + found.T @ pull - 1e-5 * weights
            pace_bias = 0.9 * pace_bias + pull.sum(0)
            weights += 8 * pace
            bias += pace_bias
    return Model(languages, codes, weights, bias)


def decode(model: Model, outputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of the best codeword for each row of classifier outputs, and its score."""
    loss = np.stack([np.logaddexp(0, -outputs * code).sum(1) for code in model.codes], 1)
    fit = np.exp(loss.min(1, keepdims=True) - loss)
    return loss.argmin(1), 1 / fit.sum(1)


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        found = [x.astype(np.float16).tobytes() for x in features(block.column("text"))]
        yield pa.RecordBatch.from_arrays([block.column("lang"), pa.array(found, pa.binary())], names=["lang", "vector"])


def fit(docs: DataFrame) -> Model:
    """Train on about TEXTS_PER_LANGUAGE texts of each language in ``docs`` (doc_id, text, lang).

    All languages are learned; with more than TRAINING_TEXTS allow, each from fewer texts. Rows
    without a language, a text or a doc_id are not learned from.
    """
    known = docs.where("lang is not null and doc_id is not null and length(text) > 0")
    counts = known.groupBy("lang").count()
    languages = counts.count()
    each = min(TEXTS_PER_LANGUAGE, TRAINING_TEXTS // max(languages, 1))
    # Of each language about as many rows fall below its own limit on the hash of the id.
    draw = F.pmod(F.xxhash64(F.col("doc_id")), F.lit(1 << 40)) / float(1 << 40)
    # One small row per language; without the broadcast all texts would be shuffled by language.
    counts = F.broadcast(counts) if languages <= TRAINING_TEXTS else counts
    rows = known.join(counts, "lang").where(draw < F.greatest(F.lit(each), F.lit(1)) / F.col("count"))
    table = rows.select("text", "lang").mapInArrow(_vectors, "lang string, vector binary").toArrow()
    found = np.frombuffer(b"".join(table.column("vector").to_pylist()), np.float16).reshape(table.num_rows, -1)
    return train(found.astype(np.float32), table.column("lang").to_pylist())


def languages(docs: DataFrame, model: Model) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, lang_pred, score (0 to 1) and ambiguous.

    Whole texts are looked at, and nothing but the text. A text that is NULL or has no letter
    is undetermined, with a score of 0; so is every text if the model knows no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for block in blocks(batches):
            data, at = text_buffer(block.column("text"))
            ascii_letters = np.concatenate([[0], np.cumsum(_ASCII_LETTER[data])])[at]
            lettered = np.diff(ascii_letters) > 0
            for i in np.flatnonzero(~lettered).tolist():
                lettered[i] = any(c.isalpha() for c in data[at[i] : at[i + 1]].tobytes().decode("utf-8", "replace"))
            names, score = [UNDETERMINED] * block.num_rows, np.zeros(block.num_rows)
            if model.languages and len(data):
                best, sure = decode(model, features(block.column("text")) @ model.weights + model.bias)
                names = [model.languages[k] if ok else UNDETERMINED for k, ok in zip(best.tolist(), lettered, strict=True)]
                score = np.where(lettered, sure, 0.0)
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(names, pa.string()), pa.array(score), pa.array(score < AMBIGUOUS)],
                names=["doc_id", "lang_pred", "score", "ambiguous"],
            )

    schema = "doc_id long, lang_pred string, score double, ambiguous boolean"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(predict, schema)
