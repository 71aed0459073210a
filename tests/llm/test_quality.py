"""The quality classifier on texts made up for the tests, with labels that need feature pairs."""

import random

import numpy as np
import pyarrow as pa
import pytest

from ratemart.llm import quality

SCHEMA = "doc_id long, text string, n_chars long, score string, quality string"


def text(seed, junk):
    draw = random.Random(seed)
    words = [f"w{draw.randrange(300)}" for _ in range(draw.randrange(8, 200))]
    words = [w + draw.choice(["###", "$$"]) for w in words] if junk == 1 else words[:4] * (len(words) // 4) if junk == 2 else words
    return " ".join(words) + "."


def frame(spark, rows):
    return spark.createDataFrame([(i, t, None if t is None or i is None else len(t), "x", "y") for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, text(i, i % 6)) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 6 not in (1, 2))) for i in range(600)] + [(0, None), (9999, 1)], "doc_id long, quality int")
    return quality.fit(frame(spark, [*rows, (0, rows[0][1])]), labels, ["n_chars"])


def test_unseen_texts(spark, model):
    rows = [(i, text(i, i % 6)) for i in range(600, 900)]
    odd = [(-1, None), (-2, ""), (-3, " .!"), (None, rows[0][1]), (600, rows[0][1]), (-4, "word " * 100_000)]
    found = quality.scores(frame(spark, rows + odd), model, ["n_chars"]).collect()
    assert len(found) == 306 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in found)
    right = sum(r.predicted == (r.doc_id % 6 not in (1, 2)) for r in found if r.doc_id and r.doc_id > 600)
    assert right >= 290
    assert len({r.score for r in found if r.doc_id in (-1, -2, -3)}) == 1
    assert len({r.score for r in found if r.doc_id == 600}) == 1


def test_pairs_are_summed_as_the_plain_double_sum(model):
    block = pa.RecordBatch.from_pydict({"doc_id": [1], "text": [text(5, 0)], "n_chars": [None]}, pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("n_chars", pa.int64())]))
    own = quality.Features(block, model.scale)
    v = model.vector[:, own.feature] * own.value
    odds = model.bias + model.weight[own.feature] @ own.value
    odds += sum(v[:, i] @ v[:, j] for i in range(v.shape[1]) for j in range(i))
    assert np.isclose(model.sums(own)[0][0], odds)


def test_without_labels_or_documents(spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    one = frame(spark, [(1, "A text.")])
    blank = quality.fit(one, none, ["n_chars"])
    assert quality.scores(one, blank, ["n_chars"]).first().score == 0.5
    assert quality.scores(one.limit(0), quality.fit(one.limit(0), none)).count() == 0
    good = quality.fit(one, spark.createDataFrame([(1, 1)], none.schema))
    assert quality.scores(one, good).first().predicted == 1
