"""Ranked search against a plain loop over documents and items made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ratemart.llm import ranked_search as search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, items, most):
    own = [(doc, Counter(terms(text))) for doc, text in docs]
    own = [(doc, c, c.total()) for doc, c in own if c]
    n, total = len(own), sum(size for _, _, size in own)
    df = Counter(t for _, c, _ in own for t in c)
    queries = {}
    for item, text in items:
        queries.setdefault(item, set()).update(terms(text))
    out = []
    for item, query in queries.items():
        scores = []
        for doc, c, size in own:
            norm = 100 - 50 + 50 * size * n // total
            weights = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) for t in query if t in c}
            score = sum(w * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * norm)) for t, w in weights.items())
            if score > 0:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:most], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(8)

    def text(size):
        return " ".join(f"W{int(draw.paretovariate(0.6))}" for _ in range(size))

    docs = [(i, text(draw.randrange(1, 90))) for i in range(400)]
    docs += [(1000 + i, docs[0][1]) for i in range(60)]  # more equal scores than results
    docs += [(2000, None), (2001, ""), (2002, " .\n"), (2003, text(40_000)), (5, docs[5][1]), (2004, "Été-ÉTÉ w7_w7 ١٢")]
    items = [(i, text(draw.randrange(1, 40))) for i in range(30)] + [(3, "w1 w2"), (40, docs[0][1]), (41, None), (42, ""), (43, "été unknown"), (44, "unknown")]
    return docs, items


def test_ranks_and_scores(spark, rows, monkeypatch):
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows[0]], "doc_id long, text string, item_id string, score int").repartition(3)
    items = spark.createDataFrame([(*r, 0) for r in rows[1]], "item_id long, text string, doc_id int")
    expected = brute(*rows, 50)
    assert sorted(tuple(r) for r in search.ranked(docs, items).collect()) == expected and len(expected) > 1000
    monkeypatch.setattr(search, "QUERY_BYTES", 1000)
    assert sorted(tuple(r) for r in search.ranked(docs, items, 7).collect()) == brute(*rows, 7)


def test_empty_tables_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, "a")], "doc_id long, text string")
    items = spark.createDataFrame([("q", "a"), (None, "b")], "item_id string, text string")
    assert [tuple(r)[:3] for r in search.ranked(docs, items).collect()] == [("q", 1, 1)]
    assert search.ranked(docs.limit(0), items).count() == search.ranked(docs, items.limit(0)).count() == 0


def test_pairs_that_seldom_meet_have_lower_bounds():
    """Two terms that share one of many documents: the pair's bound is below the sum of both."""
    postings = pa.table({
        "doc_id": pa.array([1, 2, 3, 4]),
        "n_terms": pa.array([10, 10, 1000, 10]),
        "terms": pa.array([[0], [1], [0, 1], [0]], pa.list_(pa.int32())),
        "tf": pa.array([[9], [9], [1, 1], [1]], pa.list_(pa.int32())),
    })
    segment = search.Segment(postings, search.Scoring(np.array([500, 400]), 4, 1030), np.array([[0, 1]]), 1)
    assert 0 < segment.joint[0] == segment.reached[0] < segment.highest.max()
    ids, score = segment.best([(0, 1)], np.array([0]), 2, 1)
    assert ids.tolist() == [1, 2] and score.tolist() == segment.highest.tolist()
