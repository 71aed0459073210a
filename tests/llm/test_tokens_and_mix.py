"""Token files as an exact round trip, and mixing against its targets. All texts are made up."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from ratemart.llm import mixing, token_files
from ratemart.session import scratch_dir

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = [
    "it's a 'test', isn't it?", "  two  spaces \n\n and\nlines\n", "\n x", "a\t\tb 12a3 ,,x", "3 × 4 ÷ 2 naïve", "日本 語 ≤", None, "",
    " ", "\n\n", "end ", "é1 é 1\r\n  \r\n!", "<|endoftext|> as text", "again and again and again, " * 300,
]


def test_round_trip(spark):
    docs = spark.createDataFrame([*enumerate(TEXTS), (3, "twice"), (None, "no id")], "doc_id long, text string")
    path = scratch_dir(spark, "tokens")
    token_files.write_tokens(docs, path, FILE)
    found = sorted(map(tuple, token_files.read_tokens(spark, path).collect()), key=lambda r: r[1])
    tokenizer, start = Tokenizer.from_file(FILE), 0
    ordered = docs.orderBy("doc_id", "text").collect()
    assert len(found) == len(ordered)
    for row, got in zip(ordered, found, strict=True):
        ids = np.array([*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 0], "<u4")
        assert got == (row.doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    for shard in spark.read.parquet(path).collect():
        for i, doc in enumerate(shard.doc_ids):
            crc = zlib.crc32(token_files.document_ids(shard.asDict(), i).tobytes())
            assert crc in {r[3] for r in found if r[0] == doc}


def test_mix_meets_targets(spark):
    words = {"a": "ka lo mi nu", "b": "sch ung ein der", "c": "eau que oi les"}
    rows = [(i, " ".join([words[k]] * (5 + i % 7)), k) for i in range(600) for k in ["aaaaab"[i % 6]]]
    docs = spark.createDataFrame([*rows, (-1, None, None), (-2, "", None), (None, words["a"], None)], "doc_id long, text string, copies string")
    labelled = docs.selectExpr("doc_id", "copies AS domain").where("doc_id % 3 = 2")
    found = mixing.mix(docs.drop("copies"), labelled, {"a": 0.5, "b": 0.5, "unseen": 3}).toPandas()
    total = found.n_words.sum()
    expected = sum(np.array(m) * r * n for m, r, n in zip(found.membership, found.rate, found.n_words, strict=True))
    assert np.allclose(expected / total, [0.5, 0.5], atol=0.01) and (found.rate >= 0).all()
    assert abs((found.copies * found.n_words).sum() / total - 1) < 0.1
    out = mixing.mixed(docs, labelled, {"a": 0.5, "b": 0.5})
    assert out.columns == docs.columns and out.where("doc_id is null").count() == 1
    assert mixing.mix(docs.limit(0), labelled, {"a": 1.0}).count() == 0
    assert {r.copies for r in mixing.mix(docs, labelled.limit(0), {"a": 1.0}).collect()} == {1}


def test_a_domain_without_weight_keeps_its_words(spark):
    words = {"a": "ka lo mi nu", "b": "sch ung ein der", "c": "eau que oi les"}
    rows = [(i, " ".join([words["abc"[i % 3]]] * 9), "abc"[i % 3]) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    found = mixing.mix(docs, docs.select("doc_id", "domain"), {"a": 3.0, "b": 1.0}).join(docs, "doc_id").toPandas()
    mean = found.groupby("domain").rate.mean()
    assert np.allclose([mean.a, mean.b, mean.c], [1.5, 0.5, 1.0], atol=0.05)


def test_a_missed_target_is_reported(spark):
    """All texts are of both domains alike, so neither can have more than the other."""
    docs = spark.createDataFrame([(i, "same words here " * 9, "ab"[i % 2]) for i in range(40)], "doc_id long, text string, domain string")
    with pytest.warns(UserWarning, match="misses its targets"):
        mixing.mix(docs, docs.select("doc_id", "domain"), {"a": 0.9, "b": 0.1})
