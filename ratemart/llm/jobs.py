"""The corpus jobs: each takes a session and the folder of the tables and returns a result.

The folder holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratemart.llm import contamination as leaks
from ratemart.llm import (
    language, line_rules, mixing, near_duplicates, quality, ranked_search, sharding, surrogates, token_files, toxicity, warc,
)
from ratemart.session import scratch_dir
from ratemart.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
LANGUAGE_MIX = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}


def _fold(folds: int) -> Column:
    """A document's fold, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned without the fifth of them marked held_out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit(docs.where(_fold(5) != 0), read_table(spark, folder, "labels"))
    found = toxicity.scores(docs, model)
    return found.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted")


def documents_with_surrogates(spark: SparkSession, folder: str, key: str = "documents") -> DataFrame:
    """Every document with its personal data replaced; set ``key`` to a secret in production."""
    return surrogates.with_surrogates(read_table(spark, folder, "documents"), key)


def token_ids(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write the token ids of every document and describe them as read back from the files."""
    path = scratch_dir(spark, "tokens")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return tokenized(docs, path, tokenizer_file)


def tokenized(docs: DataFrame, path: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write the token ids of ``docs`` to ``path`` and read them back."""
    token_files.write_tokens(docs, path, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return token_files.read_tokens(docs.sparkSession, path)


def reviewed_languages(spark: SparkSession, folder: str, docs: DataFrame) -> DataFrame:
    """(doc_id, domain): the language of the documents that the labels table covers."""
    reviewed = read_table(spark, folder, "labels").select("doc_id").distinct()
    return docs.select("doc_id", F.col("lang").alias("domain")).join(reviewed, "doc_id", "left_semi")


def language_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document is to occur for the languages to have their target shares."""
    docs = read_table(spark, folder, "documents")
    return mixing.mix(docs, reviewed_languages(spark, folder, docs), LANGUAGE_MIX)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """What every document shares with the benchmark."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return leaks.digest(leaks.contamination(docs, read_table(spark, folder, "benchmark")))


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return line_rules.quality(read_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and slot, equal texts together."""
    return sharding.shards(read_table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near duplicates."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned without the quarter of them marked held_out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    found = language.languages(docs, language.fit(docs.where(_fold(4) != 2)))
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score", "ambiguous")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to web archives and describe the records read back from them."""
    path = scratch_dir(spark, "warc")
    warc.write_archives(read_table(spark, folder, "pages"), path)
    return warc.page_records(spark, path)


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents nearest to each benchmark item by the terms they share."""
    return ranked_search.ranked(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned without the quarter of them marked held_out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "n_chars")
    model = quality.fit(docs.where(_fold(4) != 2), read_table(spark, folder, "labels"), ["n_chars"])
    found = quality.scores(docs, model, ["n_chars"])
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "score", "predicted")
