"""The corpus pipeline: from raw documents to token ids, stage by stage.

Each stage takes the documents that its predecessor kept. ``run`` writes what a stage
returns as Parquet and reads it again for the next, so that a lost executor costs one stage
at most and no plan grows with the pipeline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratemart.llm import contamination, jobs, mixing, near_duplicates, toxicity
from ratemart.session import scratch_dir
from ratemart.sources.tables import read_table

SIMILARITY_PERCENT = 80  # documents that share this much of their passages are near duplicates


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents with a toxic passage."""
    return toxicity.without_toxic(docs, read_table(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs, SIMILARITY_PERCENT)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents that hold a passage of the benchmark."""
    return contamination.without_contamination(docs, read_table(spark, folder, "benchmark"))


def mix_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and leave out documents until the languages have their target shares."""
    return mixing.mixed(docs, jobs.reviewed_languages(spark, folder, docs), jobs.LANGUAGE_MIX)


def write_token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the documents' token ids to compressed files; one row per document, as read back."""
    return jobs.tokenized(docs, scratch_dir(spark, "tokens"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("language_mix", mix_languages),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of the folder ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_dir(spark, f"pipeline-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
