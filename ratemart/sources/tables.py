"""Readers of the warehouse's Parquet tables by name.

Each reader selects the columns by name so that Catalyst prunes the scan and pushes filters
into it; nothing is inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratemart.session import table_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored in ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def landing_log(spark: SparkSession, folder: str, name: str = "rate_batches") -> DataFrame:
    """The append-only landing log: id, fetched_at, source, payload (JSON text)."""
    return read_table(spark, folder, name).select("id", "fetched_at", "source", "payload")


def mirror(spark: SparkSession, folder: str, name: str = "mirror_batches") -> DataFrame:
    """The warehouse mirror of the landing log; same columns, nothing guaranteed."""
    return read_table(spark, folder, name).select("id", "fetched_at", "source", "payload")


def listings(spark: SparkSession, folder: str, name: str = "currencies") -> DataFrame:
    """Currency listings: currency_code, currency_name, minor_units, listed_at."""
    return read_table(spark, folder, name).select(
        "currency_code", "currency_name", "minor_units", "listed_at"
    )
