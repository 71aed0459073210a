"""The stored warehouse: layered Parquet tables under one root folder, and the keyed loads
into them.

Layout below ``root``: ``raw/api_response`` (the landing log), ``staging/stg_exchange_rate``,
``mart/fact_exchange_rate``, ``mart/fx_daily`` (stored metrics) and the two dimensions.
Keyed tables are partitioned by month, which follows from their date key, so an upsert rewrites
only the months it touches. They change by commits (``ratemart.operators.commits``): a load
that is stopped leaves them as they were.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ratemart.operators import commits
from ratemart.operators.checks import enforce, fact_violations
from ratemart.operators.commits import Commit, path_exists
from ratemart.operators.merge import MergeCounts, insert_if_absent, upsert
from ratemart.plans import marts
from ratemart.plans.staging import run_timestamp
from ratemart.schemas import FACT_KEY, FACT_SCHEMA, KEY, METRICS_COLUMNS, RAW_SCHEMA, STAGING_STAR_SCHEMA

RAW = "raw/api_response"
STAGING = "staging/stg_exchange_rate"
FACT = "mart/fact_exchange_rate"
METRICS = "mart/fx_daily"
DIM_DATE = "mart/dim_date"
DIM_CURRENCY = "mart/dim_currency"
EMPTY = {STAGING: STAGING_STAR_SCHEMA, FACT: FACT_SCHEMA}  # keyed tables that a new warehouse has

# Partitions of the keyed tables, as SQL.
MONTH = "year(source_date) * 100 + month(source_date)"
FACT_MONTH = "date_key div 100"

WITHDRAWN = "withdrawn"  # note of staging: the providers whose batches no longer count
LOADED = "loaded"  # note of the fact: the data folders of staging it has, by month


def location(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}"


def current(spark: SparkSession, root: str, table: str) -> Commit | None:
    """The commit of a keyed table; None before its first load."""
    return commits.latest(spark, location(root, table))


def withdrawn_sources(spark: SparkSession, root: str) -> list[str]:
    """The providers that were withdrawn from this warehouse."""
    staged = current(spark, root, STAGING)
    return staged.note(WITHDRAWN, []) if staged else []


def trusted(spark: SparkSession, root: str, batches: DataFrame) -> DataFrame:
    """``batches`` without those of withdrawn providers."""
    withdrawn = withdrawn_sources(spark, root)
    return batches.where(F.col("source").isNull() | ~F.col("source").isin(withdrawn)) if withdrawn else batches


def read_stored(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A stored table; it may be empty."""
    path = location(root, table)
    if table == RAW:
        return spark.read.schema(RAW_SCHEMA).option("recursiveFileLookup", "true").parquet(path)
    if table in (DIM_DATE, DIM_CURRENCY):
        return spark.read.parquet(path)
    commit = current(spark, root, table)
    if commit is None:
        raise FileNotFoundError(f"there is no table {table} in {root}")
    return commits.read(spark, path, commit)


def replace_table(spark: SparkSession, path: str, rows: DataFrame) -> DataFrame:
    """Replace the stored table at ``path`` in full, all at once, and return what it now holds."""
    old, seen = commits.latest(spark, path), Observation()
    parts = commits.write_data(spark, path, rows.observe(seen, F.count("*").alias("n")))
    commit = Commit(old.version + 1 if old else 0, seen.get["n"], rows.schema, parts)
    commits.publish(spark, path, commit)
    return commits.read(spark, path, commit)


def upsert_staging(spark: SparkSession, root: str, staged: DataFrame, notes: dict[str, object] | None = None) -> MergeCounts:
    """Merge staged rows (key, rate, loaded_at) into the staging table by key, with ``notes``
    about the load."""
    return upsert(spark, location(root, STAGING), staged.select(*KEY, "rate", "loaded_at"), KEY, MONTH, notes=notes)


def upsert_fact(
    spark: SparkSession,
    root: str,
    staged: DataFrame,
    currency_codes: DataFrame,
    *,
    run_ts: dt.datetime | None = None,
    notes: dict[str, object] | None = None,
) -> MergeCounts:
    """Project staged rows into fact rows, refuse the whole write if any row breaks a
    not-null, key, foreign-key or length rule, then upsert by (date_key, base, target).

    ``staged`` is read twice, so it should be stored rows.
    """
    rows = marts.fact_rows(staged, run_ts=run_ts)
    enforce(fact_violations(rows, currency_codes), "fact_exchange_rate")
    return upsert(spark, location(root, FACT), rows, FACT_KEY, FACT_MONTH, notes=notes)


def load_fact(
    spark: SparkSession, root: str, currency_codes: DataFrame, *, run_ts: dt.datetime | None = None
) -> MergeCounts:
    """Bring the fact up to date with the staging table.

    The fact notes which data folders of staging it was loaded from, so only months that
    changed since are read. A run that stopped between both tables is made up for by the next.
    """
    staged, fact = current(spark, root, STAGING), current(spark, root, FACT)
    seen = fact.note(LOADED, {}) if fact else {}
    changed = [month for month, folder in staged.parts.items() if seen.get(month) != folder]
    if not changed:
        return MergeCounts(0, 0, fact.rows if fact else 0)
    rows = commits.read(spark, location(root, STAGING), staged, parts=changed)
    return upsert_fact(spark, root, rows, currency_codes, run_ts=run_ts, notes={LOADED: staged.parts})


def upsert_metrics(
    spark: SparkSession, root: str, metrics: DataFrame, *, run_ts: dt.datetime | None = None
) -> MergeCounts:
    """Upsert metric rows with a refresh stamp into the stored metrics table by key."""
    rows = metrics.select(*METRICS_COLUMNS, run_timestamp(run_ts).alias("refreshed_at"))
    return upsert(spark, location(root, METRICS), rows, KEY, MONTH)


def seed_dimensions(spark: SparkSession, root: str, listings: DataFrame) -> dict[str, int]:
    """Seed the calendar and currency dimensions, inserting only absent keys; safe to
    repeat (existing rows win, so a renamed listing never overwrites a name)."""
    return {
        DIM_DATE: insert_if_absent(spark, location(root, DIM_DATE), marts.dim_date(spark), ["date_key"]),
        DIM_CURRENCY: insert_if_absent(
            spark, location(root, DIM_CURRENCY), marts.dim_currency_from_listings(listings), ["currency_code"]
        ),
    }


def stored_metrics_view(spark: SparkSession, root: str, name: str = marts.METRICS_VIEW) -> DataFrame:
    """Define the metrics view over the stored fact and calendar."""
    return marts.publish_metrics_view(read_stored(spark, root, FACT), read_stored(spark, root, DIM_DATE), name)


def init_warehouse(spark: SparkSession, root: str, listings: DataFrame) -> DataFrame:
    """Create the raw, staging and mart layers, seed both dimensions and define the metrics
    view. Safe to repeat. Returns one row per table with its location and row count."""
    if not path_exists(spark, location(root, RAW)):
        spark.createDataFrame([], RAW_SCHEMA).write.parquet(location(root, RAW))
    for table, schema in EMPTY.items():
        if current(spark, root, table) is None:
            commits.publish(spark, location(root, table), Commit(0, 0, schema))
    seed_dimensions(spark, root, listings)
    stored_metrics_view(spark, root)
    rows = {t: current(spark, root, t).rows for t in EMPTY} | {t: read_stored(spark, root, t).count() for t in (RAW, DIM_DATE, DIM_CURRENCY)}
    counts = [(t, location(root, t), rows[t]) for t in (RAW, STAGING, FACT, DIM_DATE, DIM_CURRENCY)]
    return spark.createDataFrame(counts, "table_name string, location string, n_rows bigint")
