"""The star schema (calendar and currency dimensions, rate fact, metrics view) and the single
wide metrics table.

The calendar is generated from its two bounds, so its size is known (4,018 rows by default)
and it is broadcast. The currency dimension grows with the listings, so its joins carry no
hint: Spark broadcasts it only when its measured size is below the broadcast threshold, and
adaptive execution switches to a shuffle join beyond that.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratemart.operators.metrics import rolling_metrics
from ratemart.plans.staging import run_timestamp
from ratemart.schemas import CALENDAR_END, CALENDAR_START, KEY, METRICS_COLUMNS

METRICS_VIEW = "vw_fx_metrics"


def date_key(date: Column) -> Column:
    """The integer ``YYYYMMDD`` key of a date."""
    return (F.year(date) * 10000 + F.month(date) * 100 + F.dayofmonth(date)).cast("int")


def date_spine(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """Every day from ``start`` to ``end`` inclusive, as ``full_date``."""
    days = F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))
    return spark.range(1).select(F.explode(days).alias("full_date"))


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """Calendar dimension: key, date and seven calendar attributes.

    ``week_of_year`` is the ISO week (2021-01-03 is week 53), ``day_of_week`` runs from
    Monday 1 to Sunday 7, and month and day names are full English names.
    """
    d = F.col("full_date")
    return date_spine(spark, start, end).select(
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.year(d).alias("year_number"),
        F.quarter(d).alias("quarter_number"),
        F.month(d).alias("month_number"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.weekofyear(d).alias("week_of_year"),
        (F.weekday(d) + 1).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
    )


def dim_currency_from_listings(listings: DataFrame) -> DataFrame:
    """Currency dimension seeded from listings applied in ``listed_at`` order, each inserted
    only when its code is absent: every code keeps its earliest listed non-NULL name, exactly
    as written. Codes whose listings all lack a name are absent.

    Computed as one aggregation by code (``min_by`` of the name over the listing time), which
    combines map-side and is the same as inserting the listings one by one.
    """
    named = listings.where(F.col("currency_name").isNotNull())
    return named.groupBy("currency_code").agg(
        F.min_by("currency_name", F.struct("listed_at", "currency_name")).alias("currency_name")
    )


def fact_rows(staging: DataFrame, *, run_ts: dt.datetime | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Project staging into fact rows: ``date_key``, codes, ``rate``, ``refreshed_at``, after the
    columns to ``keep``."""
    return staging.select(
        *keep,
        date_key(F.col("source_date")).alias("date_key"),
        "base_currency",
        "target_currency",
        "rate",
        run_timestamp(run_ts).alias("refreshed_at"),
    )


def metrics_from_fact(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """The metrics view: fact joined to the calendar to recover the date, then the five
    rolling metrics per pair. Fact rows whose key is not in the calendar drop out."""
    dates = F.broadcast(calendar.select("date_key", F.col("full_date").alias("source_date")))
    joined = fact.select("date_key", "base_currency", "target_currency", "rate").join(dates, "date_key")
    return rolling_metrics(joined.select(*KEY, "rate")).select(*METRICS_COLUMNS)


def publish_metrics_view(fact: DataFrame, calendar: DataFrame, name: str = METRICS_VIEW) -> DataFrame:
    """Define the metrics view over ``fact`` and ``calendar`` and return it by name."""
    metrics_from_fact(fact, calendar).createOrReplaceTempView(name)
    return fact.sparkSession.table(name)


def metrics_from_staging(staging: DataFrame) -> DataFrame:
    """Star metrics straight from staging, without the calendar join (every staged date)."""
    return rolling_metrics(staging.select(*KEY, "rate")).select(*METRICS_COLUMNS)


def wide_metrics(staging_wide: DataFrame) -> DataFrame:
    """The wide table's rows: the nine metric columns from double-rate staging, no joins."""
    return rolling_metrics(staging_wide.select(*KEY, "rate"), exact=False).select(*METRICS_COLUMNS)


def with_currency_names(fact: DataFrame, dim_currency: DataFrame) -> DataFrame:
    """Resolve the currency dimension twice, as base and as target (left joins, none
    dropped); a code missing from the dimension gets a NULL name."""
    names = dim_currency.select("currency_code", "currency_name")
    base = names.select(
        F.col("currency_code").alias("base_currency"), F.col("currency_name").alias("base_currency_name")
    )
    target = names.select(
        F.col("currency_code").alias("target_currency"), F.col("currency_name").alias("target_currency_name")
    )
    return fact.join(base, "base_currency", "left").join(target, "target_currency", "left")


def star_metrics_from_batches(spark: SparkSession, batches: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """The star metrics of a set of landed batches: replayed staging, fact and calendar."""
    from ratemart.plans.staging import staging_star

    fact = fact_rows(staging_star(batches, run_ts=run_ts), run_ts=run_ts)
    return metrics_from_fact(fact, dim_date(spark))
