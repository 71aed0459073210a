"""One daily run of the warehouse: date watermark, fetch, land, stage, fact, sync.

Steps run in order and the first failure stops the rest (the exception propagates). Each step
takes up where its own table stands: staging after the last batch it has, the fact with the
months of staging that changed, the mirror after its highest id. So a run costs what is new,
and a rerun after a failure makes up for what the failed run left undone, whether or not the
fetch lands anything. To start over, replay the landing log into a new warehouse.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratemart.operators.merge import MergeCounts
from ratemart.plans import incremental, landing, refresh, warehouse
from ratemart.schemas import DEFAULT_START_DATE
from ratemart.session import checkpoint_root
from ratemart.sources.feed import register


@dataclass
class RunReport:
    start_date: dt.date
    landed: int
    staging: MergeCounts
    fact: MergeCounts
    synced: int


def next_start_date(spark: SparkSession, root: str, default: dt.date = DEFAULT_START_DATE) -> dt.date:
    """The latest staged date over all pairs, or ``default`` for an empty warehouse."""
    if warehouse.current(spark, root, warehouse.STAGING) is None:
        return default
    return incremental.date_watermark(warehouse.read_stored(spark, root, warehouse.STAGING), default).first()[0]


def fetch(spark: SparkSession, start: dt.date, feed_options: dict) -> DataFrame:
    """Responses of the rate feed from ``start`` (inclusive) to the configured end."""
    register(spark)
    return spark.read.format("ratefeed").options(**feed_options, start=start.isoformat()).load()


def feed(spark: SparkSession, options: dict) -> Callable[[dt.date], DataFrame]:
    """The HTTP rate feed as the ``responses`` of a daily run."""
    return lambda start: fetch(spark, start, options)


def run_daily(
    spark: SparkSession,
    root: str,
    mirror_path: str,
    export_path: str,
    listings: DataFrame,
    responses: Callable[[dt.date], DataFrame],
    *,
    start: dt.date | None = None,
    run_ts: dt.datetime | None = None,
) -> RunReport:
    """Run every step once against the warehouse at ``root`` and the mirror folder.

    ``responses`` gives what the provider answers (fetched_at, source, payload) for a start
    date. It is checkpointed before anything else reads it, so nothing is fetched twice.
    """
    checkpoint_root(spark)
    first = start or next_start_date(spark, root)
    raw_path = warehouse.location(root, warehouse.RAW)
    fetched = responses(first).withColumn("arrival", F.monotonically_increasing_id()).checkpoint()
    landed = landing.land(spark, fetched, raw_path, ["fetched_at", "arrival"]).count()
    raw = warehouse.read_stored(spark, root, warehouse.RAW)
    staging_counts = refresh.stage_incremental(spark, root, raw, run_ts=run_ts)
    fact_counts = warehouse.load_fact(spark, root, listings.select("currency_code"), run_ts=run_ts)
    synced = incremental.sync_mirror(spark, raw, mirror_path, export_path).synced
    return RunReport(first, landed, staging_counts, fact_counts, synced)
