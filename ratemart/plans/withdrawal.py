"""Withdrawing a rate provider: its rates leave the warehouse, and older rates of others return.

The landing log keeps all batches. The staging table notes who was withdrawn, in the same commit
that corrects its rows, and every later load leaves these providers out. A withdrawal that stopped
midway is completed by running it again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratemart.operators.merge import replace_rows
from ratemart.plans import marts, refresh, staging, warehouse
from ratemart.schemas import FACT_KEY, KEY, PAIR
from ratemart.session import scratch_dir


def widest_source(records: DataFrame) -> str | None:
    """The provider whose records cover the most keys; of equals the first by name."""
    keys = records.select("source", *KEY).distinct().groupBy("source").count()
    first = keys.orderBy(F.desc("count"), "source").first()
    return first and first.source


def changed_rates(records: DataFrame, source: str) -> DataFrame:
    """The staged rates that differ without the records of ``source``: key, ``old_rate`` and
    ``new_rate``, which is NULL where nobody else gave a rate."""
    state = F.struct(*staging.LATEST_ORDER, "rate")
    both = records.groupBy(*KEY).agg(F.max(state).alias("old"), F.max(F.when(F.col("source") != source, state)).alias("new"))
    rates = both.select(*KEY, F.col("old.rate").alias("old_rate"), F.col("new.rate").alias("new_rate"))
    return rates.where(~F.col("old_rate").eqNullSafe(F.col("new_rate")))


def _following(staged: DataFrame, gone: DataFrame) -> DataFrame:
    """The first staged key after each key that is gone: its metrics looked back on that one."""
    pairs = gone.select(*PAIR).distinct()
    rows = staged.select(*KEY, F.col("source_date").alias("present")).join(pairs, list(PAIR), "left_semi")
    rows = rows.unionByName(gone.select(*KEY, F.lit(None).cast("date").alias("present")))
    later = Window.partitionBy(*PAIR).orderBy(F.desc("source_date")).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("next", F.last("present", ignorenulls=True).over(later)).where("present is null and next is not null")
    return rows.select(F.col("next").alias("source_date"), *PAIR).distinct()


def withdraw(
    spark: SparkSession,
    root: str,
    source: str,
    currency_codes: DataFrame,
    *,
    records: DataFrame | None = None,
    run_ts: dt.datetime | None = None,
) -> DataFrame:
    """Take the rates of ``source`` out of staging, fact and stored metrics; the changed rates.

    ``records`` are the typed records of the whole landing log, if they are stored already;
    without them the log is parsed.
    """
    withdrawn = warehouse.withdrawn_sources(spark, root)
    staged = (F.col("id") <= refresh.read_watermark(spark, root)) & ~F.col("source").isin([s for s in withdrawn if s != source])
    if records is None:
        records = staging.typed_star_records(warehouse.read_stored(spark, root, warehouse.RAW).where(staged))
    path = scratch_dir(spark, "withdrawn")
    changed_rates(records.where(staged), source).write.parquet(path)
    changes = spark.read.parquet(path)
    gone, new = changes.where("new_rate is null"), changes.where("new_rate is not null")

    rows = new.select(*KEY, F.col("new_rate").alias("rate"), staging.run_timestamp(run_ts).alias("loaded_at"))
    notes = {warehouse.WITHDRAWN: sorted({*withdrawn, source})}
    replace_rows(spark, warehouse.location(root, warehouse.STAGING), changes, rows, KEY, warehouse.MONTH, notes)

    if warehouse.current(spark, root, warehouse.FACT):
        facts = gone.withColumn("date_key", marts.date_key(F.col("source_date")))
        replace_rows(spark, warehouse.location(root, warehouse.FACT), facts, None, FACT_KEY, warehouse.FACT_MONTH)
        warehouse.load_fact(spark, root, currency_codes, run_ts=run_ts)

    if warehouse.current(spark, root, warehouse.METRICS):
        replace_rows(spark, warehouse.location(root, warehouse.METRICS), gone, None, KEY, warehouse.MONTH)
        touched = new.select(*KEY).unionByName(_following(warehouse.read_stored(spark, root, warehouse.STAGING), gone))
        refresh.refresh_metrics(spark, root, touched.distinct(), run_ts=run_ts)
    return changes
