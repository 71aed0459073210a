"""Incremental maintenance: staging past a batch-id watermark, the metric rows a revision
reaches, and refreshing the stored metrics with only those rows.

A revised or new rate on one day changes that day's metrics and those of the next 29 rows
of its pair (the longest frame), and nothing else; computing them takes the 29 rows before.
So a refresh reads the months around the revised days. How far 29 rows reach depends on the
pair: a table with the first and last day of each series tells whether more rows lie beyond
the months read, and only then more months are read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratemart.operators import commits
from ratemart.operators.merge import MergeCounts, upsert
from ratemart.operators.metrics import rolling_metrics
from ratemart.plans import incremental, staging, warehouse
from ratemart.schemas import KEY, LONG_FRAME, METRIC_COLUMNS, METRICS_COLUMNS, PAIR
from ratemart.session import scratch_dir

SERIES = "mart/series_span"  # first and last day of each pair's series
LAST_ID = "last_id"  # note of the staging table: the highest batch id it was loaded from
REACH = 2  # months on either side that usually hold 29 rows
VALUES = ("rate",) + METRIC_COLUMNS


def value_changed(a_prefix: str, b_prefix: str) -> F.Column:
    """True when any metric value differs, a NULL on one side only counting as a change."""
    out = F.lit(False)
    for c in VALUES:
        out = out | ~F.col(f"{a_prefix}{c}").eqNullSafe(F.col(f"{b_prefix}{c}"))
    return out


def revision_impact(before: DataFrame, after: DataFrame) -> DataFrame:
    """Keys whose metric row is new after the revision, or changed in any of the six
    values; unchanged rows are not listed."""
    b = before.select(*KEY, *[F.col(c).alias(f"b_{c}") for c in VALUES], F.lit(True).alias("_b"))
    a = after.select(*KEY, *[F.col(c).alias(f"a_{c}") for c in VALUES])
    joined = a.join(b, list(KEY), "left")
    status = F.when(F.col("_b").isNull(), "new").when(value_changed("a_", "b_"), "changed")
    return joined.select(*KEY, status.alias("status")).where(F.col("status").isNotNull())


def month_runs(months: list[str], touched: set[str], reach: int) -> list[list[str]]:
    """The stored months within ``reach`` of a touched one, as runs of neighbours."""
    months = sorted(months)
    near = {j for i, m in enumerate(months) if m in touched for j in range(i - reach, i + reach + 1)}
    runs: list[list[str]] = []
    for i, month in enumerate(months):
        if i in near:
            if i - 1 not in near or not runs:
                runs.append([])
            runs[-1].append(month)
    return runs


def _first_day(month: str) -> dt.date:
    return dt.date(int(month[:4]), int(month[4:]), 1)


def _widen_spans(spark: SparkSession, root: str, touched: DataFrame) -> DataFrame:
    """Bring the table of series up to date with the touched keys and return it. It is made
    from the whole staging table the first time."""
    path = warehouse.location(root, SERIES)
    days = (F.min("source_date").alias("first_date"), F.max("source_date").alias("last_date"))
    known = commits.latest(spark, path)
    if known is None:
        new = warehouse.read_stored(spark, root, warehouse.STAGING).groupBy(*PAIR).agg(*days)
    else:
        old = commits.read(spark, path, known)
        ends = old.select(*PAIR, F.explode(F.array("first_date", "last_date")).alias("source_date"))
        pairs = touched.select(*PAIR).distinct()
        new = ends.join(pairs, list(PAIR), "left_semi").unionByName(touched.select(*KEY)).groupBy(*PAIR).agg(*days)
    upsert(spark, path, new, PAIR, "0")
    return commits.read(spark, path, commits.latest(spark, path))


def _around(rows: DataFrame, runs: list[list[str]], touched: DataFrame, spans: DataFrame, frame: int) -> DataFrame:
    """``rows`` of the touched pairs with their run of months, their place in the series within
    it, and whether rows are missing that a touched day reaches (``short``)."""
    starts = [_first_day(run[0]) for run in runs]
    ends = [(_first_day(run[-1]) + dt.timedelta(days=31)).replace(day=1) for run in runs]
    number = F.size(F.filter(F.array(*[F.lit(s) for s in starts]), lambda s: s <= F.col("source_date")))
    series = Window.partitionBy(*PAIR, "run")
    place = F.row_number().over(series.orderBy("source_date"))
    after = F.count("*").over(series) - F.col("place")
    before_missing = (F.col("place") < frame) & (F.col("first_date") < F.get(F.array(*map(F.lit, starts)), F.col("run") - 1))
    after_missing = (after < frame - 1) & (F.col("last_date") >= F.get(F.array(*map(F.lit, ends)), F.col("run") - 1))
    return (
        rows.select(*KEY, "rate")
        .join(spans.join(touched.select(*PAIR).distinct(), list(PAIR), "left_semi"), list(PAIR))
        .join(touched.select(*KEY, F.lit(True).alias("touched")).distinct(), list(KEY), "left")
        .withColumn("run", number)
        .withColumn("place", place)
        .withColumn("short", F.col("touched").isNotNull() & (before_missing | after_missing))
        .drop("first_date", "last_date")
    )


def reachable(rows: DataFrame, frame: int = LONG_FRAME) -> Column:
    """True for rows at or up to ``frame - 1`` rows after a touched one of the same series."""
    w = Window.partitionBy(*PAIR, "run").orderBy("source_date").rowsBetween(1 - frame, 0)
    return F.max(F.col("touched")).over(w).isNotNull()


def refresh_metrics(
    spark: SparkSession, root: str, touched_keys: DataFrame, *, run_ts: dt.datetime | None = None
) -> MergeCounts:
    """Bring the stored metrics up to date after a load of staging that touched ``touched_keys``.

    Only the months around the touched days are read, of staging and of the metrics. Of the rows
    that a touched day reaches, those that are new or changed are upserted.
    """
    # Written once: every step below reads this copy, however costly the keys were to find.
    path = scratch_dir(spark, "touched")
    touched_keys.select(*KEY).write.parquet(path)
    touched = spark.read.parquet(path)
    spans = _widen_spans(spark, root, touched)
    staged, stored = (warehouse.current(spark, root, t) for t in (warehouse.STAGING, warehouse.METRICS))
    months = {str(r[0]) for r in touched.select(F.expr(warehouse.MONTH)).distinct().collect()}
    if not months:
        return MergeCounts(0, 0, stored.rows)
    reach = REACH
    while True:
        runs = month_runs(list(staged.parts), months, reach)
        near = [month for run in runs for month in run]
        rows = commits.read(spark, warehouse.location(root, warehouse.STAGING), staged, parts=near)
        rows = _around(rows, runs, touched, spans, LONG_FRAME)
        if len(near) == len(staged.parts) or rows.where("short").isEmpty():
            break
        reach *= 2
    fresh = rolling_metrics(rows, series=(*PAIR, "run")).withColumn("reached", reachable(rows)).where("reached")
    old = commits.read(spark, warehouse.location(root, warehouse.METRICS), stored, parts=near)
    compared = fresh.select(*KEY, *[F.col(c).alias(f"n_{c}") for c in VALUES]).join(
        old.select(*KEY, *[F.col(c).alias(f"s_{c}") for c in VALUES], F.lit(True).alias("_s")), list(KEY), "left"
    )
    changed = compared.where(F.col("_s").isNull() | value_changed("n_", "s_"))
    rows = changed.select(*KEY, *[F.col(f"n_{c}").alias(c) for c in VALUES]).select(*METRICS_COLUMNS)
    return warehouse.upsert_metrics(spark, root, rows, run_ts=run_ts)


def read_watermark(spark: SparkSession, root: str) -> int:
    """The highest batch id already staged; 0 if none."""
    commit = warehouse.current(spark, root, warehouse.STAGING)
    return commit.note(LAST_ID, 0) if commit else 0


def stage_incremental(
    spark: SparkSession, root: str, landed: DataFrame, *, run_ts: dt.datetime | None = None
) -> MergeCounts:
    """Stage only the batches past the stored watermark and merge them into staging.

    The watermark is committed together with the rows, so no batch is left out or staged twice,
    wherever a run stops.
    """
    new = landed.where(F.col("id") > F.lit(read_watermark(spark, root)))
    top = new.agg(F.max("id")).first()[0]
    if top is None:
        return MergeCounts(0, 0, 0)
    new = incremental.spread(warehouse.trusted(spark, root, new))
    return warehouse.upsert_staging(spark, root, staging.staging_star(new, run_ts=run_ts), {LAST_ID: top})
