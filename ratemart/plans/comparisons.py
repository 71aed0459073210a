"""Series compared with each other and with themselves over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratemart.plans.conversion import BASE, dollar_rates
from ratemart.schemas import ACCEPTED_TARGETS, CHANGE_PCT, KEY, PAIR, STAR_RATE


def cross_rates(staged: DataFrame) -> DataFrame:
    """Each rate with a base other than the dollar beside the rate that both currencies' dollar
    rates of the same day imply; NULL where one of these is missing or not above zero."""
    usd = dollar_rates(staged).select("source_date", "currency", F.col("rate").alias("usd"))
    rows = staged.where(F.col("base_currency") != BASE).select(*KEY, "rate")
    for side in ("base", "target"):
        rows = rows.join(usd.withColumnsRenamed({"currency": f"{side}_currency", "usd": f"usd_to_{side}"}), ["source_date", f"{side}_currency"], "left")
    to_target = F.when(F.col("target_currency") == BASE, F.lit(1).cast(STAR_RATE)).otherwise(F.col("usd_to_target"))
    implied = F.col("usd_to_target").cast("double") / F.col("usd_to_base").cast("double")
    deviation = (F.col("rate").cast("double") - F.col("implied_rate")) / F.col("implied_rate") * 100
    rows = rows.withColumn("usd_to_target", to_target).withColumn("implied_rate", implied)
    return rows.select(*KEY, "rate", "usd_to_base", "usd_to_target", "implied_rate", deviation.alias("deviation_pct"))


def correlations(metrics: DataFrame, references: Sequence[str] = ACCEPTED_TARGETS) -> DataFrame:
    """Correlation of each pair's daily changes with those of the ``references`` against the
    dollar, over the days both have; at least two.

    Changes have four decimals, so the moments are summed as whole numbers: the result depends
    neither on the order of the rows nor on which of two series comes first. It is NULL where a
    series does not change.
    """
    whole = (F.col("daily_change_pct") * 10_000).cast("decimal(19,0)")
    changes = metrics.where("daily_change_pct is not null").select(*KEY, whole.alias("x"))
    known = changes.where((F.col("base_currency") == BASE) & F.col("target_currency").isin(*references))
    known = known.select("source_date", F.col("target_currency").alias("reference_currency"), F.col("x").alias("y"))
    itself = (F.col("base_currency") == BASE) & (F.col("target_currency") == F.col("reference_currency"))
    moments = [F.sum(F.expr(e).cast("decimal(38,0)")).alias(n) for n, e in {"sx": "x", "sy": "y", "xx": "x * x", "yy": "y * y", "xy": "x * y"}.items()]
    sums = changes.join(known, "source_date").where(~itself).groupBy(*PAIR, "reference_currency").agg(F.count("*").alias("n_days"), *moments)

    def spread(ab: str, a: str, b: str) -> F.Column:
        """n times the sum of products less the product of the sums, exactly."""
        n = F.col("n_days").cast("decimal(10,0)")
        return ((n * F.col(ab)).cast("decimal(38,0)") - (F.col(a) * F.col(b)).cast("decimal(38,0)")).cast("double")

    both = F.sqrt(spread("xx", "sx", "sx")) * F.sqrt(spread("yy", "sy", "sy"))
    value = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), spread("xy", "sx", "sy") / F.nullif(both, F.lit(0.0))))
    # greatest and least skip NULL, so an undefined correlation is kept apart.
    return sums.where("n_days > 1").select(*PAIR, "reference_currency", "n_days", F.when(both > 0, value).alias("correlation"))


def trend_periods(metrics: DataFrame) -> DataFrame:
    """The rising and falling trends of each pair: runs of rows with the short moving average
    above or below the long one. Rows with equal averages go on with the trend before them."""
    series = Window.partitionBy(*PAIR).orderBy("source_date")
    sign = F.when(F.col("ma_7d") > F.col("ma_30d"), "up").when(F.col("ma_7d") < F.col("ma_30d"), "down")
    trend = F.last(sign, ignorenulls=True).over(series)
    rows = metrics.withColumn("trend", trend).where("trend is not null")
    turns = F.coalesce((F.col("trend") != F.lag("trend").over(series)).cast("int"), F.lit(0))
    rows = rows.withColumn("turns", turns).withColumn("period", F.sum("turns").over(series))
    runs = rows.groupBy(*PAIR, "period").agg(
        F.min("source_date").alias("start_date"), F.max("source_date").alias("end_date"), F.first("trend").alias("trend"),
        F.count("*").alias("n_rows"), F.min_by("rate", "source_date").alias("start_rate"), F.max_by("rate", "source_date").alias("end_rate"),
    )
    change = F.round((F.col("end_rate") - F.col("start_rate")) / F.nullif("start_rate", F.lit(0)) * F.lit(100), 4).cast(CHANGE_PCT)
    return runs.select(*PAIR, "start_date", "end_date", "trend", "n_rows", "start_rate", "end_rate", change.alias("change_pct"))
