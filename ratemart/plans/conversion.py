"""Amounts in several currencies converted to US dollars at the rate known for their day.

Rates are published on some days only, and an amount takes the last one on or before its day.
With a handful of currencies, joining by currency and searching for the day would put all
amounts of a currency in one task. So each rate is carried forward to every day it holds for
first, which gives one small row per currency and day, and a plain join by both does the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BASE = "USD"


def dollar_rates(staged: DataFrame) -> DataFrame:
    """The usable rates against the dollar: how much of ``currency`` one dollar buys."""
    usable = staged.where((F.col("base_currency") == BASE) & (F.col("rate") > 0))
    return usable.withColumn("currency", F.col("target_currency"))


def carried_forward(rates: DataFrame, first: Column, last: Column, series: tuple[str, ...] = ("currency",)) -> DataFrame:
    """For each series and day from ``first`` to ``last``: the latest rate on or before that day
    and its date (``day``, ``rate_date``, ``rate``). Days before the first rate have no row."""
    following = F.lead("source_date").over(Window.partitionBy(*series).orderBy("source_date"))
    start, end = F.greatest("source_date", first), F.least(F.date_sub("following", 1), last)
    held = rates.withColumn("following", following).select(*series, "source_date", "rate", start.alias("start"), end.alias("end"))
    days = F.explode(F.sequence("start", "end")).alias("day")
    return held.where("start <= end").select(*series, days, F.col("source_date").alias("rate_date"), "rate")


def converted(sales: DataFrame, staged: DataFrame) -> DataFrame:
    """``sales`` (with currency, order_date and amount) with ``rate_date``, ``rate`` and
    ``amount_usd``, which are NULL where no rate is known; no row is dropped."""
    first, last = sales.agg(F.min("order_date"), F.max("order_date")).first()
    daily = carried_forward(dollar_rates(staged), F.lit(first).cast("date"), F.lit(last).cast("date"))
    joined = sales.join(daily.withColumnRenamed("day", "order_date"), ["currency", "order_date"], "left")
    return joined.withColumn("amount_usd", F.col("amount") / F.col("rate").cast("double"))


def restated(sales: DataFrame, versions: DataFrame) -> DataFrame:
    """Monthly ``sales`` per currency in dollars, as reported when the month closed and with the
    rates known now.

    ``versions`` are the rates' versions. A month's report knows what was fetched before the next
    month began. Columns: year_number, month_number, currency, n_orders, n_restated (orders
    whose rate differs or was missing), reported_usd and restated_usd.
    """
    month = F.trunc("order_date", "month")
    first, last = (F.lit(m).cast("date") for m in sales.agg(F.min(month), F.max(month)).first())
    usable = dollar_rates(versions)
    start = F.greatest(F.trunc("source_date", "month"), first)
    # A version counts in the reports of the months that closed while it was current.
    reports = {
        "reported": (usable, F.greatest(start, F.trunc("known_from", "month")), F.least(F.add_months(F.trunc("known_to", "month"), -1), last)),
        "restated": (usable.where("known_to is null"), start, last),
    }
    orders = sales.withColumn("month", month)
    for name, (rates, start, end) in reports.items():
        months = F.explode(F.when(start <= end, F.sequence(start, end, F.expr("interval 1 month"))))
        daily = carried_forward(rates.withColumn("month", months), F.col("month"), F.last_day("month"), ("currency", "month"))
        daily = daily.select("currency", F.col("day").alias("order_date"), F.col("rate").alias(name))
        orders = orders.join(daily, ["currency", "order_date"], "left")
    usd = {name: F.sum(F.col("amount") / F.col(name).cast("double")).alias(f"{name}_usd") for name in reports}
    return orders.groupBy(F.year("month").alias("year_number"), F.month("month").alias("month_number"), "currency").agg(
        F.count("*").alias("n_orders"), F.count_if(~F.col("reported").eqNullSafe(F.col("restated"))).alias("n_restated"), *usd.values()
    )
