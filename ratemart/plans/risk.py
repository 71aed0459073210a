"""What holdings in several currencies could lose in a day, by replaying past rate changes.

Every past day is a scenario: its rate changes are applied to today's holdings. The scenarios are
one number per day and currency, so they go to every task as a small matrix, and the losses of an
owner are computed and ranked where the owner's row is.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratemart.plans.conversion import dollar_rates
from ratemart.schemas import ACCEPTED_TARGETS, FIXED_AS_OF

TAIL = 100  # one loss in this many is worse than the value at risk


def scenarios(staged: DataFrame, currencies: Sequence[str], as_of: dt.date) -> tuple[list[float], list[list[float]]]:
    """The latest dollar rate of each currency, and for each day on which all currencies have a
    rate and an earlier one, the share of its dollar value that each lost since that one.

    Both come to the driver: one row per calendar day at most. Without a scenario both are empty.
    """
    rates = dollar_rates(staged).where(F.col("currency").isin(*currencies) & (F.col("source_date") <= F.lit(as_of)))
    rate = F.col("rate").cast("double")
    before = F.lag(rate).over(Window.partitionBy("currency").orderBy("source_date"))
    lost = rates.withColumn("lost", 1 - before / rate).where("lost is not null").groupBy("source_date")
    days = lost.agg(*[F.max(F.when(F.col("currency") == c, F.col("lost"))).alias(c) for c in currencies]).dropna()
    found = [list(row)[1:] for row in days.orderBy("source_date").collect()]
    if not found:
        return [], []
    latest = dict(rates.groupBy("currency").agg(F.max_by(rate, "source_date")).collect())
    return [latest[c] for c in currencies], found


def value_at_risk(
    holdings: DataFrame, staged: DataFrame, owner: str, currencies: Sequence[str] = ACCEPTED_TARGETS, as_of: dt.date = FIXED_AS_OF
) -> DataFrame:
    """Value and risk of the ``holdings`` (owner, currency, amount) of each owner, in dollars.

    ``value_at_risk`` is the loss that one scenario in a hundred exceeds, ``expected_shortfall``
    the mean of the losses from there on; a gain is a negative loss. A NULL amount counts as 0.
    All three are NULL where the rates give no scenario.
    """
    latest, days = scenarios(staged, currencies, as_of)
    own = [F.coalesce(F.sum(F.when(F.col("currency") == c, F.col("amount").cast("double"))), F.lit(0.0)).alias(c) for c in currencies]
    owners = holdings.groupBy(owner).agg(*own)
    names = ("value_usd", "value_at_risk", "expected_shortfall")
    if not days:
        return owners.select(owner, *[F.lit(None).cast("double").alias(n) for n in names])
    changes, worst = np.array(days).T, len(days) // TAIL + 1

    def losses(values: pd.Series) -> pd.DataFrame:
        ranked = np.sort(np.stack(values.to_numpy()) @ changes, axis=1)[:, -worst:]
        return pd.DataFrame({"value_at_risk": ranked[:, 0], "expected_shortfall": ranked.mean(axis=1)})

    tail = F.pandas_udf(losses, "value_at_risk double, expected_shortfall double")
    values = [F.col(c) / F.lit(rate) for c, rate in zip(currencies, latest, strict=True)]
    rows = owners.select(owner, sum(values[1:], values[0]).alias("value_usd"), tail(F.array(*values)).alias("tail"))
    return rows.select(owner, "value_usd", "tail.value_at_risk", "tail.expected_shortfall")
