"""What a staged rate was at any earlier moment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratemart.plans.staging import LATEST_ORDER
from ratemart.schemas import KEY


def rate_versions(records: DataFrame) -> DataFrame:
    """Every value that each key's current rate has had, with the time it was current.

    ``records`` are typed records with a rate. A version is current from ``known_from`` until
    just before ``known_to`` (NULL: still). Deliveries that repeat the current rate change
    nothing; a value that returns after another one is a new version. Of records fetched at the
    same moment only the last counts. One shuffle, on the full key, serves all steps.
    """
    series = Window.partitionBy(*KEY).orderBy(*LATEST_ORDER)
    following = F.lead("fetched_at").over(series)
    states = records.withColumn("following", following).where("following is null or following > fetched_at")
    before = F.lag("rate").over(series)
    changes = states.withColumn("before", before).where("before is null or before <> rate")
    return changes.select(
        *KEY, "rate", F.col("fetched_at").alias("known_from"), F.lead("fetched_at").over(series).alias("known_to")
    )


def known_at(versions: DataFrame, moment: dt.datetime) -> DataFrame:
    """The staged rates as they were at ``moment``."""
    at = F.lit(moment).cast("timestamp")
    current = (F.col("known_from") <= at) & (F.col("known_to").isNull() | (F.col("known_to") > at))
    return versions.where(current).select(*KEY, "rate")
