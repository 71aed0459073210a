"""Top one row per key: the latest version of each keyed record wins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Keep, per distinct ``keys`` value, the row that sorts last by ``order``.

    ``order`` lists columns from most to least significant, compared ascending with NULL
    smallest, so a NULL never beats a value. NULL key parts form their own group.

    Plan: ``row_number() == 1`` becomes a ``WindowGroupLimit`` that keeps one row per key in
    each map task before the shuffle, so a key that arrives millions of times (one hot pair
    re-fetched by every provider) still sends at most one row per task across the network.
    The shuffle is on the full key, never on the pair alone, so a hot pair spreads over
    its dates.
    """
    descending = [
        (F.col(c) if isinstance(c, str) else c).desc_nulls_last() for c in order
    ]
    w = Window.partitionBy(*keys).orderBy(*descending)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
