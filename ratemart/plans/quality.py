"""The nine declared data tests of the warehouse build, run as one report.

Three tests cover the mirror's staging (rate above zero, accepted targets, no future dates)
and six the wide table (four not-null tests, accepted base, unique key). Each model's tests
are one aggregation pass (``count_if`` and distinct counts), plus one grouped count for key
uniqueness; nothing is written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratemart.operators.checks import check_unique_key
from ratemart.schemas import ACCEPTED_BASES, ACCEPTED_TARGETS, FIXED_AS_OF, KEY

TEST_NAMES = (
    "staging_rate_positive",
    "staging_target_accepted",
    "staging_date_not_future",
    "mart_date_not_null",
    "mart_base_not_null",
    "mart_base_accepted",
    "mart_target_not_null",
    "mart_rate_not_null",
    "mart_key_unique",
)


def _distinct_bad(column: str, accepted) -> F.Column:
    c = F.col(column)
    return F.count_distinct(F.when(c.isNotNull() & ~c.isin(*accepted), c))


def staging_tests(staging: DataFrame, as_of: dt.date = FIXED_AS_OF) -> DataFrame:
    """Failures of the staging tests, one row per test."""
    agg = staging.agg(
        F.count_if(F.col("rate") <= 0).alias("staging_rate_positive"),
        _distinct_bad("target_currency", ACCEPTED_TARGETS).alias("staging_target_accepted"),
        F.count_if(F.col("source_date") > F.lit(as_of)).alias("staging_date_not_future"),
    )
    return _long(agg, TEST_NAMES[:3])


def mart_tests(wide: DataFrame) -> DataFrame:
    """Failures of the wide table's tests, one row per test."""
    agg = wide.agg(
        F.count_if(F.col("source_date").isNull()).alias("mart_date_not_null"),
        F.count_if(F.col("base_currency").isNull()).alias("mart_base_not_null"),
        _distinct_bad("base_currency", ACCEPTED_BASES).alias("mart_base_accepted"),
        F.count_if(F.col("target_currency").isNull()).alias("mart_target_not_null"),
        F.count_if(F.col("rate").isNull()).alias("mart_rate_not_null"),
    )
    unique = check_unique_key(wide, KEY).agg(F.count(F.lit(1)).alias("mart_key_unique"))
    return _long(agg, TEST_NAMES[3:8]).unionByName(_long(unique, TEST_NAMES[8:]))


def _long(one_row: DataFrame, names) -> DataFrame:
    pairs = ", ".join(f"'{n}', CAST({n} AS BIGINT)" for n in names)
    return one_row.selectExpr(f"stack({len(names)}, {pairs}) AS (test_name, failures)").select(
        "test_name",
        "failures",
        F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status"),
    )
