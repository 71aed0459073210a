"""Table schemas, keys and the default parameters of the rate warehouse."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

# Natural key of staged rates and metrics, and the key of one time series.
KEY = ("source_date", "base_currency", "target_currency")
PAIR = ("base_currency", "target_currency")
FACT_KEY = ("date_key", "base_currency", "target_currency")

# The four fields of a feed record, as the provider names them.
RECORD_FIELDS = ("date", "base", "quote", "rate")

# Star rates are stored as NUMERIC(12, 6); codes as CHAR(3).
STAR_RATE = T.DecimalType(12, 6)
CHANGE_PCT = T.DecimalType(22, 4)
CODE_LENGTH = 3

# Calendar dimension bounds, inclusive (4,018 days).
CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)

# First fetch date when staging is empty.
DEFAULT_START_DATE = dt.date(2024, 1, 1)

# Window frames of the moving averages and volatility, in rows.
SHORT_FRAME = 7
LONG_FRAME = 30

# Accepted values of the declared data tests: base USD; quotes THB, JPY, EUR, GBP, SGD.
ACCEPTED_BASES = ("USD",)
ACCEPTED_TARGETS = ("THB", "JPY", "EUR", "GBP", "SGD")

# Seed of the currency dimension when no listings are given: code and display name.
SEED_CURRENCIES = (
    ("USD", "US Dollar"),
    ("THB", "Thai Baht"),
    ("JPY", "Japanese Yen"),
    ("EUR", "Euro"),
    ("GBP", "British Pound Sterling"),
    ("SGD", "Singapore Dollar"),
)

# The landing log: one row per provider response.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("fetched_at", T.TimestampType(), False),
        T.StructField("source", T.StringType(), False),
        T.StructField("payload", T.StringType(), False),
    ]
)

# The warehouse mirror and its NDJSON load: the same columns, all nullable.
MIRROR_SCHEMA = T.StructType([T.StructField(f.name, f.dataType, True) for f in RAW_SCHEMA.fields])

STAGING_STAR_SCHEMA = T.StructType(
    [
        T.StructField("source_date", T.DateType()),
        T.StructField("base_currency", T.StringType()),
        T.StructField("target_currency", T.StringType()),
        T.StructField("rate", STAR_RATE),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

FACT_SCHEMA = T.StructType(
    [
        T.StructField("date_key", T.IntegerType()),
        T.StructField("base_currency", T.StringType()),
        T.StructField("target_currency", T.StringType()),
        T.StructField("rate", STAR_RATE),
        T.StructField("refreshed_at", T.TimestampNTZType()),
    ]
)

METRIC_COLUMNS = ("prev_rate", "daily_change_pct", "ma_7d", "ma_30d", "volatility_30d")
METRICS_COLUMNS = KEY + ("rate",) + METRIC_COLUMNS

# Fixed clock of reproducible runs: the run time stamped on audit columns and the as-of date.
FIXED_RUN_TS = dt.datetime(2027, 1, 1, 0, 0, 0)
FIXED_AS_OF = dt.date(2026, 12, 31)
