"""Staging: typed, deduplicated rates, one row per date and currency pair.

Two builds read the same kind of raw batches:

- the **star** build replays the landing log strictly: payloads must be arrays, codes are cut
  to three characters, rates become ``decimal(12,6)`` straight from their text (rounded half
  up, never through a double), and a value that cannot be typed fails the job;
- the **wide** build reads the warehouse mirror leniently: non-array payloads are skipped,
  codes are kept as sent and rates are doubles, so dirty values survive for the data tests.

Both drop records without a rate *before* choosing the latest one, so a newer NULL never
erases an older rate, and both keep per key the record of the latest fetch (then the higher
batch id, then the later array position).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratemart.operators.latest import latest_per_key
from ratemart.operators.records import BATCH_COLUMNS, lenient_records, records
from ratemart.schemas import CODE_LENGTH, KEY, STAR_RATE

# Order deciding which record of a key is the latest.
LATEST_ORDER = ("fetched_at", "id", "pos")


def run_timestamp(run_ts: dt.datetime | None) -> Column:
    """The audit time stamped on written rows: ``run_ts``, or the current time."""
    if run_ts is None:
        return F.localtimestamp()
    return F.lit(run_ts).cast("timestamp_ntz")


def parse_date(text: Column) -> Column:
    """ISO ``yyyy-MM-dd`` text to DATE; malformed text fails the job (ANSI mode)."""
    return F.to_date(text, "yyyy-MM-dd")


def star_code(text: Column) -> Column:
    """A currency code as the star build stores it: the first three characters, case kept."""
    return F.substring(text, 1, CODE_LENGTH)


def star_rate(text: Column) -> Column:
    """Rate text to ``decimal(12,6)``, half up; overflow or non-numeric text fails the job."""
    return text.cast(STAR_RATE)


def typed_star_records(batches: DataFrame, *, keep_null_rates: bool = False) -> DataFrame:
    """Star-typed records with their batch columns and position.

    Columns: id, fetched_at, source, pos, source_date, base_currency, target_currency, rate.
    Records without a rate are dropped unless ``keep_null_rates``; they are then kept with a
    NULL rate, and only their date and codes are typed.
    """
    recs = records(batches, strict=True)
    if not keep_null_rates:
        recs = recs.where(F.col("rate_text").isNotNull())
    return recs.select(
        *BATCH_COLUMNS,
        "pos",
        parse_date(F.col("date_text")).alias("source_date"),
        star_code(F.col("base_text")).alias("base_currency"),
        star_code(F.col("quote_text")).alias("target_currency"),
        star_rate(F.col("rate_text")).alias("rate"),
    )


def staging_star(batches: DataFrame, *, run_ts: dt.datetime | None = None) -> DataFrame:
    """Replay landed batches into star staging: key, ``rate`` decimal(12,6), ``loaded_at``.

    Reads every batch it is given (the whole log is the replay path); replaying twice gives
    the same rows.
    """
    latest = latest_per_key(typed_star_records(batches), KEY, LATEST_ORDER)
    return latest.select(*KEY, "rate", run_timestamp(run_ts).alias("loaded_at"))


def typed_wide_records(batches: DataFrame) -> DataFrame:
    """Wide-typed records with a non-NULL rate: batch columns, pos, key, ``rate`` double."""
    return (
        lenient_records(batches)
        .where(F.col("rate").isNotNull())
        .select(
            *BATCH_COLUMNS,
            "pos",
            parse_date(F.col("date_text")).alias("source_date"),
            F.col("base_text").alias("base_currency"),
            F.col("quote_text").alias("target_currency"),
            "rate",
        )
    )


def staging_wide(batches: DataFrame) -> DataFrame:
    """Lenient staging of mirrored batches: key as sent, ``rate`` double, one row per key.

    NULL key parts form their own groups, a NULL fetch time counts as the oldest, and exact
    repeated mirror rows change nothing.
    """
    latest = latest_per_key(typed_wide_records(batches), KEY, LATEST_ORDER)
    return latest.select(*KEY, "rate")
