"""The history of the landing log loaded day by day, as if each fetch day had been a run of its own.

One job stages the batches of all outstanding days, each day by itself, and writes them;
hundreds of small jobs, one after the other, would do the same far more slowly. The days are
then committed in order, each for staging and fact at once. A later day's row takes the place of
an earlier one with the same key when the tables are read. So every day's state stays
readable, and a replay that was stopped goes on after the last committed day.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratemart.operators import commits
from ratemart.operators.checks import enforce, fact_violations
from ratemart.operators.commits import Commit
from ratemart.operators.latest import latest_per_key
from ratemart.plans import marts, staging, warehouse
from ratemart.schemas import FACT_KEY, FACT_SCHEMA, KEY, STAGING_STAR_SCHEMA

TABLE = "replay"
DAY = "fetch_day"
THROUGH = "through"  # note: the last committed day of each replay's rows
STAGING, FACT = "staging", "fact"
_DAY = T.StructField(DAY, T.DateType())
_KEYS = {
    STAGING: (KEY, T.StructType([*STAGING_STAR_SCHEMA, _DAY])),
    FACT: (FACT_KEY, T.StructType([*FACT_SCHEMA, _DAY])),
}


def completed(spark: SparkSession, root: str) -> dt.date | None:
    """The last fetch day that has been loaded; None before the first."""
    now = warehouse.current(spark, root, TABLE)
    return dt.date.fromisoformat(now.note(THROUGH)[-1]) if now else None


def replay(
    spark: SparkSession, root: str, landed: DataFrame, currency_codes: DataFrame, *, run_ts: dt.datetime | None = None
) -> int:
    """Load every UTC fetch day of ``landed`` after the last completed one; the number of days.

    Within a day the latest fetched rate of a key counts, and records without a rate are left
    out, as in ``staging_star``. If any row breaks a constraint of the fact, no day is loaded.
    """
    path, last = warehouse.location(root, TABLE), completed(spark, root)
    if last:
        landed = landed.where(F.col("fetched_at") >= F.lit(last + dt.timedelta(days=1)).cast("timestamp"))
    records = staging.typed_star_records(warehouse.trusted(spark, root, landed)).withColumn(DAY, F.to_date("fetched_at"))
    rows = latest_per_key(records, (DAY, *KEY), staging.LATEST_ORDER)
    rows = rows.select(*KEY, "rate", staging.run_timestamp(run_ts).alias("loaded_at"), DAY)
    staged = commits.write_data(spark, path, rows)[""]
    new = spark.read.schema(rows.schema).parquet(f"{path}/{staged}")
    count = sorted(new.groupBy(DAY).count().collect())
    if not count:
        return 0
    facts = marts.fact_rows(new, run_ts=run_ts, keep=(DAY,))
    enforce(fact_violations(facts.groupBy(*FACT_KEY).agg(F.max("rate").alias("rate")), currency_codes), FACT)
    folders = {STAGING: staged, FACT: commits.write_data(spark, path, facts)[""]}

    now = warehouse.current(spark, root, TABLE) or Commit(-1, 0, rows.schema, notes={THROUGH: []})
    earlier = now.note(THROUGH)
    parts = now.parts | {f"{table}-{len(earlier):06d}": folder for table, folder in folders.items()}
    for day, n in count:
        now = Commit(now.version + 1, now.rows + n, rows.schema, parts, {THROUGH: [*earlier, str(day)]})
        commits.publish(spark, path, now)
    return len(count)


def as_of(spark: SparkSession, root: str, table: str, day: dt.date | None = None) -> DataFrame:
    """STAGING or FACT after the loads up to ``day``, or after all of them."""
    key, schema = _KEYS[table]
    now, path = warehouse.current(spark, root, TABLE), warehouse.location(root, TABLE)
    # Each replay wrote all days then outstanding; those after its last committed day don't count.
    runs = [
        commits.read(spark, path, now, parts=[f"{table}-{i:06d}"], schema=schema)
        .where(F.col(DAY) <= F.lit(min(last, str(day or last))).cast("date"))
        for i, last in enumerate(now.note(THROUGH))
    ]
    return latest_per_key(reduce(DataFrame.unionByName, runs), key, [DAY]).drop(DAY)
