"""Streams over the landing log lose and repeat nothing. All rates are made up."""

import datetime as dt
import os

from ratemart.plans import incremental, landing, staging, warehouse
from ratemart.schemas import RAW_SCHEMA
from ratemart.session import scratch_dir
from ratemart.streaming.landing import mirror_stream, staging_stream


def _land(spark, log, first, rate):
    rows = [
        (i, dt.datetime(2024, 1, 2 + i), "ecb", f'[{{"date":"2024-01-02","base":"USD","quote":"EUR","rate":{rate}}}]')
        for i in range(first, first + 2)
    ]
    responses = spark.createDataFrame(rows, "arrival int, fetched_at timestamp, source string, payload string")
    return landing.land(spark, responses, log, ["arrival"])


def _ids(spark, path):
    return sorted(r.id for r in incremental.read_mirror(spark, path).collect())


def test_mirror_stream_over_landed_log(spark):
    log, target = scratch_dir(spark, "log"), scratch_dir(spark, "mirror")
    _land(spark, log, 0, 0.9)
    first = scratch_dir(spark, "progress")
    mirror_stream(spark, log, target, first, 0).awaitTermination()
    assert _ids(spark, target) == [1, 2]
    # What a killed load leaves behind is ignored.
    os.makedirs(f"{target}/_incoming-left")
    _land(spark, log, 2, 0.9)
    mirror_stream(spark, log, target, first, 0).awaitTermination()
    assert _ids(spark, target) == [1, 2, 3, 4]
    _land(spark, log, 4, 0.9)
    mirror_stream(spark, log, target, scratch_dir(spark, "progress"), 0).awaitTermination()
    assert _ids(spark, target) == [1, 2, 3, 4, 5, 6]


def test_stream_revises_staging_built_by_a_batch(spark):
    log, root = scratch_dir(spark, "log"), scratch_dir(spark, "staging")
    _land(spark, log, 0, 0.9)
    raw = spark.read.schema(RAW_SCHEMA).option("recursiveFileLookup", "true").parquet(log)
    warehouse.upsert_staging(spark, root, staging.staging_star(raw))
    _land(spark, log, 2, 0.95)
    staging_stream(spark, log, root, scratch_dir(spark, "progress")).awaitTermination()
    (row,) = warehouse.read_stored(spark, root, warehouse.STAGING).collect()
    assert float(row.rate) == 0.95
