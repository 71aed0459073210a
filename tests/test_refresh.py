"""Refreshing stored metrics reads and changes only what a revision reaches. Rates are made up."""

import datetime as dt
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ratemart.plans import marts, refresh, warehouse
from ratemart.schemas import KEY, METRICS_COLUMNS
from ratemart.session import scratch_dir

DAYS = [d for i in range(900) if (d := dt.date(2024, 1, 1) + dt.timedelta(days=i)).weekday() < 5]


def frame(spark, rates):
    rows = [(*key, str(rate)) for key, rate in rates.items()]
    raw = spark.createDataFrame(rows, "source_date date, base_currency string, target_currency string, rate string")
    return raw.selectExpr(*KEY, "cast(rate as decimal(12,6)) rate", "timestamp_ntz'2027-01-01 00:00:00' loaded_at")


def load(spark, root, rates):
    staged = frame(spark, rates)
    warehouse.upsert_staging(spark, root, staged)
    return refresh.refresh_metrics(spark, root, staged)


@pytest.fixture(scope="module")
def rates():
    draw = random.Random(4)
    daily = {(d, "USD", t): draw.uniform(0.5, 2) for d in DAYS for t in ("AAA", "BBB")}
    monthly = {(d, "USD", "CCC"): draw.uniform(0.5, 2) for d in DAYS if d.day <= 3}  # 29 rows reach back years
    ended = {(d, "USD", "DDD"): draw.uniform(0.5, 2) for d in DAYS[300:330]}
    return {k: round(v, 6) for k, v in (daily | monthly | ended).items()}


def metrics(df):
    return {tuple(r)[:3]: tuple(r)[3:] for r in df.select(*METRICS_COLUMNS).collect()}


def test_refreshes_equal_a_full_computation(spark, rates):
    root, rates = scratch_dir(spark, "refresh"), dict(rates)
    first = frame(spark, rates)
    warehouse.upsert_staging(spark, root, first)
    warehouse.upsert_metrics(spark, root, marts.metrics_from_staging(first))
    loads = [
        {(DAYS[500], "USD", "AAA"): 9.5},  # amid a series
        {(DAYS[0], "USD", "BBB"): 9.5, (DAYS[-1], "USD", "AAA"): 3.25},  # at both ends
        {next(k for k in rates if k[2] == "CCC" and k[0] > DAYS[300]): 7.0},  # rows far apart
        {(DAYS[-1] + dt.timedelta(days=n), "USD", t): 1.5 for n in (1, 40) for t in ("AAA", "EEE")},  # new days, new pair
        {(DAYS[310], "USD", "DDD"): rates[DAYS[310], "USD", "DDD"]},  # sent again without a change
    ]
    for i, change in enumerate(loads):
        rates |= change
        counts = load(spark, root, change)
        assert metrics(warehouse.read_stored(spark, root, warehouse.METRICS)) == metrics(marts.metrics_from_staging(frame(spark, rates)))
        assert counts.affected == {0: 30, 4: 0}.get(i, counts.affected)


def test_months_beyond_reach_are_not_read(spark, rates):
    daily = {k: v for k, v in rates.items() if k[2] in ("AAA", "BBB")}
    root = scratch_dir(spark, "refresh")
    first = frame(spark, daily)
    warehouse.upsert_staging(spark, root, first)
    warehouse.upsert_metrics(spark, root, marts.metrics_from_staging(first))
    load(spark, root, {(DAYS[-2], "USD", "AAA"): 3.0})
    for table in (warehouse.STAGING, warehouse.METRICS):
        commit = warehouse.current(spark, root, table)
        for month in [m for m in commit.parts if m < "202602"]:
            for file in Path(warehouse.location(root, table), commit.parts[month]).glob("*.parquet"):
                file.write_bytes(b"no longer readable")
    new = {(DAYS[-1], "USD", "AAA"): 4.0, (DAYS[-1], "USD", "NEW"): 1.0}
    assert load(spark, root, new).affected == 2


def test_runs_of_months():
    months = [f"2024{m:02}" for m in range(1, 13)]
    assert refresh.month_runs(months, {"202403", "202411"}, 1) == [["202402", "202403", "202404"], ["202410", "202411", "202412"]]
    assert refresh.month_runs(months, {"202401"}, 20) == [months] and refresh.month_runs([], {"202401"}, 1) == []


def test_touched_keys_are_computed_once(spark, rates):
    root, first, computed = scratch_dir(spark, "refresh"), frame(spark, rates), spark.sparkContext.accumulator(0)
    warehouse.upsert_staging(spark, root, first)
    warehouse.upsert_metrics(spark, root, marts.metrics_from_staging(first))

    def counted(code):
        computed.add(1)
        return code

    staged = frame(spark, {(DAYS[500], "USD", "AAA"): 9.5})
    warehouse.upsert_staging(spark, root, staged)
    refresh.refresh_metrics(spark, root, staged.withColumn("target_currency", F.udf(counted)("target_currency")))
    assert computed.value == 1
