"""Two daily runs over a stand-in feed: the second starts at the first one's last date."""

import datetime as dt

import pytest

from ratemart.plans import incremental, warehouse
from ratemart.plans.daily_run import feed, next_start_date, run_daily
from ratemart.session import scratch_dir


@pytest.fixture
def listings(spark):
    # Made up for the test.
    return spark.createDataFrame(
        [(c, c.lower(), 2, dt.datetime(2020, 1, 1)) for c in ("USD", "THB", "JPY", "EUR", "GBP", "SGD")],
        "currency_code string, currency_name string, minor_units int, listed_at timestamp",
    )


def test_two_runs(spark, listings):
    root, mirror, export = (scratch_dir(spark, n) for n in ("elt", "elt-mirror", "elt-export"))
    opts = {"url": "http://feed.invalid/rates", "end": "2024-02-15", "chunk_days": "31", "transport": "tests.fake_feed:respond"}
    warehouse.init_warehouse(spark, root, listings)
    assert next_start_date(spark, root) == dt.date(2024, 1, 1)
    responses = feed(spark, opts)
    first = run_daily(spark, root, mirror, export, listings, responses, run_ts=dt.datetime(2024, 2, 15))
    assert first.landed == 2 and first.synced == 2 and first.fact.inserted == 10
    assert next_start_date(spark, root) == dt.date(2024, 2, 1)
    second = run_daily(spark, root, mirror, export, listings, responses, run_ts=dt.datetime(2024, 2, 16))
    assert second.start_date == dt.date(2024, 2, 1) and second.landed == 1 and second.synced == 1
    assert incremental.id_watermark(spark, mirror) == 3
    assert warehouse.read_stored(spark, root, warehouse.FACT).count() == 10


@pytest.mark.parametrize("step", ["warehouse.load_fact", "incremental.sync_mirror"])
def test_a_run_that_stopped_is_made_up_for(spark, listings, monkeypatch, step):
    """The step fails in the first run; the second run has nothing new to land."""
    root, mirror, export = (scratch_dir(spark, n) for n in ("elt", "elt-mirror", "elt-export"))
    payload = '[{"date":"2024-01-02","base":"USD","quote":"EUR","rate":1.5}]'
    answers = spark.createDataFrame([(dt.datetime(2024, 1, 2), "ecb", payload)], "fetched_at timestamp, source string, payload string")
    warehouse.init_warehouse(spark, root, listings)

    def fail(*args, **kwargs):
        raise InterruptedError

    monkeypatch.setattr(f"ratemart.plans.{step}", fail)
    with pytest.raises(InterruptedError):
        run_daily(spark, root, mirror, export, listings, lambda start: answers)
    monkeypatch.undo()
    report = run_daily(spark, root, mirror, export, listings, lambda start: answers.limit(0))
    assert (report.landed, report.synced, report.staging.affected) == (0, 1, 0)
    assert warehouse.read_stored(spark, root, warehouse.FACT).count() == 1 and incremental.id_watermark(spark, mirror) == 1
