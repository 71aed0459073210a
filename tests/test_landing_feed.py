"""Landing ids, the HTTP feed source (through a stand-in transport) and its retries."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ratemart.plans.landing import land
from ratemart.session import scratch_dir
from ratemart.sources import feed
from ratemart.sources.tables import landing_log


def test_landing_numbers_consecutively_in_order_and_skips_empty(spark, small):
    log = scratch_dir(spark, "test-landing")
    responses = landing_log(spark, small).select(F.col("id").alias("arrival"), "fetched_at", "source", "payload")
    landed = land(spark, responses, log, ["arrival"]).orderBy("id").collect()
    kept = responses.where(F.regexp_replace("payload", r"\s", "") != "[]").orderBy("arrival").collect()
    assert [r.id for r in landed] == list(range(1, len(kept) + 1))
    assert [r.payload for r in landed] == [r.payload for r in kept]
    more = land(spark, responses.limit(3), log, ["arrival"])
    assert sorted(r.id for r in more.collect()) == [len(kept) + 1, len(kept) + 2, len(kept) + 3]


def test_feed_reads_one_batch_per_chunk_with_retries(spark):
    feed.register(spark)
    df = (
        spark.read.format("ratefeed")
        .option("url", "http://feed.invalid/rates")
        .option("start", "2024-01-01")
        .option("end", "2024-03-10")
        .option("chunk_days", "31")
        .option("transport", "tests.fake_feed:respond")
        .load()
    )
    rows = df.collect()
    assert len(rows) == 3 and {r.source for r in rows} == {"ecb"}
    assert all('"quote": "SGD"' in r.payload for r in rows)


def test_feed_fails_on_other_statuses():
    from tests import fake_feed

    with pytest.raises(feed.FeedError):
        feed.fetch_with_retries(fake_feed.refuse, "u", {}, sleep=lambda s: None)


def test_retry_gives_up_after_three_retries():
    calls = []

    def busy(url, params, timeout):
        calls.append(timeout)
        return 503, ""

    waits = []
    with pytest.raises(feed.FeedError):
        feed.fetch_with_retries(busy, "u", {}, sleep=waits.append)
    assert len(calls) == 4 and waits == [1.0, 2.0, 4.0] and calls[0] == 10
