"""A day-by-day replay of the landing log, stopped and resumed, ends like one full load."""

import datetime as dt

import pytest

from ratemart.operators import commits
from ratemart.operators.checks import ConstraintViolation
from ratemart.plans import marts, replay, staging
from ratemart.schemas import FACT_KEY, KEY
from ratemart.session import scratch_dir
from ratemart.sources.tables import landing_log, listings


def values(df, key):
    return sorted(tuple(r) for r in df.select(*key, "rate").collect())


def test_a_stopped_replay_resumes_and_ends_like_one_load(spark, small, monkeypatch):
    root, log, codes = scratch_dir(spark, "replay"), landing_log(spark, small), listings(spark, small).select("currency_code")
    log = log.where("fetched_at < '2024-03-01'")
    real, published = commits.publish, []

    def publish(spark, path, commit):
        if len(published) == 15:
            raise KeyboardInterrupt
        published.append(commit.note(replay.THROUGH)[-1])
        real(spark, path, commit)

    monkeypatch.setattr(commits, "publish", publish)
    with pytest.raises(KeyboardInterrupt):
        replay.replay(spark, root, log, codes)
    monkeypatch.undo()
    day = replay.completed(spark, root)
    assert day.isoformat() == published[-1]
    early = staging.staging_star(log.where(f"fetched_at < timestamp'{day}' + interval 1 day"))
    assert values(replay.as_of(spark, root, replay.STAGING, day), KEY) == values(early, KEY)
    days = {r[0] for r in log.selectExpr("to_date(fetched_at)").distinct().collect()}
    assert 0 < replay.replay(spark, root, log, codes) <= len([d for d in days if d > day])
    full = staging.staging_star(log)
    assert values(replay.as_of(spark, root, replay.STAGING), KEY) == values(full, KEY)
    assert values(replay.as_of(spark, root, replay.FACT), FACT_KEY) == values(marts.fact_rows(full), FACT_KEY)
    assert replay.replay(spark, root, log, codes) == 0


def test_a_refused_row_loads_no_day(spark):
    # The rate is made up; its currency is not listed.
    payload = '[{"date":"2024-01-02","base":"USD","quote":"XXX","rate":1.5}]'
    log = spark.createDataFrame([(1, dt.datetime(2024, 1, 2), "ecb", payload)], "id long, fetched_at timestamp, source string, payload string")
    root, codes = scratch_dir(spark, "replay"), spark.createDataFrame([("USD",)], "currency_code string")
    with pytest.raises(ConstraintViolation):
        replay.replay(spark, root, log, codes)
    assert replay.completed(spark, root) is None
