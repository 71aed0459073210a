"""Stored tables change all at once, wherever a write stops. All rows are made up."""

import datetime as dt
from pathlib import Path

import pytest

from ratemart.operators import commits
from ratemart.operators.merge import upsert
from ratemart.session import scratch_dir

SCHEMA = "k int, day date, v string"
MONTH = "year(day) * 100 + month(day)"


def rows(spark, *values):
    return spark.createDataFrame([(k, dt.date(2024, m, 1), v) for k, m, v in values], SCHEMA)


def held(spark, path):
    return {r.k: r.v for r in commits.read(spark, path, commits.latest(spark, path)).collect()}


@pytest.fixture
def table(spark):
    path = scratch_dir(spark, "table")
    upsert(spark, path, rows(spark, (1, 1, "a"), (2, 1, "b"), (3, 2, "c"), (4, 3, "d")), ["k", "day"], MONTH, notes={"read": 1, "by": "test"})
    return path


def test_counts_and_notes_are_committed_with_the_rows(spark, table):
    counts = upsert(spark, table, rows(spark, (2, 1, "B"), (5, 1, "e"), (6, 4, "f")), ["k", "day"], MONTH, notes={"read": 2})
    assert (counts.inserted, counts.updated, counts.untouched, counts.affected) == (2, 1, 3, 3)
    assert held(spark, table) == {1: "a", 2: "B", 3: "c", 4: "d", 5: "e", 6: "f"}
    now = commits.latest(spark, table)
    assert (now.version, now.rows, now.notes) == (1, 6, {"read": 2, "by": "test"})
    assert sorted(now.parts) == ["202401", "202402", "202403", "202404"]


def test_untouched_partitions_are_neither_read_nor_counted(spark, table):
    now = commits.latest(spark, table)
    for file in Path(table, now.parts["202402"]).glob("*.parquet"):
        file.write_bytes(b"no longer readable")
    assert upsert(spark, table, rows(spark, (4, 3, "D")), ["k", "day"], MONTH).untouched == 3
    assert commits.latest(spark, table).parts["202402"] == now.parts["202402"]


@pytest.mark.parametrize("step", ["write_data", "publish"])
@pytest.mark.parametrize("done", [False, True])
def test_a_stopped_write_leaves_the_old_or_the_new_table(spark, table, monkeypatch, step, done):
    """The write stops before or after each of its steps, then runs again."""
    real = getattr(commits, step)

    def stopped(*args, **kwargs):
        if done:
            real(*args, **kwargs)
        raise KeyboardInterrupt

    before, change = held(spark, table), rows(spark, (1, 1, "A"), (4, 3, "D"), (7, 7, "g"))
    after = before | {1: "A", 4: "D", 7: "g"}
    monkeypatch.setattr(commits, step, stopped)
    with pytest.raises(KeyboardInterrupt):
        upsert(spark, table, change, ["k", "day"], MONTH)
    assert held(spark, table) == (after if step == "publish" and done else before)
    monkeypatch.undo()
    upsert(spark, table, change, ["k", "day"], MONTH)
    assert held(spark, table) == after and commits.latest(spark, table).rows == 5


def test_a_failing_write_removes_its_own_data(spark, table):
    folders = sorted(p.name for p in Path(table).iterdir())
    bad = rows(spark, (1, 1, "x")).selectExpr("k", "day", "cast(cast(v as int) as string) as v")
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        commits.write_data(spark, table, bad)
    assert sorted(p.name for p in Path(table).iterdir()) == folders


def test_the_second_of_two_writers_fails(spark, table):
    now = commits.latest(spark, table)
    commits.publish(spark, table, commits.Commit(1, 0, now.schema))
    with pytest.raises(commits.ConcurrentWriteError):
        commits.publish(spark, table, commits.Commit(1, 9, now.schema))
    assert commits.latest(spark, table).rows == 0 and held(spark, table) == {}
