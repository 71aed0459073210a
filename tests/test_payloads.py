"""Payload edge cases through both staging builds, on batches made up for the test."""

import datetime as dt
from decimal import Decimal as D

import pytest

from ratemart.plans.staging import staging_star, staging_wide
from ratemart.schemas import MIRROR_SCHEMA

T0 = dt.datetime(2024, 1, 2, 6, 0, 0)


def batches(spark, *rows):
    """rows: (id, hours after T0, payload)."""
    return spark.createDataFrame(
        [(i, T0 + dt.timedelta(hours=h), "test-feed", p) for i, h, p in rows], MIRROR_SCHEMA
    )


def rec(rate, date="2024-01-02", quote="EUR", base="USD", extra=""):
    rate_part = "" if rate is None else f', "rate": {rate}'
    return f'{{"date": "{date}", "base": "{base}", "quote": "{quote}"{rate_part}{extra}}}'


def star(spark, *rows):
    return {(r.source_date.isoformat(), r.base_currency, r.target_currency): r.rate for r in staging_star(batches(spark, *rows)).collect()}


def wide(spark, *rows):
    return {(r.source_date, r.base_currency, r.target_currency): r.rate for r in staging_wide(batches(spark, *rows)).collect()}


KEY = ("2024-01-02", "USD", "EUR")


def test_later_batch_wins(spark):
    assert star(spark, (1, 0, f"[{rec(0.9)}]"), (2, 1, f"[{rec(0.91)}]"))[KEY] == D("0.910000")


def test_null_or_absent_rate_never_erases(spark):
    got = star(spark, (1, 0, f"[{rec(0.9)}]"), (2, 1, f"[{rec('null')}]"), (3, 2, f"[{rec(None)}]"))
    assert got[KEY] == D("0.900000")


def test_same_fetch_time_higher_id_then_later_position(spark):
    assert star(spark, (1, 0, f"[{rec(0.9)}]"), (2, 0, f"[{rec(0.8)}, {rec(0.7)}]"))[KEY] == D("0.700000")


def test_empty_array_and_stray_elements(spark):
    got = star(spark, (1, 0, "[]"), (2, 0, f"[7, null, {rec(0.5)}]"))
    assert got == {KEY: D("0.500000")}


def test_string_rate_rounding_and_repeated_field(spark):
    got = star(
        spark,
        (1, 0, f"[{rec(chr(34) + '2.5' + chr(34), quote='JPY')}, {rec(1.2345675, quote='GBP')}, {rec(0.0000004, quote='SGD')}]"),
        (2, 0, f'[{{"date": "2024-01-02", "base": "USD", "quote": "THB", "rate": 1, "rate": 35.5}}]'),
    )
    assert got[("2024-01-02", "USD", "JPY")] == D("2.500000")
    assert got[("2024-01-02", "USD", "GBP")] == D("1.234568")
    assert got[("2024-01-02", "USD", "SGD")] == D("0.000000")
    assert got[("2024-01-02", "USD", "THB")] == D("35.500000")


def test_four_letter_quote_is_cut_before_deduplication(spark):
    got = star(spark, (1, 0, f"[{rec(0.9)}]"), (2, 1, f"[{rec(0.95, quote='EURO')}]"))
    assert got == {KEY: D("0.950000")}


def test_star_fails_on_object_payload_and_overflow(spark):
    with pytest.raises(Exception):
        star(spark, (1, 0, '{"error": "quota"}'))
    with pytest.raises(Exception):
        star(spark, (1, 0, f"[{rec(1000000)}]"))


def test_wide_skips_objects_and_keeps_dirty_values(spark):
    got = wide(
        spark,
        (1, 0, '{"error": "quota"}'),
        (2, 0, f'[{rec(1000000)}, {rec(-1, quote=" JPY")}, {rec(chr(123) + chr(34) + "x" + chr(34) + ": 1" + chr(125), quote="GBP")}]'),
        (3, 0, '[{"base": "USD", "quote": "EUR", "rate": 0.5}]'),
    )
    assert got[(dt.date(2024, 1, 2), "USD", "EUR")] == 1000000.0
    assert got[(dt.date(2024, 1, 2), "USD", " JPY")] == -1.0
    assert (dt.date(2024, 1, 2), "USD", "GBP") not in got
    assert got[(None, "USD", "EUR")] == 0.5


def test_wide_null_fetch_time_is_oldest(spark):
    df = spark.createDataFrame(
        [(1, None, "m", f"[{rec(0.1)}]"), (2, T0, "m", f"[{rec(0.2)}]"), (2, T0, "m", f"[{rec(0.2)}]")],
        MIRROR_SCHEMA,
    )
    assert {r.rate for r in staging_wide(df).collect()} == {0.2}
