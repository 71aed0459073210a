"""Rules of incoming fact rows, currency names, repeated batches and replaced rows, with answers
worked out by hand. All rows are made up."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from ratemart.operators import commits
from ratemart.operators.checks import fact_violations
from ratemart.operators.merge import replace_rows, upsert
from ratemart.plans import marts
from ratemart.session import scratch_dir


def test_every_broken_rule_of_a_fact_row_is_listed(spark):
    rows = [
        (20240105, "USD", "EUR", 1.0),
        (20240106, "USD", "EUR", None),
        (None, "USD", "JPY", 1.0),
        (20310101, "USD", "EUR", 1.0),
        (20240107, "USD", "XXX", 1.0),
        (20240108, "USD", "EURO", 1.0),
        (20240109, "USD", "JPY", 1.0),
        (20240109, "USD", "JPY", 2.0),
    ]
    facts = spark.createDataFrame(rows, "date_key int, base_currency string, target_currency string, rate double")
    codes = spark.createDataFrame([("USD",), ("EUR",), ("JPY",), ("EUR",)], "currency_code string")
    found = Counter((r.rule, r.date_key, r.target_currency) for r in fact_violations(facts, codes).collect())
    assert found == Counter(
        {
            ("not_null", 20240106, "EUR"): 1,
            ("not_null", None, "JPY"): 1,
            ("foreign_key", 20310101, "EUR"): 1,
            ("foreign_key", 20240107, "XXX"): 1,
            ("foreign_key", 20240108, "EURO"): 1,
            ("length", 20240108, "EURO"): 1,
            ("primary_key", 20240109, "JPY"): 2,
        }
    )


def test_both_currencies_of_a_rate_are_named(spark):
    names = spark.createDataFrame([("USD", "Dollar"), ("EUR", "Euro")], "currency_code string, currency_name string")
    rates = spark.createDataFrame([("USD", "EUR"), ("EUR", "USD"), ("USD", "XXX")], "base_currency string, target_currency string")
    found = {(r.base_currency_name, r.target_currency, r.target_currency_name) for r in marts.with_currency_names(rates, names).collect()}
    assert found == {("Dollar", "EUR", "Euro"), ("Euro", "USD", "Dollar"), ("Dollar", "XXX", None)}


def test_replaced_rows_leave_other_partitions_alone(spark):
    path, month = scratch_dir(spark, "replaced"), "year(day) * 100 + month(day)"
    rows = [(dt.date(2024, m, d), "old") for m, d in ((1, 1), (1, 2), (2, 1), (3, 1))]
    table = spark.createDataFrame(rows, "day date, value string")
    upsert(spark, path, table, ["day"], month, notes={"kept": 1})
    before = commits.latest(spark, path)
    old = table.where("day in ('2024-01-01', '2024-02-01')")
    replace_rows(spark, path, old, old.where("month(day) = 1").withColumn("value", F.lit("new")), ["day"], month, {"added": 2})
    after = commits.latest(spark, path)
    found = sorted((r.day.month, r.day.day, r.value) for r in commits.read(spark, path, after).collect())
    assert found == [(1, 1, "new"), (1, 2, "old"), (3, 1, "old")]
    assert after.rows == 3 and after.notes == {"kept": 1, "added": 2}
    assert set(after.parts) == {"202401", "202403"} and after.parts["202403"] == before.parts["202403"]
    replace_rows(spark, path, old.limit(0), None, ["day"], month)
    assert commits.latest(spark, path).rows == 3
