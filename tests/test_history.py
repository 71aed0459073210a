"""Rate history, conversion and correlation by hand-sized examples; all rates are made up."""

import datetime as dt

from pyspark.sql import functions as F

from ratemart.plans import comparisons, conversion, history, staging
from ratemart.schemas import KEY
from ratemart.sources.tables import landing_log


def test_versions_at_any_moment_are_the_staging_of_that_moment(spark, small):
    log = landing_log(spark, small)
    versions = history.rate_versions(staging.typed_star_records(log)).cache()
    for moment in (dt.datetime(2023, 1, 1), dt.datetime(2024, 2, 5, 7), dt.datetime(2025, 6, 30), dt.datetime(2027, 1, 1)):
        then = staging.staging_star(log.where(F.col("fetched_at") <= F.lit(moment).cast("timestamp"))).select(*KEY, "rate")
        known = history.known_at(versions, moment)
        assert known.exceptAll(then).isEmpty() and then.exceptAll(known).isEmpty()
    assert versions.where("known_to <= known_from").isEmpty()


def staged(spark, *rows):
    schema = "source_date date, base_currency string, target_currency string, rate string"
    frame = spark.createDataFrame([(dt.date(2024, 1, d), *r) for d, *r in rows], schema)
    return frame.withColumn("rate", F.col("rate").cast("decimal(12,6)"))


def test_an_amount_takes_the_last_usable_rate(spark):
    rates = staged(spark, (5, "USD", "EUR", "2"), (8, "USD", "EUR", "0"), (9, "USD", "EUR", "4"), (6, "EUR", "USD", "9"), (7, "USD", "JPY", "100"))
    sales = [(1, 4, "EUR", 8.0), (2, 5, "EUR", 8.0), (3, 8, "EUR", 8.0), (4, 30, "EUR", None), (5, 9, "JPY", 50.0), (6, 9, "SGD", 1.0), (7, 9, None, 1.0)]
    orders = spark.createDataFrame([(k, dt.date(2024, 1, d), c, a) for k, d, c, a in sales], "k int, order_date date, currency string, amount double")
    found = {r.k: (r.rate_date and r.rate_date.day, r.amount_usd) for r in conversion.converted(orders, rates).collect()}
    assert found == {1: (None, None), 2: (5, 4.0), 3: (5, 4.0), 4: (9, None), 5: (7, 0.5), 6: (None, None), 7: (None, None)}
    assert conversion.converted(orders.limit(0), rates).count() == 0


def test_cross_rates(spark):
    rates = staged(spark, (5, "USD", "EUR", "0.5"), (5, "USD", "JPY", "100"), (5, "EUR", "JPY", "220"), (5, "JPY", "USD", "0.01"), (5, "SGD", "EUR", "1"), (6, "EUR", "JPY", "200"))
    found = {(r.source_date.day, r.base_currency): tuple(r)[6:] for r in comparisons.cross_rates(rates).collect()}
    assert found == {(5, "EUR"): (200.0, 10.0), (5, "JPY"): (0.01, 0.0), (5, "SGD"): (None, None), (6, "EUR"): (None, None)}


def test_correlation_is_symmetric_and_undefined_for_a_constant(spark):
    changes = {"EUR": [1, 2, 4, -3], "JPY": [2, 4, 8, -6], "GBP": [5, 5, 5, 5], "SGD": [-1, -2, -4, 3], "THB": [1]}
    rows = [(i + 1, "USD", t, str(c)) for t, own in changes.items() for i, c in enumerate(own)]
    metrics = staged(spark, *rows).withColumn("daily_change_pct", F.col("rate").cast("decimal(22,4)"))
    found = {(r.target_currency, r.reference_currency): (r.n_days, r.correlation) for r in comparisons.correlations(metrics).collect()}
    assert found["EUR", "JPY"] == found["JPY", "EUR"] == (4, 1.0) and found["SGD", "EUR"] == (4, -1.0)
    assert found["GBP", "EUR"] == found["EUR", "GBP"] == (4, None)
    assert len(found) == 12 and not any("THB" in pair for pair in found)
