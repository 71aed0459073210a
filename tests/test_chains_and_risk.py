"""Rate chains and value at risk against plain computations; all rates and holdings are made up."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from ratemart.plans import chains, risk

RATES = "source_date date, base_currency string, target_currency string, rate string"


def staged(spark, rows):
    return spark.createDataFrame(rows, RATES).withColumn("rate", F.col("rate").cast("decimal(12,6)"))


def shortest(quotes):
    """Chains from the dollar by breadth-first search over one day's {(base, target): rate}."""
    codes = {c for pair in quotes for c in pair}
    found, level = {"USD": (["USD"], 1.0)}, {"USD": (["USD"], 1.0)}
    while level:
        following = {}
        for near, (path, value) in sorted(level.items(), key=lambda x: x[1][0]):
            for far in codes - set(found) - set(following):
                if (near, far) in quotes:
                    following[far] = ([*path, far], value * quotes[near, far])
                elif (far, near) in quotes:
                    following[far] = ([*path, far], value / quotes[far, near])
        found, level = found | following, following
    chain = {c: (len(found[c][0]) - 1, ">".join(found[c][0][1:-1]), pytest.approx(found[c][1])) for c in found}
    return {c: chain.get(c, (None, None, None)) for c in codes - {"USD"}}


def test_dollar_chains(spark):
    draw = random.Random(5)
    days = {}
    for day in range(1, 9):
        codes = ["USD", *(f"C{i:02d}" for i in range(12))]
        days[dt.date(2024, 1, day)] = {tuple(draw.sample(codes, 2)): draw.randrange(1, 500) / 100 for _ in range(4 + 2 * day)}
    line = ["USD", "AAA", "BBB", "CCC", "DDD", "EEE", "FFF", "GGG"]
    days[dt.date(2024, 2, 1)] = dict.fromkeys(zip(line[1:], line[:-1], strict=True), 2.0)
    rows = [(day, *pair, str(rate)) for day, quotes in days.items() for pair, rate in quotes.items()]
    rows += [(dt.date(2024, 2, 1), "USD", "GGG", "0"), (dt.date(2024, 2, 2), "ZZZ", "ZZZ", "1")]
    found = {(r.source_date, r.currency): tuple(r)[2:] for r in chains.dollar_chains(staged(spark, rows)).collect()}
    expected = {(day, c): chain for day, quotes in days.items() for c, chain in shortest(quotes).items()}
    assert found == expected | {(dt.date(2024, 2, 2), "ZZZ"): (None, None, None)}
    assert chains.dollar_chains(staged(spark, []).limit(0)).count() == 0


def test_value_at_risk(spark):
    draw = random.Random(6)
    series = {c: [draw.randrange(50, 200) / 100 for _ in range(250)] for c in ("EUR", "JPY")}
    first = dt.date(2024, 1, 1)
    rows = [(first + dt.timedelta(i), "USD", c, str(r)) for c, rates in series.items() for i, r in enumerate(rates)]
    held = [("a", "EUR", 10.0), ("a", "JPY", 5.0), ("a", "EUR", 1.0), ("b", "JPY", None), (None, "EUR", 2.0), ("c", "XXX", 9.0)]
    holdings = spark.createDataFrame(held, "who string, currency string, amount double")
    found = {r.who: tuple(r)[1:] for r in risk.value_at_risk(holdings, staged(spark, rows), "who", ("EUR", "JPY")).collect()}
    for who, amounts in {"a": {"EUR": 11.0, "JPY": 5.0}, "b": {}, None: {"EUR": 2.0}, "c": {}}.items():
        value = {c: a / series[c][-1] for c, a in amounts.items()}
        losses = sorted(sum(v * (1 - series[c][i - 1] / series[c][i]) for c, v in value.items()) for i in range(1, 250))[-3:]
        assert found[who] == pytest.approx((sum(value.values()), losses[0], sum(losses) / 3))
    one_day = staged(spark, rows).where(F.col("source_date") == F.lit(first))
    assert {tuple(r)[1:] for r in risk.value_at_risk(holdings, one_day, "who", ("EUR", "JPY")).collect()} == {(None, None, None)}
