"""Rolling metrics on hand-sized series with known answers."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import types as T

from ratemart.operators.metrics import rolling_metrics

SCHEMA = T.StructType(
    [
        T.StructField("source_date", T.DateType()),
        T.StructField("base_currency", T.StringType()),
        T.StructField("target_currency", T.StringType()),
        T.StructField("rate", T.DecimalType(12, 6)),
    ]
)

DAYS = [dt.date(2024, 1, d) for d in (2, 3, 4, 5, 8, 9, 10, 11)]
RATES = ["0.900000", "0.900001", "0.910000", "0.905000", "0.920000", "0.915000", "0.930000", "0.925000"]
# (prev_rate, daily_change_pct, ma_7d, ma_30d, volatility_30d); rows 2 and 6 are rounding ties.
EXPECTED = [
    (None, None, "0.900000", "0.900000", None),
    ("0.900000", "0.0001", "0.900001", "0.900001", "0.000001"),
    ("0.900001", "1.1110", "0.903334", "0.903334", "0.005773"),
    ("0.910000", "-0.5495", "0.903750", "0.903750", "0.004787"),
    ("0.905000", "1.6575", "0.907000", "0.907000", "0.008366"),
    ("0.920000", "-0.5435", "0.908334", "0.908334", "0.008165"),
    ("0.915000", "1.6393", "0.911429", "0.911429", "0.011073"),
    ("0.930000", "-0.5376", "0.915000", "0.913125", "0.011319"),
]


def _series(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _dec(x):
    return None if x is None else D(x)


def test_one_pair_matches_exact_decimal_answers(spark):
    df = _series(spark, [(d, "USD", "EUR", D(r)) for d, r in zip(DAYS, RATES)])
    got = rolling_metrics(df).orderBy("source_date").collect()
    for row, exp in zip(got, EXPECTED):
        assert (row.prev_rate, row.daily_change_pct, row.ma_7d, row.ma_30d, row.volatility_30d) == tuple(
            _dec(x) for x in exp
        )


def test_zero_previous_rate_gives_null_change(spark):
    df = _series(spark, [(DAYS[0], "USD", "EUR", D("0")), (DAYS[1], "USD", "EUR", D("1.5"))])
    rows = rolling_metrics(df).orderBy("source_date").collect()
    assert rows[1].daily_change_pct is None and rows[1].prev_rate == D("0")


def test_constant_series_has_zero_volatility_from_second_row(spark):
    df = _series(spark, [(dt.date(2024, 2, 1) + dt.timedelta(days=i), "USD", "JPY", D("150.25")) for i in range(5)])
    vols = [r.volatility_30d for r in rolling_metrics(df).orderBy("source_date").collect()]
    assert vols[0] is None and all(v == D("0") for v in vols[1:])


def test_long_frame_slides_after_thirty_rows(spark):
    rows = [(dt.date(2024, 1, 1) + dt.timedelta(days=i), "USD", "GBP", D(i + 1)) for i in range(31)]
    last = rolling_metrics(_series(spark, rows)).orderBy("source_date").collect()[-1]
    # Rows 2..31 -> mean 16.5; rows 25..31 -> mean 28.
    assert last.ma_30d == D("16.500000") and last.ma_7d == D("28.000000")


def test_interleaved_pairs_do_not_mix(spark):
    rows = [(DAYS[i], "USD", "EUR" if i % 2 else "JPY", D(i + 1)) for i in range(6)]
    out = {(r.target_currency, r.source_date): r for r in rolling_metrics(_series(spark, rows)).collect()}
    assert out[("EUR", DAYS[3])].prev_rate == D(2)
    assert out[("JPY", DAYS[4])].prev_rate == D(3)


def test_double_profile_averages_in_decimal(spark):
    schema = T.StructType(SCHEMA.fields[:3] + [T.StructField("rate", T.DoubleType())])
    # 1.0000005 and 1.0000015 average to 1.000001 exactly; a tie for 6 places.
    df = spark.createDataFrame([(DAYS[0], "USD", "EUR", 1.0000005), (DAYS[1], "USD", "EUR", 1.0000015)], schema)
    row = rolling_metrics(df, exact=False).orderBy("source_date").collect()[0]
    assert row.ma_7d == 1.000001
