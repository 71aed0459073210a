"""Rolling metrics of keyed daily series: previous value, percent change, moving averages and
sample volatility over row-count frames.

All five metrics share one window specification (partition by series, order by date), so
Spark plans one shuffle on the series key, one sort and one ``Window`` node for all of them.
A series is a few thousand rows at most (one per published day), so the per-series work is
bounded; growth in the data means more series, which spread over more tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratemart.schemas import CHANGE_PCT, LONG_FRAME, PAIR, SHORT_FRAME, STAR_RATE

# Exact type used to average double rates, so that rounding to six places is decided on the
# decimal values and not on binary floating point.
WIDE_AVERAGE_TYPE = T.DecimalType(30, 12)


def change_pct(rate: Column, prev: Column) -> Column:
    """``(rate - prev) / prev * 100`` rounded half away from zero to 4 places; NULL when the
    previous value is NULL or zero."""
    return F.round((rate - prev) / F.nullif(prev, F.lit(0)) * F.lit(100), 4)


def rolling_metrics(
    df: DataFrame,
    *,
    value: str = "rate",
    series: Sequence[str] = PAIR,
    order: str = "source_date",
    short: int = SHORT_FRAME,
    long: int = LONG_FRAME,
    exact: bool = True,
) -> DataFrame:
    """Add ``prev_rate``, ``daily_change_pct``, ``ma_7d``, ``ma_30d`` and ``volatility_30d``.

    Frames count rows, not days: gaps are never filled and a frame at the start of a series
    is partial. ``exact=True`` keeps the decimal type of a decimal ``value`` (12,6 rates give
    12,6 averages and a 22,4 change). ``exact=False`` is for double values: the change is
    computed in double, averages in decimal and returned as doubles, volatility in double.
    """
    w = Window.partitionBy(*series).orderBy(F.col(order).asc_nulls_first())
    short_w = w.rowsBetween(-(short - 1), Window.currentRow)
    long_w = w.rowsBetween(-(long - 1), Window.currentRow)
    rate = F.col(value)
    prev = F.lag(rate).over(w)
    vol = F.round(F.stddev_samp(rate).over(long_w), 6)
    if exact:
        avg_input = rate
        metrics = {
            "prev_rate": prev,
            "daily_change_pct": change_pct(rate, prev).cast(CHANGE_PCT),
            "ma_7d": F.round(F.avg(avg_input).over(short_w), 6).cast(STAR_RATE),
            "ma_30d": F.round(F.avg(avg_input).over(long_w), 6).cast(STAR_RATE),
            "volatility_30d": vol.cast(STAR_RATE),
        }
    else:
        avg_input = rate.cast(WIDE_AVERAGE_TYPE)
        metrics = {
            "prev_rate": prev,
            "daily_change_pct": change_pct(rate, prev),
            "ma_7d": F.round(F.avg(avg_input).over(short_w), 6).cast("double"),
            "ma_30d": F.round(F.avg(avg_input).over(long_w), 6).cast("double"),
            "volatility_30d": vol,
        }
    return df.select(*df.columns, *[c.alias(name) for name, c in metrics.items()])
