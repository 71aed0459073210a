"""Data-quality checks and write constraints.

Every check returns a DataFrame of findings; an empty result means the check passes. Value
checks select rows where the condition is false, so NULL passes them and only the not-null
check reports it. ``enforce`` turns findings into a failed job before anything is written.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratemart.schemas import CALENDAR_END, CALENDAR_START, CODE_LENGTH


class ConstraintViolation(Exception):
    """Raised when incoming rows break a declared constraint; nothing has been written."""


def check_not_null(df: DataFrame, columns: Sequence[str], carry: Sequence[str]) -> DataFrame:
    """One finding per column and row where that column is NULL: ``column_name`` plus the
    ``carry`` columns of the row as they are."""
    return (
        df.select(
            *carry,
            F.explode(
                F.filter(
                    F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]),
                    lambda x: x.isNotNull(),
                )
            ).alias("column_name"),
        )
        .select("column_name", *carry)
    )


def check_accepted_values(df: DataFrame, accepted: dict[str, Sequence[str]]) -> DataFrame:
    """One finding per column and distinct non-NULL value outside its accepted list, with
    ``n_rows``, the rows carrying it. Comparison is exact (case, spaces and length count)."""
    parts = F.filter(
        F.array(
            *[
                F.when(
                    F.col(c).isNotNull() & ~F.col(c).isin(*values),
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("bad_value")),
                )
                for c, values in accepted.items()
            ]
        ),
        lambda x: x.isNotNull(),
    )
    return (
        df.select(F.explode(parts).alias("f"))
        .groupBy(F.col("f.column_name").alias("column_name"), F.col("f.bad_value").alias("bad_value"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def check_accepted_range(
    df: DataFrame,
    column: str,
    *,
    min_value=0,
    max_value=None,
    min_inclusive: bool = False,
    max_inclusive: bool = True,
) -> DataFrame:
    """Rows whose ``column`` falls outside the range; NULL passes. By default the value
    must be strictly above 0 with no upper bound."""
    c = F.col(column)
    ok = F.lit(True)
    if min_value is not None:
        ok = ok & ((c >= min_value) if min_inclusive else (c > min_value))
    if max_value is not None:
        ok = ok & ((c <= max_value) if max_inclusive else (c < max_value))
    return df.where(~ok)


def check_expression(df: DataFrame, condition: Column) -> DataFrame:
    """Rows where ``condition`` is false; a NULL condition passes."""
    return df.where(~condition)


def check_unique_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values held by two or more rows, with ``n_rows``. NULL key parts group together.

    The count combines map-side, so even a key repeated millions of times costs one partial
    row per task."""
    return (
        df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)
    )


def check_foreign_keys(df: DataFrame, references: dict[str, DataFrame], carry: Sequence[str]) -> DataFrame:
    """One finding per reference column and row whose non-NULL value is absent from the
    referenced set: ``fk_column`` plus the ``carry`` columns.

    ``references`` maps a column to a one-column DataFrame of allowed values, named like the
    column. Each check is a left-anti join; Spark broadcasts the allowed values when they
    measure small and shuffles otherwise.
    """
    findings = None
    for column, allowed in references.items():
        values = allowed.select(F.col(allowed.columns[0]).alias(column)).distinct()
        bad = df.where(F.col(column).isNotNull()).join(values, column, "left_anti")
        part = bad.select(F.lit(column).alias("fk_column"), *carry)
        findings = part if findings is None else findings.unionByName(part)
    return findings


def calendar_keys(spark, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """Allowed dates of the calendar dimension, as ``source_date``."""
    days = F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))
    return spark.range(1).select(F.explode(days).alias("source_date"))


def fact_violations(
    rows: DataFrame,
    currency_codes: DataFrame,
    *,
    start: dt.date = CALENDAR_START,
    end: dt.date = CALENDAR_END,
    key: Sequence[str] = ("date_key", "base_currency", "target_currency"),
    value: str = "rate",
) -> DataFrame:
    """Every incoming fact row that breaks a rule, once per rule: ``rule`` and the row's key.

    Rules: ``not_null`` (a NULL key part or value), ``length`` (a code longer than three
    characters), ``foreign_key`` (a date key outside the calendar or a code not listed; NULLs
    skipped) and ``primary_key`` (a key shared by two incoming rows).
    """
    date_key, base, target = key
    start_key = start.year * 10000 + start.month * 100 + start.day
    end_key = end.year * 10000 + end.month * 100 + end.day
    codes = currency_codes.select(F.col(currency_codes.columns[0]).alias("code")).distinct()
    tagged = (
        rows.select(*key, value)
        .join(codes.select(F.col("code").alias(base), F.lit(True).alias("_base_ok")), base, "left")
        .join(codes.select(F.col("code").alias(target), F.lit(True).alias("_target_ok")), target, "left")
    )
    dk = F.col(date_key)
    date_ok = dk.isNull() | dk.between(start_key, end_key)
    fk_ok = date_ok & (F.col(base).isNull() | F.col("_base_ok").isNotNull()) & (
        F.col(target).isNull() | F.col("_target_ok").isNotNull()
    )
    rules = F.filter(
        F.array(
            F.when(F.col(date_key).isNull() | F.col(base).isNull() | F.col(target).isNull() | F.col(value).isNull(), "not_null"),
            F.when((F.length(base) > CODE_LENGTH) | (F.length(target) > CODE_LENGTH), "length"),
            F.when(~fk_ok, "foreign_key"),
        ),
        lambda x: x.isNotNull(),
    )
    per_row = tagged.select(*key, F.explode(rules).alias("rule"))
    repeated = check_unique_key(rows.select(*key), key).select(*key)
    dup_rows = rows.select(*key).join(repeated, list(key), "left_semi")
    return per_row.select("rule", *key).unionByName(dup_rows.select(F.lit("primary_key").alias("rule"), *key))


def enforce(findings: DataFrame, what: str) -> None:
    """Fail with ``ConstraintViolation`` when ``findings`` holds any row (a limit-1 probe)."""
    if not findings.isEmpty():
        sample = [r.asDict() for r in findings.limit(5).collect()]
        raise ConstraintViolation(f"{what}: write refused, e.g. {sample}")
