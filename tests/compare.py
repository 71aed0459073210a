"""Comparing a Spark result with a DuckDB result row for row, ignoring order."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("rate_batches", "mirror_batches", "currencies", "orders")


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else (str(type(x)), x)) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)
    return a == b


def diff(spark_df, tables_dir: str, sql: str, limit: int = 5) -> list[str]:
    """Differences between the Spark DataFrame and the SQL result; empty when equal."""
    names, expected = duckdb_rows(tables_dir, sql)
    got_names = spark_df.columns
    problems = []
    if list(names) != list(got_names):
        problems.append(f"columns differ: spark {got_names} vs sql {list(names)}")
        return problems
    got = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_key)
    exp = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    if len(got) != len(exp):
        problems.append(f"row counts differ: spark {len(got)} vs sql {len(exp)}")
    got_set = set(got)
    missing = [r for r in exp if r not in got_set]
    for a, b in zip(got, exp):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            problems.append(f"first differing row: spark {a} vs sql {b}")
            break
    if missing and len(got) != len(exp):
        problems.append(f"e.g. missing from spark: {missing[:limit]}")
    return problems
