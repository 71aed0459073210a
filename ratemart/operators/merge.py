"""Keyed writes to stored tables: upsert, replacement and insert-if-absent.

Parquet has no MERGE, so an upsert is expressed with joins and a partition-scoped rewrite:

1. find the partitions the incoming rows touch (a small distinct set, e.g. months);
2. read only those partitions of the target;
3. full-outer-join them with the incoming rows on the key: incoming rows win, untouched
   target rows stay, nothing is deleted;
4. write the result beside the old data and commit it, which swaps all partitions at once, so
   a write stopped at any point leaves the table as it was.

Rows never move between partitions because the partition column derives from the key. The
counts of inserted and updated rows are observed on the rows being written
(``DataFrame.observe``) and the table's row count is part of its commit record, so nothing is
read again to be counted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ratemart.operators import commits
from ratemart.operators.commits import Commit, path_exists
from ratemart.session import scratch_dir

_PARTITION = "part"
_NO_VALUE = "__HIVE_DEFAULT_PARTITION__"  # how Spark names the partition of NULL


@dataclass(frozen=True)
class MergeCounts:
    """What one keyed write did."""

    inserted: int
    updated: int
    untouched: int

    @property
    def affected(self) -> int:
        return self.inserted + self.updated


def _write(spark: SparkSession, path: str, rows: DataFrame, partition: str) -> tuple[dict[str, str], int, int]:
    """Write merged rows; the new data folders and the numbers of inserted and updated rows."""
    seen = Observation()
    op = F.col("_op")
    # Files of even size per partition; the rows are observed after the last shuffle, where a
    # task that runs again is not counted twice.
    rows = rows.withColumn(_PARTITION, F.expr(partition)).hint("rebalance", _PARTITION).observe(
        seen, F.count_if(op == "insert").alias("inserted"), F.count_if(op == "update").alias("updated")
    )
    parts = commits.write_data(spark, path, rows.drop("_op"), _PARTITION)
    return parts, seen.get["inserted"], seen.get["updated"]


def merge_rows(
    target: DataFrame, source: DataFrame, keys: Sequence[str], newer: str | None = None
) -> DataFrame:
    """Merged rows of ``target`` and ``source`` with an ``_op`` column.

    A key present in the source takes the source row (``insert`` or ``update``, even when
    the values are equal); other target rows stay (``untouched``). Columns are the source's.
    With ``newer``, a column ordering row versions, a source row replaces a target row only
    when its version is greater, so merges may arrive in any order. A target row stored
    without a version is older than any that has one.
    """
    values = [c for c in source.columns if c not in keys]
    s = source.select(*keys, *[F.col(c).alias(f"_s_{c}") for c in values], F.lit(True).alias("_in_s"))
    t = target.select(*keys, *[F.col(c).alias(f"_t_{c}") for c in values], F.lit(True).alias("_in_t"))
    joined = t.join(s, list(keys), "full")
    in_s = F.col("_in_s").isNotNull()
    if newer is not None:
        in_s = in_s & (
            F.col("_in_t").isNull() | F.col(f"_t_{newer}").isNull() | (F.col(f"_s_{newer}") > F.col(f"_t_{newer}"))
        )
    op = F.when(in_s & F.col("_in_t").isNotNull(), "update").when(in_s, "insert").otherwise("untouched")
    return joined.select(
        *keys,
        *[F.when(in_s, F.col(f"_s_{c}")).otherwise(F.col(f"_t_{c}")).alias(c) for c in values],
        op.alias("_op"),
    ).select(*source.columns, "_op")


def _partitions(rows: DataFrame, partition: str) -> list[str]:
    """The names of the partitions that ``rows`` belong to."""
    return [_NO_VALUE if r[0] is None else str(r[0]) for r in rows.select(F.expr(partition)).distinct().collect()]


def upsert(
    spark: SparkSession,
    path: str,
    source: DataFrame,
    keys: Sequence[str],
    partition: str,
    newer: str | None = None,
    notes: dict[str, object] | None = None,
) -> MergeCounts:
    """Upsert ``source`` into the table at ``path``, creating it when it is absent.

    The table is partitioned by ``partition``, an SQL expression whose value has to follow from
    the key.
    ``newer`` names a version column: then only newer source rows replace target rows.
    ``notes`` are stored with the new rows, in the same step; other notes of the table stay.
    """
    old = commits.latest(spark, path) or Commit(-1, 0, source.schema)
    if old.parts:
        # Written once: both the touched partitions and the merge read this copy.
        incoming = scratch_dir(spark, "incoming")
        source.write.parquet(incoming)
        source = spark.read.schema(source.schema).parquet(incoming)
        touched = _partitions(source, partition)
        rows = merge_rows(commits.read(spark, path, old, parts=touched, schema=source.schema), source, keys, newer)
    else:
        rows = source.withColumn("_op", F.lit("insert"))
    parts, inserted, updated = _write(spark, path, rows, partition)
    notes = old.notes | (notes or {})
    commits.publish(spark, path, Commit(old.version + 1, old.rows + inserted, source.schema, old.parts | parts, notes))
    return MergeCounts(inserted, updated, old.rows - updated)


def replace_rows(
    spark: SparkSession,
    path: str,
    old_keys: DataFrame,
    rows: DataFrame | None,
    keys: Sequence[str],
    partition: str,
    notes: dict[str, object] | None = None,
) -> None:
    """Take the rows with one of ``old_keys`` out of the table at ``path`` and put ``rows`` in, if
    given, in one commit. Only the partitions of the old keys are rewritten, so new rows must
    belong to these. ``notes`` are stored as by ``upsert``."""
    old = commits.latest(spark, path)
    touched = _partitions(old_keys, partition)
    before = commits.read(spark, path, old, parts=touched)
    after = before.join(old_keys.select(*keys), list(keys), "left_anti")
    if rows is not None:
        after = after.unionByName(rows)
    after = after.withColumn(_PARTITION, F.expr(partition)).hint("rebalance", _PARTITION)
    parts = commits.write_data(spark, path, after, _PARTITION) if touched else {}
    # Counting whole files reads their footers only.
    count = old.rows - before.count() + commits.read(spark, path, replace(old, parts=parts)).count()
    parts |= {name: folder for name, folder in old.parts.items() if name not in touched}
    commits.publish(spark, path, Commit(old.version + 1, count, old.schema, parts, old.notes | (notes or {})))


def insert_if_absent(
    spark: SparkSession, path: str, source: DataFrame, keys: Sequence[str]
) -> int:
    """Append the ``source`` rows whose key is not yet in the table; existing rows win.
    Returns the number of rows inserted."""
    new = source.dropDuplicates(list(keys))
    if path_exists(spark, path):
        new = new.join(spark.read.parquet(path).select(*keys), list(keys), "left_anti")
    obs = Observation("insert_if_absent")
    new.observe(obs, F.count(F.lit(1)).alias("n")).write.mode("append").parquet(path)
    return obs.get["n"]
