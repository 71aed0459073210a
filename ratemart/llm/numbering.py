"""Gapless numbers over a whole table without one task that sees all rows."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def numbered(rows: DataFrame, order: list[Column | str], name: str = "number") -> tuple[DataFrame, int]:
    """``rows`` with their place in ``order``, from 0, and the number of all rows.

    Rows are range-partitioned, sorted and checkpointed; the driver then sees one count per
    partition, and a row's number is its partition's offset plus its place in it.
    """
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
    part = F.spark_partition_id()
    counts = dict(placed.groupBy(part.alias("part")).count().collect())
    before = list(accumulate((counts.get(i, 0) for i in range(max(counts, default=0) + 1)), initial=0))
    place = F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)
    return placed.withColumn(name, F.get(F.lit(before), part).cast("long") + place), before[-1]
