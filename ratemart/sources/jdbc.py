"""Reading landed batches out of a relational database over JDBC.

The read is split into ``num_partitions`` ranges of the batch id between ``lower`` and
``upper``, read in parallel; the watermark filter is pushed down to the database, so only
new batches leave it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_landed_batches(
    spark: SparkSession,
    url: str,
    table: str,
    *,
    after_id: int,
    upper: int,
    num_partitions: int,
    properties: dict | None = None,
) -> DataFrame:
    """Batches with ``id > after_id`` from ``table``, in ``num_partitions`` id ranges."""
    df = spark.read.jdbc(
        url,
        table,
        column="id",
        lowerBound=after_id + 1,
        upperBound=max(upper, after_id + 2),
        numPartitions=num_partitions,
        properties=properties or {},
    )
    return df.where(F.col("id") > F.lit(after_id)).select("id", "fetched_at", "source", "payload")
