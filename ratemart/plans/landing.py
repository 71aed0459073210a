"""Landing provider responses in the append-only log.

Each response lands untouched as one row with a new batch id, its fetch time and source;
a response whose payload is an empty JSON array lands nothing. Ids continue from the log's
highest id, consecutive in the responses' order, and are assigned without funnelling rows
through one task: the responses are range-partitioned and sorted by their order, the size
of each partition is counted (one small row per partition), and each row's id is its
partition's offset plus its place inside the partition. The sorted responses are
checkpointed first, so both passes see the same partitions and a retried task recomputes
the same ids. The new rows are appended all or nothing; landed rows are never rewritten.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratemart.functions import json as J
from ratemart.plans import incremental
from ratemart.schemas import RAW_SCHEMA


PARTITION_BYTES = 64 << 20  # payload text sorted and written by one task


def non_empty(responses: DataFrame) -> DataFrame:
    """Responses whose payload is not an empty JSON array."""
    array = J.as_array(J.payload_variant("payload"), strict=False)
    return responses.where(array.isNull() | (F.size(array) > 0))


def land(spark: SparkSession, responses: DataFrame, log_path: str, order: Sequence[str]) -> DataFrame:
    """Append ``responses`` (fetched_at, source, payload, plus the ``order`` columns) to the
    log at ``log_path`` and return the landed rows."""
    start = incremental.id_watermark(spark, log_path)
    size = responses.agg(F.sum(F.octet_length("payload").cast("bigint"))).first()[0] or 0
    parts = 1 + size // PARTITION_BYTES
    # The partition is noted before empty responses are left out. So Spark parses the payloads
    # after the shuffle, once, and not also when it samples the order.
    ordered = responses.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    ordered = non_empty(ordered.withColumn("_part", F.spark_partition_id())).checkpoint()
    pid = F.col("_part")
    sizes = dict(ordered.groupBy(pid).count().collect())
    offsets = list(accumulate([sizes.get(p, 0) for p in range(ordered.rdd.getNumPartitions())], initial=0))
    offset = F.element_at(F.array(*[F.lit(o) for o in offsets]), pid + 1)
    place = F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), 33)
    rows = ordered.select(
        (F.lit(start) + offset + place + 1).cast("bigint").alias("id"), "fetched_at", "source", "payload"
    )
    final = incremental.atomic_append(spark, rows, log_path)
    return spark.read.schema(RAW_SCHEMA).parquet(final)
