"""Structured Streaming over the landing log: a folder of Parquet files that only grows.

- ``staging_stream`` keeps a staging table current: each micro-batch is staged and merged
  by key, a row replacing the stored one only when its record is newer (fetch time, batch
  id, position), so any split into micro-batches, and any replay of one after a restart,
  gives the same table.
- ``mirror_stream`` appends each micro-batch to the mirror all or nothing, less the batches
  that the mirror already has; so neither a replayed micro-batch nor a second stream with a
  new checkpoint appends anything again, and none is left out.
- ``volume_stream`` counts provider volume per UTC fetch day with an event-time watermark
  on ``fetched_at``; each day is emitted once, when the watermark closes it.

All three checkpoint their progress (and the aggregation state) in ``checkpoint``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratemart.functions import json as J
from ratemart.operators.latest import latest_per_key
from ratemart.operators.commits import path_exists
from ratemart.operators.merge import upsert
from ratemart.plans import incremental, staging, warehouse
from ratemart.schemas import KEY, RAW_SCHEMA


def read_landing_stream(spark: SparkSession, log_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing log as a stream of batches, under its fixed schema.

    Each load lies in a folder of its own below the log; hidden ones are not finished yet.
    """
    reader = spark.readStream.schema(RAW_SCHEMA).option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(log_path)


def _versioned_staging(batches: DataFrame) -> DataFrame:
    recs = staging.typed_star_records(batches).withColumn("version", F.struct(*staging.LATEST_ORDER))
    latest = latest_per_key(recs, KEY, staging.LATEST_ORDER)
    return latest.select(*KEY, "rate", "version", F.localtimestamp().alias("loaded_at"))


def staging_stream(
    spark: SparkSession,
    log_path: str,
    root: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Stage and merge every new landing-log file into ``root``'s staging table; runs until
    the log's current files are consumed."""
    target = warehouse.location(root, warehouse.STAGING)

    def merge(batch: DataFrame, epoch: int) -> None:
        upsert(batch.sparkSession, target, _versioned_staging(batch), KEY, warehouse.MONTH, newer="version")

    return (
        read_landing_stream(spark, log_path, max_files_per_trigger)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def mirror_stream(
    spark: SparkSession,
    log_path: str,
    mirror_path: str,
    checkpoint: str,
    above_id: int,
    *,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append every landed batch with an id above ``above_id`` to the mirror, once."""

    def append(batch: DataFrame, epoch: int) -> None:
        rows = batch.where(F.col("id") > F.lit(above_id)).select("id", "fetched_at", "source", "payload")
        if path_exists(batch.sparkSession, mirror_path):
            mirrored = incremental.read_mirror(batch.sparkSession, mirror_path).where(F.col("id") > F.lit(above_id))
            rows = rows.join(mirrored.select("id"), "id", "left_anti")
        incremental.atomic_append(batch.sparkSession, rows, mirror_path)

    return (
        read_landing_stream(spark, log_path, max_files_per_trigger)
        .writeStream.foreachBatch(append)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def volume_by_window(batches: DataFrame, delay: str = "1 hour") -> DataFrame:
    """Per provider and UTC fetch day: batches, records and records without a rate, over a
    stream with an event-time watermark on ``fetched_at``."""
    recs = F.filter(J.record_array("payload", strict=False), lambda r: r.isNotNull())
    per_batch = batches.withWatermark("fetched_at", delay).select(
        "source",
        "fetched_at",
        F.coalesce(F.size(recs), F.lit(0)).alias("n_records"),
        F.coalesce(F.size(F.filter(recs, lambda r: r["rate"].isNull())), F.lit(0)).alias("n_null_rate"),
    )
    return (
        per_batch.groupBy("source", F.window("fetched_at", "1 day").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n_batches"),
            F.sum("n_records").cast("bigint").alias("n_records"),
            F.sum("n_null_rate").cast("bigint").alias("n_null_rate"),
        )
        .select("source", F.to_date("day.start").alias("fetch_date"), "n_batches", "n_records", "n_null_rate")
    )


def volume_stream(
    spark: SparkSession,
    log_path: str,
    out_path: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Write each closed (source, day) volume row once to the Parquet folder ``out_path``."""
    return (
        volume_by_window(read_landing_stream(spark, log_path, max_files_per_trigger))
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
