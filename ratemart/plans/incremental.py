"""Watermarks and the incremental copy of the landing log into the warehouse mirror.

The sync reads the highest mirrored id from the mirror's own files (never from a catalog,
which a new process would find empty), exports the landing-log batches past it as NDJSON,
and loads that export into the mirror as one all-or-nothing append: the rows are written to
a hidden folder inside the mirror and renamed into place only after the write completed.
Readers ignore hidden folders, so a failed load leaves neither rows nor a moved watermark,
and rerunning it copies the same delta again, with no gap and no duplicate.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from ratemart.functions.json import payload_variant
from ratemart.operators.commits import file_system
from ratemart.schemas import DEFAULT_START_DATE, MIRROR_SCHEMA

# NDJSON timestamps: ISO-8601 with six fraction digits and a numeric UTC offset.
NDJSON_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"
NDJSON_READ_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Fixed schema of an NDJSON load; never inferred from the data.
NDJSON_SCHEMA = "id BIGINT, fetched_at TIMESTAMP, source STRING, payload {payload}"
# Lines in which a payload may be a JSON string or null.
SCALAR_PAYLOAD = r'"payload"\s*:\s*["n]'


def date_watermark(staged: DataFrame, default: dt.date = DEFAULT_START_DATE) -> DataFrame:
    """One row: the latest staged date over all pairs, or ``default`` when staging is empty.
    The next fetch starts at this date itself."""
    return staged.agg(F.coalesce(F.max("source_date"), F.lit(default)).alias("start_date"))


def read_mirror(spark: SparkSession, path: str) -> DataFrame:
    """The mirror's rows: every Parquet file below ``path``, under the fixed mirror schema."""
    return spark.read.schema(MIRROR_SCHEMA).option("recursiveFileLookup", "true").parquet(path)


def id_watermark_frame(spark: SparkSession, path: str) -> DataFrame:
    """One row, ``last_id``: the greatest non-NULL id below ``path``, 0 when the mirror is
    empty or does not exist. Any other read error propagates."""
    try:
        mirrored = read_mirror(spark, path)
        mirrored.schema  # resolves the path now, so a missing mirror is seen here
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e):
            raise
        return spark.range(1).select(F.lit(0).cast("bigint").alias("last_id"))
    return mirrored.agg(F.coalesce(F.max("id"), F.lit(0)).cast("bigint").alias("last_id"))


def id_watermark(spark: SparkSession, path: str) -> int:
    """The sync watermark as a number (one aggregate row)."""
    return id_watermark_frame(spark, path).first()["last_id"]


def delta(landed: DataFrame, watermark: int) -> DataFrame:
    """Landed batches strictly past the watermark; the id filter reaches the Parquet scan."""
    return landed.where(F.col("id") > F.lit(watermark))


def spread(batches: DataFrame) -> DataFrame:
    """The batches dealt evenly over the tasks, in ranges of their id. New batches lie together in
    few files of a log, so without this a few tasks would parse them all."""
    return batches.repartitionByRange("id")


def ndjson_lines(batches: DataFrame) -> DataFrame:
    """One JSON object per batch: id, fetched_at as ISO text to the microsecond with its
    offset, source, and the payload nested as JSON (not a string)."""
    line = F.to_json(
        F.struct(
            "id",
            F.date_format("fetched_at", NDJSON_TIMESTAMP).alias("fetched_at"),
            "source",
            payload_variant("payload").alias("payload"),
        )
    )
    return batches.select(line.alias("value"))


def export_ndjson(batches: DataFrame, path: str) -> bool:
    """Write the batches as NDJSON at ``path``, replacing the previous export. An empty
    input writes nothing and returns False."""
    if batches.isEmpty():
        return False
    ndjson_lines(spread(batches)).write.mode("overwrite").option("compression", "none").text(path)
    return True


def read_ndjson(spark: SparkSession, path: str) -> DataFrame:
    """Parse an NDJSON export under the fixed schema; one bad line fails the read.

    A nested array or object read as STRING is its text in the line, which is much cheaper than
    writing a parsed value as text again. A JSON string would lose its quotes that way and a null
    its value, so an export that may hold one is read as VARIANT.
    """
    nested = spark.read.text(path).where(F.col("value").rlike(SCALAR_PAYLOAD)).isEmpty()
    rows = (
        spark.read.schema(NDJSON_SCHEMA.format(payload="STRING" if nested else "VARIANT"))
        .option("mode", "FAILFAST")
        .option("timestampFormat", NDJSON_READ_TIMESTAMP)
        .json(path)
    )
    return rows if nested else rows.withColumn("payload", F.to_json("payload"))


def atomic_append(spark: SparkSession, rows: DataFrame, table_path: str, name: str | None = None) -> str:
    """Append ``rows`` to the folder table at ``table_path`` all or nothing.

    The rows are written to a hidden folder inside the table (ignored by readers) and the
    folder is renamed to a visible name after the write succeeded. The hidden folder is new
    in every call, so one that a killed load left behind does no harm, and is removed if the
    write fails. Returns the new folder.
    """
    token = name or uuid.uuid4().hex
    hidden = f"{table_path.rstrip('/')}/_incoming-{uuid.uuid4().hex}"
    final = f"{table_path.rstrip('/')}/load-{token}"
    fs, hidden_p = file_system(spark, hidden)
    try:
        rows.write.mode("errorifexists").parquet(hidden)
    except Exception:
        if fs.exists(hidden_p):
            fs.delete(hidden_p, True)
        raise
    _, final_p = file_system(spark, final)
    if not fs.rename(hidden_p, final_p):
        raise OSError(f"could not publish {hidden} as {final}")
    return final


@dataclass
class SyncResult:
    """Outcome of one load or sync: the rows appended (empty when nothing was new) and their count."""

    appended: DataFrame
    synced: int


def load_ndjson(spark: SparkSession, export_path: str, mirror_path: str, name: str | None = None) -> SyncResult:
    """Load an NDJSON export into the mirror as one atomic append (creating the mirror when
    absent); the rows are counted as they are written."""
    seen = Observation()
    rows = read_ndjson(spark, export_path).observe(seen, F.count("*").alias("n"))
    final = atomic_append(spark, rows, mirror_path, name)
    return SyncResult(spark.read.schema(MIRROR_SCHEMA).parquet(final), seen.get["n"])


def sync_mirror(spark: SparkSession, landed: DataFrame, mirror_path: str, export_path: str) -> SyncResult:
    """Copy the landed batches past the mirror's id watermark into the mirror.

    Steps: read the watermark from the mirror path; select the delta; export it as NDJSON
    (skipped, with no write, when the delta is empty); load the export atomically.
    """
    watermark = id_watermark(spark, mirror_path)
    new = delta(landed, watermark)
    if not export_ndjson(new, export_path):
        return SyncResult(spark.createDataFrame([], MIRROR_SCHEMA), 0)
    return load_ndjson(spark, export_path, mirror_path, name=f"after-{watermark}-{uuid.uuid4().hex[:8]}")
