"""Session settings the library relies on, and where it may write scratch data."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job depends on for correct results:
# - UTC session time zone: fetch days and ISO timestamps are defined in UTC.
# - ANSI mode: a rate or date that cannot be typed fails the job instead of turning NULL.
# - duplicate JSON keys allowed: a record that repeats "rate" means the last value.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Settings for scale: adaptive execution re-plans joins and shuffle partition counts from
# runtime sizes and splits skewed shuffle partitions.
ADAPTIVE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the library needs to an existing session and return it."""
    for key, value in {**REQUIRED_CONF, **ADAPTIVE_CONF}.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` (or the SparkContext's checkpoint directory). Only
    when neither is set and Spark runs on this machine alone, as in tests, a fresh local
    folder is created and set; on a cluster that is an error, since executors could not
    share it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        master = spark.sparkContext.master
        if not re.fullmatch(r"local(\[[^\]]*\])?", master):
            raise ValueError(f"set spark.checkpoint.dir to a folder that all executors of {master} share")
        root = tempfile.mkdtemp(prefix="ratemart-ckpt-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the checkpoint root, for one run's written tables."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(folder: str, name: str) -> str:
    """Path of a Parquet table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"
