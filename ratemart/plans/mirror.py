"""Reconciling the warehouse mirror with the landing log, and the two metric builds.

Payload values are compared through the digest of their canonical JSON, so the shuffles of
these joins carry 32 bytes per batch instead of the payload itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratemart.functions.json import payload_digest
from ratemart.schemas import KEY, METRIC_COLUMNS

ROW_COLUMNS = ("id", "fetched_at", "source", "payload")


def mirror_parity(landed: DataFrame, mirrored: DataFrame) -> DataFrame:
    """Ids not mirrored exactly once with equal content: ``extra`` (mirror only; NULL ids
    together), ``missing`` (landing log only), ``repeated`` (two or more mirror rows) or
    ``differs`` (one mirror row with some unequal value), with the mirror's row count."""
    per_id = mirrored.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_mirror_rows"),
        F.first("fetched_at").alias("m_fetched_at"),
        F.first("source").alias("m_source"),
        F.first(payload_digest("payload")).alias("m_digest"),
    )
    landed_rows = landed.select(
        "id",
        F.col("fetched_at").alias("l_fetched_at"),
        F.col("source").alias("l_source"),
        payload_digest("payload").alias("l_digest"),
        F.lit(True).alias("_landed"),
    )
    joined = landed_rows.join(per_id, "id", "full")
    same = (
        F.col("m_fetched_at").eqNullSafe(F.col("l_fetched_at"))
        & F.col("m_source").eqNullSafe(F.col("l_source"))
        & F.col("m_digest").eqNullSafe(F.col("l_digest"))
    )
    status = (
        F.when(F.col("_landed").isNull(), "extra")
        .when(F.col("n_mirror_rows").isNull(), "missing")
        .when(F.col("n_mirror_rows") >= 2, "repeated")
        .when(~same, "differs")
    )
    return joined.select(
        "id", status.alias("status"), F.coalesce("n_mirror_rows", F.lit(0)).alias("n_mirror_rows")
    ).where(F.col("status").isNotNull())


def mirror_dedup(mirrored: DataFrame) -> DataFrame:
    """One row per group of copies: rows equal in id, fetched_at and source (NULLs equal)
    with equal payload values. Rows differing in any value all stay."""
    keyed = mirrored.select(*ROW_COLUMNS, payload_digest("payload").alias("_digest"))
    return keyed.dropDuplicates(["id", "fetched_at", "source", "_digest"]).select(*ROW_COLUMNS)


def star_wide_parity(star: DataFrame, wide: DataFrame, tolerance: str = "0.000001") -> DataFrame:
    """Keys missing from one build or disagreeing: ``star_only``, ``wide_only`` or ``differ``
    (a metric apart by more than ``tolerance``, or NULL on one side only).

    Values are compared as decimals, so a difference of exactly one unit in the sixth place
    is within the tolerance. Wide rows with a NULL key part never match.
    """
    exact = "decimal(38,12)"
    values = ("rate",) + METRIC_COLUMNS
    s = star.select(*KEY, *[F.col(c).cast(exact).alias(f"s_{c}") for c in values], F.lit(True).alias("_s"))
    w = wide.select(*KEY, *[F.col(c).cast(exact).alias(f"w_{c}") for c in values], F.lit(True).alias("_w"))
    joined = s.join(w, list(KEY), "full")
    tol = F.lit(tolerance).cast(exact)
    differs = F.lit(False)
    for c in values:
        a, b = F.col(f"s_{c}"), F.col(f"w_{c}")
        differs = differs | (a.isNull() != b.isNull()) | F.coalesce(F.abs(a - b) > tol, F.lit(False))
    status = F.when(F.col("_w").isNull(), "star_only").when(F.col("_s").isNull(), "wide_only").when(differs, "differ")
    return joined.select(*KEY, status.alias("status")).where(F.col("status").isNotNull())


def repair_mirror(spark, path: str) -> str:
    """Replace the mirror folder at ``path`` by its deduplicated copy.

    The copy is written completely to a sibling folder first; only then is the original
    renamed aside (``<path>.before-dedup-<token>``, kept for the operator to remove) and the
    copy renamed into place. Returns the folder holding the original rows.
    """
    import uuid

    from ratemart.plans.incremental import read_mirror

    token = uuid.uuid4().hex[:12]
    base = path.rstrip("/")
    copy, aside = f"{base}.dedup-{token}", f"{base}.before-dedup-{token}"
    mirror_dedup(read_mirror(spark, base)).write.mode("errorifexists").parquet(copy)
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p_base, p_copy, p_aside = (jvm.org.apache.hadoop.fs.Path(x) for x in (base, copy, aside))
    fs = p_base.getFileSystem(conf)
    if not fs.rename(p_base, p_aside):
        raise OSError(f"could not move {base} aside")
    if not fs.rename(p_copy, p_base):
        fs.rename(p_aside, p_base)
        raise OSError(f"could not publish {copy} as {base}")
    return aside
