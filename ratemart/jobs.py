"""Runnable jobs over a folder of warehouse tables.

Every job takes a ``SparkSession`` and the folder holding the Parquet tables
(``rate_batches``, ``mirror_batches``, ``currencies``) and returns a DataFrame. Jobs that
write keep their tables in a fresh folder under the session's checkpoint root unless a
warehouse folder is given.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratemart.operators import checks
from ratemart.operators.records import records
from ratemart.plans import audits, chains, comparisons, history, incremental, marts, quality, replay, reports, staging, warehouse
from ratemart.plans import mirror as mirror_plans
from ratemart.schemas import (
    ACCEPTED_BASES,
    ACCEPTED_TARGETS,
    FACT_KEY,
    FACT_SCHEMA,
    FIXED_AS_OF,
    FIXED_RUN_TS,
    KEY,
    MIRROR_SCHEMA,
)
from ratemart.session import configure, scratch_dir, table_path
from ratemart.sources.tables import landing_log, listings, mirror


def flatten_records(spark: SparkSession, tables: str) -> DataFrame:
    """Every object element of every landed payload, with the raw text of its four fields."""
    configure(spark)
    return records(landing_log(spark, tables), number_text=True).select(
        "id", "pos", "fetched_at", "date_text", "base_text", "quote_text", "rate_text"
    )


def staging_star(spark: SparkSession, tables: str) -> DataFrame:
    """Replay the whole landing log into the stored star staging table."""
    configure(spark)
    root = scratch_dir(spark, "staging-star")
    warehouse.upsert_staging(spark, root, _staged(spark, tables))
    return warehouse.read_stored(spark, root, warehouse.STAGING)


def staging_wide(spark: SparkSession, tables: str) -> DataFrame:
    """Lenient staging of the warehouse mirror, published as the view ``stg_exchange_rate``."""
    configure(spark)
    staging.staging_wide(mirror(spark, tables)).createOrReplaceTempView("stg_exchange_rate")
    return spark.table("stg_exchange_rate")


def fx_metrics_star(spark: SparkSession, tables: str) -> DataFrame:
    """The flagship: five metrics per pair and day from the star fact and calendar."""
    configure(spark)
    stg = staging.staging_star(landing_log(spark, tables), run_ts=FIXED_RUN_TS)
    fact = marts.fact_rows(stg, run_ts=FIXED_RUN_TS)
    return marts.publish_metrics_view(fact, marts.dim_date(spark))


def fx_daily_wide(spark: SparkSession, tables: str) -> DataFrame:
    """Replace the stored wide table with the rows of the mirror's staging."""
    configure(spark)
    return warehouse.replace_table(spark, scratch_dir(spark, "fx-daily"), _wide(spark, tables))


def _wide(spark: SparkSession, tables: str) -> DataFrame:
    return marts.wide_metrics(staging.staging_wide(mirror(spark, tables)))


def dim_currency(spark: SparkSession, tables: str) -> DataFrame:
    """The currency dimension seeded from the listings, earliest name kept."""
    configure(spark)
    return marts.dim_currency_from_listings(listings(spark, tables))


# ---------------------------------------------------------------------------------------
# Reports over the landing log's star build.


def _star_records(spark: SparkSession, tables: str, *, keep_null_rates: bool = False) -> DataFrame:
    return staging.typed_star_records(landing_log(spark, tables), keep_null_rates=keep_null_rates)


def _staged(spark: SparkSession, tables: str) -> DataFrame:
    return staging.staging_star(landing_log(spark, tables), run_ts=FIXED_RUN_TS)


def revision_history(spark: SparkSession, tables: str) -> DataFrame:
    """How each staged key's rate was revised across fetches."""
    configure(spark)
    return reports.revision_history(_star_records(spark, tables))


def null_masked_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Keys whose newest record has no rate while an older one has."""
    configure(spark)
    return reports.null_masked_keys(_star_records(spark, tables, keep_null_rates=True))


def source_disagreement(spark: SparkSession, tables: str) -> DataFrame:
    """Keys on which providers' latest rates differ."""
    configure(spark)
    return reports.source_disagreement(_star_records(spark, tables))


def pair_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """Every pair the landing log carries, with dates, days, records and providers."""
    configure(spark)
    return reports.pair_catalog(_star_records(spark, tables), _staged(spark, tables))


def currency_usage(spark: SparkSession, tables: str) -> DataFrame:
    """Staged rows per listed currency, as base and as target."""
    configure(spark)
    return reports.currency_usage(_staged(spark, tables), listings(spark, tables))


def currency_name_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Codes listed under more than one name."""
    configure(spark)
    return reports.currency_name_changes(listings(spark, tables))


def role_playing_currency(spark: SparkSession, tables: str) -> DataFrame:
    """Staged rates with the currency names of base and target."""
    configure(spark)
    dim = marts.dim_currency_from_listings(listings(spark, tables))
    named = marts.with_currency_names(_staged(spark, tables), dim)
    return named.select(
        "source_date", "base_currency", "base_currency_name", "target_currency", "target_currency_name", "rate"
    )


def monthly_pair_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Star metrics sliced by calendar month."""
    return reports.monthly_pair_summary(fx_metrics_star(spark, tables), marts.dim_date(spark))


def latest_rate_per_pair(spark: SparkSession, tables: str) -> DataFrame:
    """Each pair's latest staged rate on or before the as-of date."""
    configure(spark)
    return reports.latest_rate_per_pair(_staged(spark, tables), FIXED_AS_OF)


def pair_staleness(spark: SparkSession, tables: str) -> DataFrame:
    """Weekdays each pair's newest rate trails the as-of date."""
    configure(spark)
    return reports.pair_staleness(_staged(spark, tables), FIXED_AS_OF)


def series_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Weekdays missing inside each pair's staged series."""
    configure(spark)
    return reports.series_gaps(_staged(spark, tables), FIXED_AS_OF)


def big_moves(spark: SparkSession, tables: str) -> DataFrame:
    """Days a pair moved by at least 5 percent."""
    return reports.big_moves(fx_metrics_star(spark, tables), 5.0)


def top_volatile_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Per day, the five most volatile pairs."""
    return reports.top_volatile_pairs(fx_metrics_star(spark, tables), 5)


def rate_outliers(spark: SparkSession, tables: str) -> DataFrame:
    """Rates beyond three volatilities from their moving average."""
    return reports.rate_outliers(fx_metrics_star(spark, tables), 3.0)


def metrics_date_range(spark: SparkSession, tables: str) -> DataFrame:
    """Star metrics for the first quarter of 2026, computed over full history."""
    return reports.in_date_range(fx_metrics_star(spark, tables), dt.date(2026, 1, 1), dt.date(2026, 3, 31))


def approx_change_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate median and 95th percentile of absolute daily change per pair."""
    return reports.change_quantiles(fx_metrics_star(spark, tables))


def approx_distinct_pairs_per_day(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate distinct pairs per fetch day."""
    configure(spark)
    return audits.approx_distinct_pairs_per_day(_star_records(spark, tables))


def approx_distinct_keys_per_source(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate distinct (date, pair) keys per provider."""
    configure(spark)
    return audits.approx_distinct_keys_per_source(_star_records(spark, tables))


def rate_versions(spark: SparkSession, tables: str) -> DataFrame:
    """Every value a staged rate has had and when it was current."""
    configure(spark)
    return history.rate_versions(_star_records(spark, tables))


def _stored(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    """``rows`` written once, for jobs that read them several times."""
    return warehouse.replace_table(spark, scratch_dir(spark, name), rows)


def cross_rate_check(spark: SparkSession, tables: str) -> DataFrame:
    """Rates between two currencies beside what their dollar rates imply."""
    configure(spark)
    return comparisons.cross_rates(_stored(spark, "staged", _staged(spark, tables)))


def usd_rate_chains(spark: SparkSession, tables: str) -> DataFrame:
    """Every currency's dollar rate each day, through other currencies where necessary."""
    configure(spark)
    return chains.dollar_chains(_stored(spark, "staged", _staged(spark, tables)))


def currency_correlation(spark: SparkSession, tables: str) -> DataFrame:
    """How closely each pair's daily changes follow the reference currencies."""
    return comparisons.correlations(_stored(spark, "metrics", fx_metrics_star(spark, tables)))


def trend_periods(spark: SparkSession, tables: str) -> DataFrame:
    """Each pair's rising and falling trends."""
    return comparisons.trend_periods(fx_metrics_star(spark, tables))


# ---------------------------------------------------------------------------------------
# Audits of raw batches.


def batch_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Records, distinct days and first and last day of each landed batch."""
    configure(spark)
    return audits.batch_coverage(landing_log(spark, tables))


def source_daily_volume(spark: SparkSession, tables: str) -> DataFrame:
    """Provider volume per fetch day."""
    configure(spark)
    return audits.source_daily_volume(landing_log(spark, tables))


def payload_shape_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Payload shapes in the landing log and the mirror."""
    configure(spark)
    return audits.payload_shapes(landing_log(spark, tables), "rate_batches").unionByName(
        audits.payload_shapes(mirror(spark, tables), "mirror_batches")
    )


def extra_keys_inventory(spark: SparkSession, tables: str) -> DataFrame:
    """Fields providers send beyond the four rate fields."""
    configure(spark)
    return audits.extra_keys_inventory(landing_log(spark, tables))


def rate_rounding_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Records with more than six decimals and what each build stores."""
    configure(spark)
    return audits.rate_rounding_audit(landing_log(spark, tables))


def code_normalization_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Code spellings that are not three upper-case letters, in both tables."""
    configure(spark)
    return audits.code_spellings(landing_log(spark, tables), "rate_batches").unionByName(
        audits.code_spellings(mirror(spark, tables), "mirror_batches")
    )


def duplicate_batches(spark: SparkSession, tables: str) -> DataFrame:
    """Batches repeating an earlier batch of the same provider exactly."""
    configure(spark)
    return audits.duplicate_batches(landing_log(spark, tables))


def star_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Put the mirror records the strict star build would refuse in a quarantine table."""
    configure(spark)
    rejects = audits.star_rejects(mirror(spark, tables), listings(spark, tables))
    return warehouse.replace_table(spark, scratch_dir(spark, "star-rejects"), rejects)


# ---------------------------------------------------------------------------------------
# The mirror, its staging checks and the two builds side by side.


def _wide_staging(spark: SparkSession, tables: str) -> DataFrame:
    return staging.staging_wide(mirror(spark, tables))


def check_not_null(spark: SparkSession, tables: str) -> DataFrame:
    """NULLs in the key columns and rate of the mirror's staging."""
    configure(spark)
    return checks.check_not_null(_wide_staging(spark, tables), ("source_date", "base_currency", "target_currency", "rate"), KEY)


def check_accepted_values(spark: SparkSession, tables: str) -> DataFrame:
    """Base and target codes outside the accepted lists."""
    configure(spark)
    return checks.check_accepted_values(
        _wide_staging(spark, tables), {"base_currency": ACCEPTED_BASES, "target_currency": ACCEPTED_TARGETS}
    )


def check_accepted_range(spark: SparkSession, tables: str) -> DataFrame:
    """Staged mirror rows whose rate is not above zero."""
    configure(spark)
    return checks.check_accepted_range(_wide_staging(spark, tables), "rate", min_value=0).select(*KEY, "rate")


def check_expression(spark: SparkSession, tables: str) -> DataFrame:
    """Staged mirror rows dated after the as-of date."""
    configure(spark)
    return checks.check_expression(_wide_staging(spark, tables), F.col("source_date") <= F.lit(FIXED_AS_OF)).select(*KEY, "rate")


def check_unique_key(spark: SparkSession, tables: str) -> DataFrame:
    """Mirror batch ids held by more than one row."""
    configure(spark)
    return checks.check_unique_key(mirror(spark, tables), ["id"])


def check_foreign_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Staged mirror rows whose date or codes are not in the dimensions."""
    configure(spark)
    codes = listings(spark, tables).select("currency_code")
    refs = {
        "source_date": checks.calendar_keys(spark),
        "base_currency": codes,
        "target_currency": codes,
    }
    return checks.check_foreign_keys(_wide_staging(spark, tables), refs, KEY)


def constraint_gate(spark: SparkSession, tables: str) -> DataFrame:
    """Rows of an incoming fact batch (the mirror's staging) that break a constraint."""
    configure(spark)
    rows = marts.fact_rows(_wide_staging(spark, tables), run_ts=FIXED_RUN_TS)
    return checks.fact_violations(rows, listings(spark, tables).select("currency_code"))


def quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """The nine declared data tests; staging tests run before the wide table is built."""
    configure(spark)
    # Staged once and persisted: both test groups read it without parsing the mirror again.
    stg = _wide_staging(spark, tables).persist()
    try:
        first = quality.staging_tests(stg, FIXED_AS_OF)
        results = first.collect()
        results += quality.mart_tests(marts.wide_metrics(stg)).collect()  # nine rows in all
    finally:
        stg.unpersist()
    return spark.createDataFrame(results, first.schema)


def mirror_parity(spark: SparkSession, tables: str) -> DataFrame:
    """Ids not mirrored exactly once with equal content."""
    configure(spark)
    return mirror_plans.mirror_parity(landing_log(spark, tables), mirror(spark, tables))


def star_wide_parity(spark: SparkSession, tables: str) -> DataFrame:
    """Keys missing from one build or disagreeing between them."""
    return mirror_plans.star_wide_parity(fx_metrics_star(spark, tables), _wide(spark, tables))


# ---------------------------------------------------------------------------------------
# Keyed loads, watermarks and the NDJSON exchange with the mirror. Each job writes into a
# fresh warehouse folder below the session's checkpoint root and returns what it wrote.


def _fresh_root(spark: SparkSession, name: str) -> str:
    return scratch_dir(spark, name)


def fact_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Stage the landing log and project it into an empty fact, refusing the write on any
    constraint violation; returns the stored fact."""
    configure(spark)
    root = _fresh_root(spark, "fact-upsert")
    warehouse.upsert_staging(spark, root, _staged(spark, tables))
    staged = warehouse.read_stored(spark, root, warehouse.STAGING)
    warehouse.upsert_fact(spark, root, staged, listings(spark, tables).select("currency_code"), run_ts=FIXED_RUN_TS)
    return warehouse.read_stored(spark, root, warehouse.FACT).select(*FACT_SCHEMA.fieldNames())


def daily_replay(spark: SparkSession, tables: str) -> DataFrame:
    """Load the landing log fetch day by fetch day into staging and fact; the fact after the
    last day."""
    configure(spark)
    root = _fresh_root(spark, "daily-replay")
    replay.replay(spark, root, landing_log(spark, tables), listings(spark, tables).select("currency_code"), run_ts=FIXED_RUN_TS)
    return replay.as_of(spark, root, replay.FACT).select(*FACT_KEY, "rate")


def metrics_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Recompute every metric from staging and upsert it into the stored metrics table."""
    configure(spark)
    root = _fresh_root(spark, "metrics-upsert")
    warehouse.upsert_metrics(spark, root, marts.metrics_from_staging(_staged(spark, tables)), run_ts=FIXED_RUN_TS)
    return warehouse.read_stored(spark, root, warehouse.METRICS)


def warehouse_init(spark: SparkSession, tables: str) -> DataFrame:
    """Create the layers and tables, seed both dimensions and define the metrics view."""
    configure(spark)
    root = _fresh_root(spark, "warehouse")
    warehouse.init_warehouse(spark, root, listings(spark, tables))
    return warehouse.init_warehouse(spark, root, listings(spark, tables))


def date_watermark(spark: SparkSession, tables: str) -> DataFrame:
    """The next fetch start date from the replayed staging."""
    configure(spark)
    return incremental.date_watermark(_staged(spark, tables))


def id_watermark(spark: SparkSession, tables: str) -> DataFrame:
    """The highest batch id in the mirror, or 0 when it is missing or empty."""
    configure(spark)
    return incremental.id_watermark_frame(spark, table_path(tables, "mirror_batches"))


def ndjson_export(spark: SparkSession, tables: str) -> DataFrame:
    """Export the landing-log delta past the mirror's watermark as NDJSON; the lines read
    back, with their ids."""
    configure(spark)
    path = _fresh_root(spark, "ndjson-export")
    watermark = incremental.id_watermark(spark, table_path(tables, "mirror_batches"))
    if not incremental.export_ndjson(incremental.delta(landing_log(spark, tables), watermark), path):
        return spark.createDataFrame([], "id bigint, line string")
    lines = spark.read.text(path).select(F.col("value").alias("line"))
    return lines.select(F.get_json_object("line", "$.id").cast("bigint").alias("id"), "line")


def ndjson_load(spark: SparkSession, tables: str) -> DataFrame:
    """Load the delta's NDJSON export into a mirror that does not exist yet (so it is
    created); the rows appended."""
    configure(spark)
    root = _fresh_root(spark, "ndjson-load")
    export, target = f"{root}/export", f"{root}/mirror"
    watermark = incremental.id_watermark(spark, table_path(tables, "mirror_batches"))
    if not incremental.export_ndjson(incremental.delta(landing_log(spark, tables), watermark), export):
        return spark.createDataFrame([], MIRROR_SCHEMA)
    return incremental.load_ndjson(spark, export, target).appended


def raw_landing(spark: SparkSession, tables: str) -> DataFrame:
    """Land the logged responses, in id order, into an empty landing log."""
    configure(spark)
    from ratemart.plans.landing import land

    log = scratch_dir(spark, "landing")
    responses = landing_log(spark, tables).select(F.col("id").alias("arrival"), "fetched_at", "source", "payload")
    return land(spark, responses, log, ["arrival"])
