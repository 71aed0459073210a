"""Each job equals its reference SQL, row for row, on the smallest tables."""

import pytest

from ratemart import jobs
from ratemart.plans import comparisons_sql
from ratemart.plans import expected_sql as sql
from tests.compare import diff

CASES = {
    "flatten_records": sql.FLATTEN_RECORDS,
    "staging_star": sql.STAGING_STAR,
    "staging_wide": sql.STAGING_WIDE,
    "fx_metrics_star": sql.FX_METRICS_STAR,
    "fx_daily_wide": sql.FX_DAILY_WIDE,
    "dim_currency": sql.DIM_CURRENCY,
    "revision_history": sql.REVISION_HISTORY,
    "null_masked_keys": sql.NULL_MASKED_KEYS,
    "source_disagreement": sql.SOURCE_DISAGREEMENT,
    "pair_catalog": sql.PAIR_CATALOG,
    "currency_usage": sql.CURRENCY_USAGE,
    "currency_name_changes": sql.CURRENCY_NAME_CHANGES,
    "monthly_pair_summary": sql.MONTHLY_PAIR_SUMMARY,
    "latest_rate_per_pair": sql.LATEST_RATE_PER_PAIR,
    "pair_staleness": sql.PAIR_STALENESS,
    "series_gaps": sql.SERIES_GAPS,
    "big_moves": sql.BIG_MOVES,
    "top_volatile_pairs": sql.TOP_VOLATILE_PAIRS,
    "rate_outliers": sql.RATE_OUTLIERS,
    "metrics_date_range": sql.METRICS_DATE_RANGE,
    "batch_coverage": sql.BATCH_COVERAGE,
    "source_daily_volume": sql.SOURCE_DAILY_VOLUME,
    "extra_keys_inventory": sql.EXTRA_KEYS_INVENTORY,
    "rate_rounding_audit": sql.RATE_ROUNDING_AUDIT,
    "check_not_null": sql.CHECK_NOT_NULL,
    "check_accepted_values": sql.CHECK_ACCEPTED_VALUES,
    "check_accepted_range": sql.CHECK_ACCEPTED_RANGE,
    "check_expression": sql.CHECK_EXPRESSION,
    "check_unique_key": sql.CHECK_UNIQUE_KEY,
    "check_foreign_keys": sql.CHECK_FOREIGN_KEYS,
    "rate_versions": comparisons_sql.RATE_VERSIONS,
    "cross_rate_check": comparisons_sql.CROSS_RATE_CHECK,
    "currency_correlation": comparisons_sql.CURRENCY_CORRELATION,
    "trend_periods": comparisons_sql.TREND_PERIODS,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, small, name):
    assert diff(getattr(jobs, name)(spark, small), small, CASES[name]) == []
