"""Reference SQL (DuckDB) of the rate history and of the compared series."""

from ratemart.plans.expected_sql import STAGING_STAR_CORE, STAR_METRICS_CORE, star_typed_sql

RATE_VERSIONS = f"""
WITH moments AS (
  SELECT source_date, base_currency, target_currency, fetched_at, arg_max(rate, (id, pos)) AS rate
  FROM ({star_typed_sql()}) t GROUP BY ALL),
marked AS (SELECT *, lag(rate) OVER w AS before FROM moments WINDOW w AS (PARTITION BY source_date, base_currency, target_currency ORDER BY fetched_at))
SELECT source_date, base_currency, target_currency, rate, fetched_at AS known_from,
  lead(fetched_at) OVER (PARTITION BY source_date, base_currency, target_currency ORDER BY fetched_at) AS known_to
FROM marked WHERE before IS DISTINCT FROM rate"""

CROSS_RATE_CHECK = f"""
WITH s AS MATERIALIZED ({STAGING_STAR_CORE}),
u AS (SELECT source_date, target_currency AS code, rate FROM s WHERE base_currency = 'USD' AND rate > 0),
j AS (
  SELECT s.*, b.rate AS usd_to_base, CASE WHEN s.target_currency = 'USD' THEN 1 ELSE t.rate END AS usd_to_target
  FROM s LEFT JOIN u b ON b.source_date = s.source_date AND b.code = s.base_currency
  LEFT JOIN u t ON t.source_date = s.source_date AND t.code = s.target_currency WHERE s.base_currency <> 'USD')
SELECT source_date, base_currency, target_currency, rate, usd_to_base, usd_to_target,
  usd_to_target::DOUBLE / usd_to_base::DOUBLE AS implied_rate,
  (rate::DOUBLE - usd_to_target::DOUBLE / usd_to_base::DOUBLE) / (usd_to_target::DOUBLE / usd_to_base::DOUBLE) * 100 AS deviation_pct
FROM j"""

CURRENCY_CORRELATION = f"""
WITH m AS MATERIALIZED (SELECT * FROM ({STAR_METRICS_CORE}) m WHERE daily_change_pct IS NOT NULL)
SELECT a.base_currency, a.target_currency, r.target_currency AS reference_currency, count(*) AS n_days,
  CASE WHEN min(a.daily_change_pct) < max(a.daily_change_pct) AND min(r.daily_change_pct) < max(r.daily_change_pct)
    THEN corr(a.daily_change_pct::DOUBLE, r.daily_change_pct::DOUBLE) END AS correlation
FROM m a JOIN m r USING (source_date)
WHERE r.base_currency = 'USD' AND r.target_currency IN ('THB', 'JPY', 'EUR', 'GBP', 'SGD')
  AND NOT (a.base_currency = 'USD' AND a.target_currency = r.target_currency)
GROUP BY ALL HAVING count(*) > 1"""

TREND_PERIODS = f"""
WITH t AS (
  SELECT *, last_value(CASE WHEN ma_7d > ma_30d THEN 'up' WHEN ma_7d < ma_30d THEN 'down' END IGNORE NULLS)
    OVER (PARTITION BY base_currency, target_currency ORDER BY source_date) AS trend
  FROM ({STAR_METRICS_CORE}) m),
r AS (
  SELECT *, row_number() OVER (PARTITION BY base_currency, target_currency ORDER BY source_date)
    - row_number() OVER (PARTITION BY base_currency, target_currency, trend ORDER BY source_date) AS run
  FROM t WHERE trend IS NOT NULL),
p AS (
  SELECT base_currency, target_currency, min(source_date) AS start_date, max(source_date) AS end_date, trend, count(*) AS n_rows,
    arg_min(rate, source_date) AS start_rate, arg_max(rate, source_date) AS end_rate
  FROM r GROUP BY base_currency, target_currency, trend, run)
SELECT *, CASE WHEN start_rate <> 0 THEN
  sign(end_rate - start_rate) * sign(start_rate) * ((2000000 * abs((end_rate - start_rate) * 1000000)::HUGEINT + abs(start_rate * 1000000)::HUGEINT)
    // (2 * abs(start_rate * 1000000)::HUGEINT)) / 1e4 END AS change_pct
FROM p"""
