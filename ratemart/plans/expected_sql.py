"""Reference SQL, for DuckDB, stating what the jobs return.

Each constant is a complete query over the tables ``rate_batches``, ``mirror_batches`` and
``currencies`` registered as views. Tests run them and compare with the Spark jobs. They are
written independently of the Spark plans: records come from DuckDB's ``json_each`` (a
repeated key resolved to its last occurrence), and metrics are computed in integer units so
that rounding is exact.
"""

from __future__ import annotations


def _elements(table: str, strict: bool = True) -> str:
    # Array elements with their zero-based position; strict and lenient agree on tables
    # whose payloads are all arrays, and both skip other payloads here.
    # ``rid`` identifies a stored row: ids may be NULL or repeated in the mirror, and exact
    # repeats share a rid, which changes no result.
    return f"""
    SELECT md5(concat_ws('|', coalesce(CAST(b.id AS VARCHAR), '~'), coalesce(CAST(b.fetched_at AS VARCHAR), '~'),
                         coalesce(b.source, '~'), b.payload)) AS rid,
           b.id, b.fetched_at, b.source, CAST(e.key AS INTEGER) AS pos, e.value AS element
    FROM {table} b, json_each(b.payload) e
    WHERE json_type(b.payload) = 'ARRAY'"""


def _fields(table: str) -> str:
    # Last occurrence of each key of each object element, with its JSON type.
    return f"""
    SELECT el.rid, any_value(el.id) AS id, el.pos, f.key AS k,
           arg_max(f.value, f.id) AS v, arg_max(f.type, f.id) AS t
    FROM ({_elements(table)}) el, json_each(el.element) f
    WHERE json_type(el.element) = 'OBJECT'
    GROUP BY el.rid, el.pos, f.key"""


def records_sql(table: str = "rate_batches") -> str:
    """Object elements with the text of date, base, quote and rate (strict reading)."""
    text = "CASE WHEN t = 'NULL' THEN NULL WHEN t = 'VARCHAR' THEN v->>'$' ELSE CAST(v AS VARCHAR) END"
    return f"""
    SELECT el.id, el.fetched_at, el.source, el.pos,
           max(CASE WHEN fl.k = 'date' THEN {text} END) AS date_text,
           max(CASE WHEN fl.k = 'base' THEN {text} END) AS base_text,
           max(CASE WHEN fl.k = 'quote' THEN {text} END) AS quote_text,
           max(CASE WHEN fl.k = 'rate' THEN {text} END) AS rate_text
    FROM ({_elements(table)}) el
    LEFT JOIN ({_fields(table)}) fl ON fl.rid = el.rid AND fl.pos = el.pos
    WHERE json_type(el.element) = 'OBJECT'
    GROUP BY el.rid, el.id, el.fetched_at, el.source, el.pos"""


def lenient_records_sql(table: str = "mirror_batches") -> str:
    """Object elements read leniently: scalar text for date/base/quote, rate as a double."""
    scalar = (
        "CASE WHEN t IN ('NULL', 'OBJECT', 'ARRAY') THEN NULL WHEN t = 'VARCHAR' THEN v->>'$' "
        "ELSE CAST(v AS VARCHAR) END"
    )
    number = (
        "CASE WHEN t IN ('NULL', 'OBJECT', 'ARRAY') THEN NULL WHEN t = 'VARCHAR' "
        "THEN TRY_CAST(v->>'$' AS DOUBLE) ELSE CAST(v AS DOUBLE) END"
    )
    return f"""
    SELECT el.id, el.fetched_at, el.source, el.pos,
           max(CASE WHEN fl.k = 'date' THEN {scalar} END) AS date_text,
           max(CASE WHEN fl.k = 'base' THEN {scalar} END) AS base_text,
           max(CASE WHEN fl.k = 'quote' THEN {scalar} END) AS quote_text,
           max(CASE WHEN fl.k = 'rate' THEN {number} END) AS rate
    FROM ({_elements(table)}) el
    LEFT JOIN ({_fields(table)}) fl ON fl.rid = el.rid AND fl.pos = el.pos
    WHERE json_type(el.element) = 'OBJECT'
    GROUP BY el.rid, el.id, el.fetched_at, el.source, el.pos"""


def star_typed_sql(keep_null_rates: bool = False) -> str:
    where = "" if keep_null_rates else "WHERE rate_text IS NOT NULL"
    return f"""
    SELECT id, fetched_at, source, pos,
           CAST(date_text AS DATE) AS source_date,
           substr(base_text, 1, 3) AS base_currency,
           substr(quote_text, 1, 3) AS target_currency,
           CAST(rate_text AS DECIMAL(12, 6)) AS rate
    FROM ({records_sql()}) r {where}"""


STAGING_STAR_CORE = f"""
    SELECT source_date, base_currency, target_currency, rate
    FROM (
      SELECT *, row_number() OVER (
          PARTITION BY source_date, base_currency, target_currency
          ORDER BY fetched_at DESC, id DESC, pos DESC) AS rn
      FROM ({star_typed_sql()}) t
    ) WHERE rn = 1"""

STAGING_WIDE_CORE = f"""
    SELECT source_date, base_currency, target_currency, rate
    FROM (
      SELECT *, row_number() OVER (
          PARTITION BY source_date, base_currency, target_currency
          ORDER BY fetched_at DESC NULLS LAST, id DESC NULLS LAST, pos DESC) AS rn
      FROM (
        SELECT id, fetched_at, pos, CAST(date_text AS DATE) AS source_date,
               base_text AS base_currency, quote_text AS target_currency, rate
        FROM ({lenient_records_sql()}) r WHERE rate IS NOT NULL
      ) t
    ) WHERE rn = 1"""


def _star_metrics(staged: str, calendar_only: bool) -> str:
    # Integer millionths: u is the rate, p the previous one, s and n a frame's sum and count.
    where = "WHERE source_date BETWEEN DATE '2020-01-01' AND DATE '2030-12-31'" if calendar_only else ""
    return f"""
    SELECT source_date, base_currency, target_currency, rate,
      CAST(p / 1e6 AS DECIMAL(12, 6)) AS prev_rate,
      CASE WHEN p IS NULL OR p = 0 THEN NULL ELSE CAST(
        sign((u - p) * p) * ((2 * abs(u - p) * 1000000 + abs(p)) // (2 * abs(p))) / 1e4 AS DECIMAL(22, 4)) END
        AS daily_change_pct,
      CAST(sign(s7) * ((2 * abs(s7) + n7) // (2 * n7)) / 1e6 AS DECIMAL(12, 6)) AS ma_7d,
      CAST(sign(s30) * ((2 * abs(s30) + n30) // (2 * n30)) / 1e6 AS DECIMAL(12, 6)) AS ma_30d,
      CAST(round(sd, 6) AS DECIMAL(12, 6)) AS volatility_30d
    FROM (
      SELECT *,
        lag(u) OVER w AS p,
        sum(u) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS s7,
        count(u) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS n7,
        sum(u) OVER (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS s30,
        count(u) OVER (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS n30,
        stddev_samp(CAST(rate AS DOUBLE)) OVER (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS sd
      FROM (SELECT *, CAST(rate * 1000000 AS HUGEINT) AS u FROM ({staged}) st {where}) x
      WINDOW w AS (PARTITION BY base_currency, target_currency ORDER BY source_date)
    ) y"""


STAR_METRICS_CORE = _star_metrics(STAGING_STAR_CORE, calendar_only=True)

FLATTEN_RECORDS = f"""
SELECT id, pos, fetched_at, date_text, base_text, quote_text, rate_text
FROM ({records_sql()}) r"""

STAGING_STAR = f"""
SELECT *, TIMESTAMP '2027-01-01 00:00:00' AS loaded_at FROM ({STAGING_STAR_CORE}) s"""

STAGING_WIDE = f"SELECT * FROM ({STAGING_WIDE_CORE}) s"

FX_METRICS_STAR = f"SELECT * FROM ({STAR_METRICS_CORE}) m"

FX_DAILY_WIDE = f"""
SELECT source_date, base_currency, target_currency, rate,
  lag(rate) OVER w AS prev_rate,
  round((rate - lag(rate) OVER w) / nullif(lag(rate) OVER w, 0) * 100, 4) AS daily_change_pct,
  sign(s7) * ((2 * abs(s7) + n7 * 1000000) // (2 * n7 * 1000000)) / 1e6 AS ma_7d,
  sign(s30) * ((2 * abs(s30) + n30 * 1000000) // (2 * n30 * 1000000)) / 1e6 AS ma_30d,
  round(stddev_samp(rate) OVER (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW), 6) AS volatility_30d
FROM (
  SELECT *,
    sum(x) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS s7,
    count(x) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS n7,
    sum(x) OVER (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS s30,
    count(x) OVER (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS n30
  FROM (SELECT *, CAST(CAST(CAST(rate AS VARCHAR) AS DECIMAL(30, 12)) * 1000000000000 AS HUGEINT) AS x
        FROM ({STAGING_WIDE_CORE}) s) s
  WINDOW w AS (PARTITION BY base_currency, target_currency ORDER BY source_date NULLS FIRST)
) t
WINDOW w AS (PARTITION BY base_currency, target_currency ORDER BY source_date NULLS FIRST)"""

DIM_CURRENCY = """
SELECT currency_code, arg_min(currency_name, listed_at) AS currency_name
FROM currencies WHERE currency_name IS NOT NULL GROUP BY currency_code"""

REVISION_HISTORY = f"""
SELECT source_date, base_currency, target_currency,
  count(*) AS n_records, count(DISTINCT rate) AS n_distinct_rates,
  arg_min(rate, (fetched_at, id, pos)) AS first_rate,
  arg_max(rate, (fetched_at, id, pos)) AS final_rate,
  count(DISTINCT rate) > 1 AS revised,
  min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM ({star_typed_sql()}) t
GROUP BY source_date, base_currency, target_currency"""

NULL_MASKED_KEYS = f"""
SELECT source_date, base_currency, target_currency,
  arg_max(rate, (fetched_at, id, pos)) FILTER (WHERE rate IS NOT NULL) AS kept_rate,
  max(fetched_at) AS masked_at
FROM ({star_typed_sql(keep_null_rates=True)}) t
GROUP BY source_date, base_currency, target_currency
HAVING arg_max(rate IS NULL, (fetched_at, id, pos)) AND count(rate) > 0"""

BATCH_COVERAGE = f"""
SELECT b.id, coalesce(r.n_records, 0) AS n_records, coalesce(r.n_days, 0) AS n_days,
       r.first_day, r.last_day
FROM rate_batches b LEFT JOIN (
  SELECT id, count(*) AS n_records, count(DISTINCT CAST(date_text AS DATE)) AS n_days,
         min(CAST(date_text AS DATE)) AS first_day, max(CAST(date_text AS DATE)) AS last_day
  FROM ({records_sql()}) x GROUP BY id) r ON r.id = b.id"""

SOURCE_DAILY_VOLUME = f"""
SELECT b.source, CAST(timezone('UTC', b.fetched_at) AS DATE) AS fetch_date,
  count(*) AS n_batches,
  CAST(coalesce(sum(r.n_records), 0) AS BIGINT) AS n_records,
  CAST(coalesce(sum(r.n_null_rate), 0) AS BIGINT) AS n_null_rate,
  CAST(coalesce(sum(r.n_late), 0) AS BIGINT) AS n_late
FROM rate_batches b LEFT JOIN (
  SELECT x.id, count(*) AS n_records, count(*) FILTER (WHERE rate_text IS NULL) AS n_null_rate,
    count(*) FILTER (WHERE CAST(timezone('UTC', x.fetched_at) AS DATE) - CAST(date_text AS DATE) > 7) AS n_late
  FROM ({records_sql()}) x GROUP BY x.id) r ON r.id = b.id
GROUP BY 1, 2"""

CURRENCY_USAGE = f"""
SELECT c.currency_code,
  (SELECT count(*) FROM ({STAGING_STAR_CORE}) s WHERE s.base_currency = c.currency_code) AS n_as_base,
  (SELECT count(*) FROM ({STAGING_STAR_CORE}) s WHERE s.target_currency = c.currency_code) AS n_as_target
FROM (SELECT DISTINCT currency_code FROM currencies) c"""

CURRENCY_NAME_CHANGES = """
SELECT currency_code, count(DISTINCT currency_name) AS n_names,
  arg_min(currency_name, listed_at) AS first_name, arg_max(currency_name, listed_at) AS latest_name
FROM currencies WHERE currency_name IS NOT NULL
GROUP BY currency_code HAVING count(DISTINCT currency_name) >= 2"""

LATEST_RATE_PER_PAIR = f"""
SELECT base_currency, target_currency, max(source_date) AS source_date,
       arg_max(rate, source_date) AS rate
FROM ({STAGING_STAR_CORE}) s WHERE source_date <= DATE '2026-12-31'
GROUP BY base_currency, target_currency"""

PAIR_STALENESS = f"""
SELECT base_currency, target_currency, last_date,
  CAST((SELECT count(*) FROM range(last_date + 1, DATE '2027-01-01', INTERVAL 1 DAY) d(day)
        WHERE isodow(d.day) <= 5) AS INTEGER) AS weekdays_stale,
  (SELECT count(*) FROM range(last_date + 1, DATE '2027-01-01', INTERVAL 1 DAY) d(day)
        WHERE isodow(d.day) <= 5) > 5 AS stale
FROM (SELECT base_currency, target_currency, max(source_date) AS last_date
      FROM ({STAGING_STAR_CORE}) s WHERE source_date <= DATE '2026-12-31'
      GROUP BY 1, 2) p"""

SERIES_GAPS = f"""
WITH s AS (SELECT * FROM ({STAGING_STAR_CORE}) x WHERE source_date <= DATE '2026-12-31'),
b AS (SELECT base_currency, target_currency, min(source_date) AS lo, max(source_date) AS hi
      FROM s GROUP BY 1, 2)
SELECT b.base_currency, b.target_currency, CAST(d.day AS DATE) AS missing_date
FROM b, range(b.lo + 1, b.hi, INTERVAL 1 DAY) d(day)
WHERE isodow(d.day) <= 5
  AND NOT EXISTS (SELECT 1 FROM s WHERE s.base_currency = b.base_currency
                  AND s.target_currency = b.target_currency AND s.source_date = CAST(d.day AS DATE))"""

BIG_MOVES = f"""
SELECT source_date, base_currency, target_currency, rate, prev_rate, daily_change_pct
FROM ({STAR_METRICS_CORE}) m WHERE abs(daily_change_pct) >= 5"""

TOP_VOLATILE_PAIRS = f"""
SELECT source_date, CAST(vol_rank AS INTEGER) AS vol_rank, base_currency, target_currency, volatility_30d
FROM (SELECT *, row_number() OVER (PARTITION BY source_date
        ORDER BY volatility_30d DESC, base_currency, target_currency) AS vol_rank
      FROM ({STAR_METRICS_CORE}) m WHERE volatility_30d IS NOT NULL) r
WHERE vol_rank <= 5"""

METRICS_DATE_RANGE = f"""
SELECT * FROM ({STAR_METRICS_CORE}) m
WHERE source_date BETWEEN DATE '2026-01-01' AND DATE '2026-03-31'"""

MONTHLY_PAIR_SUMMARY = f"""
SELECT base_currency, target_currency, CAST(year(source_date) AS INTEGER) AS year_number,
  CAST(month(source_date) AS INTEGER) AS month_number, count(*) AS n_days,
  arg_min(rate, source_date) AS open_rate, arg_max(rate, source_date) AS close_rate,
  min(rate) AS low_rate, max(rate) AS high_rate,
  CAST(sign(sum(u)) * ((2 * abs(sum(u)) + count(*)) // (2 * count(*))) / 1e6 AS DECIMAL(12, 6)) AS avg_rate
FROM (SELECT *, CAST(rate * 1000000 AS HUGEINT) AS u FROM ({STAR_METRICS_CORE}) m) x
GROUP BY 1, 2, 3, 4"""

RATE_OUTLIERS = f"""
SELECT source_date, base_currency, target_currency, rate, ma_30d, volatility_30d,
  CAST(round((rate - ma_30d) / volatility_30d, 4) AS DECIMAL(22, 4)) AS deviation
FROM ({STAR_METRICS_CORE}) m
WHERE volatility_30d > 0 AND abs(rate - ma_30d) > 3 * volatility_30d"""

PAIR_CATALOG = f"""
SELECT s.base_currency, s.target_currency, s.first_date, s.last_date, s.n_days,
       r.n_records, r.n_sources
FROM (SELECT base_currency, target_currency, min(source_date) AS first_date,
             max(source_date) AS last_date, count(*) AS n_days
      FROM ({STAGING_STAR_CORE}) x GROUP BY 1, 2) s
JOIN (SELECT base_currency, target_currency, count(*) AS n_records, count(DISTINCT source) AS n_sources
      FROM ({star_typed_sql()}) t GROUP BY 1, 2) r USING (base_currency, target_currency)"""

SOURCE_DISAGREEMENT = f"""
SELECT source_date, base_currency, target_currency, count(*) AS n_sources,
       min(rate) AS min_rate, max(rate) AS max_rate
FROM (SELECT source_date, base_currency, target_currency, source,
             arg_max(rate, (fetched_at, id, pos)) AS rate
      FROM ({star_typed_sql()}) t GROUP BY 1, 2, 3, 4) l
GROUP BY 1, 2, 3 HAVING count(*) >= 2 AND min(rate) <> max(rate)"""

RATE_ROUNDING_AUDIT = f"""
SELECT id, pos, rate_text, CAST(rate_text AS DECIMAL(12, 6)) AS star_rate,
       CAST(rate_text AS DOUBLE) AS wide_rate
FROM ({records_sql()}) r
WHERE regexp_matches(rate_text, '^\\s*[-+]?[0-9]*\\.[0-9]{{7,}}\\s*$')"""

CHECK_NOT_NULL = f"""
SELECT c.column_name, s.source_date, s.base_currency, s.target_currency
FROM ({STAGING_WIDE_CORE}) s, (VALUES ('source_date'), ('base_currency'), ('target_currency'), ('rate')) c(column_name)
WHERE (c.column_name = 'source_date' AND s.source_date IS NULL)
   OR (c.column_name = 'base_currency' AND s.base_currency IS NULL)
   OR (c.column_name = 'target_currency' AND s.target_currency IS NULL)
   OR (c.column_name = 'rate' AND s.rate IS NULL)"""

CHECK_ACCEPTED_VALUES = f"""
SELECT 'base_currency' AS column_name, base_currency AS bad_value, count(*) AS n_rows
FROM ({STAGING_WIDE_CORE}) s WHERE base_currency IS NOT NULL AND base_currency <> 'USD' GROUP BY 2
UNION ALL
SELECT 'target_currency', target_currency, count(*)
FROM ({STAGING_WIDE_CORE}) s
WHERE target_currency IS NOT NULL AND target_currency NOT IN ('THB', 'JPY', 'EUR', 'GBP', 'SGD') GROUP BY 2"""

CHECK_ACCEPTED_RANGE = f"""
SELECT source_date, base_currency, target_currency, rate FROM ({STAGING_WIDE_CORE}) s WHERE rate <= 0"""

CHECK_EXPRESSION = f"""
SELECT source_date, base_currency, target_currency, rate
FROM ({STAGING_WIDE_CORE}) s WHERE source_date > DATE '2026-12-31'"""

CHECK_UNIQUE_KEY = """
SELECT id, count(*) AS n_rows FROM mirror_batches GROUP BY id HAVING count(*) > 1"""

CHECK_FOREIGN_KEYS = f"""
WITH s AS ({STAGING_WIDE_CORE})
SELECT 'source_date' AS fk_column, source_date, base_currency, target_currency FROM s
WHERE source_date IS NOT NULL AND source_date NOT BETWEEN DATE '2020-01-01' AND DATE '2030-12-31'
UNION ALL
SELECT 'base_currency', source_date, base_currency, target_currency FROM s
WHERE base_currency IS NOT NULL AND base_currency NOT IN (SELECT currency_code FROM currencies)
UNION ALL
SELECT 'target_currency', source_date, base_currency, target_currency FROM s
WHERE target_currency IS NOT NULL AND target_currency NOT IN (SELECT currency_code FROM currencies)"""

EXTRA_KEYS_INVENTORY = f"""
SELECT k AS field_name, count(*) AS n_records, count(DISTINCT id) AS n_batches
FROM ({_fields('rate_batches')}) f
WHERE k NOT IN ('date', 'base', 'quote', 'rate') GROUP BY k"""
