"""Jobs that profile and audit the raw log before cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import profile as P
from shoplens.operators.quality import missing_rate_tiers as label_missing_rates
from shoplens.operators.clean import parse_and_flag
from shoplens.plans.common import event_timestamp_sql, raw_events
from shoplens.session import fresh_dir
from shoplens.sources.reports import LONG_FORM_SCHEMA, read_report_results, report_csv_export, report_json_export
from shoplens.sources.schema import RAW_COLUMNS


def event_totals(spark: SparkSession, root: str) -> DataFrame:
    """Rows and summed price of the raw log, over every event type."""
    return P.event_totals(raw_events(spark, root))


EVENT_TOTALS_SQL = """
SELECT count(*) AS row_count,
       CAST(sum(CASE WHEN NOT isnan(price) THEN CAST(price AS DECIMAL(28,2)) END) AS DOUBLE) AS price_sum
FROM shop_events
"""


def distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct users and sessions of the raw log."""
    return P.distinct_counts(raw_events(spark, root))


def event_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows per event type value, largest first."""
    return P.event_type_counts(raw_events(spark, root))


EVENT_TYPE_COUNTS_SQL = "SELECT event_type, count(*) AS cnt FROM shop_events GROUP BY event_type"


def missing_rates(spark: SparkSession, root: str) -> DataFrame:
    """Missing count and rate of each raw column, worst first."""
    return P.missing_rates(raw_events(spark, root), RAW_COLUMNS)


def _missing_sql() -> str:
    parts = []
    for c in RAW_COLUMNS:
        cond = f"{c} IS NULL OR isnan({c})" if c == "price" else f"{c} IS NULL"
        parts.append(
            f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {cond}) AS missing_count, "
            f"CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) FILTER (WHERE {cond}))::DOUBLE / count(*) END AS missing_rate "
            f"FROM shop_events"
        )
    return "\nUNION ALL\n".join(parts)


MISSING_RATES_SQL = _missing_sql()

MISSING_RATE_TIERS_SQL = f"""
SELECT "column", missing_rate,
  CASE WHEN missing_rate > 0.50 THEN 'review' WHEN missing_rate > 0.30 THEN 'auxiliary_only'
       WHEN missing_rate >= 0.05 THEN 'caution' ELSE 'ok' END AS tier
FROM ({MISSING_RATES_SQL}) m
"""


def missing_rate_tiers(spark: SparkSession, root: str) -> DataFrame:
    """Usage tier of each raw column by its missing rate."""
    return label_missing_rates(P.missing_rates(raw_events(spark, root), RAW_COLUMNS))


def price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 1st, 50th, 99th and 99.9th percentiles of raw prices."""
    return P.price_quantiles(raw_events(spark, root))


def price_histogram(spark: SparkSession, root: str) -> DataFrame:
    """120 equal-width bins of positive raw prices."""
    return P.price_histogram(raw_events(spark, root), 120)


PRICE_HISTOGRAM_SQL = """
WITH pos AS (SELECT price FROM shop_events WHERE price > 0 AND NOT isnan(price)),
b AS (SELECT min(price) AS lo0, max(price) AS hi0, (max(price) - min(price)) / 120.0 AS w FROM pos),
c AS (
  SELECT CAST(CASE WHEN b.w > 0 THEN least(floor((p.price - b.lo0) / b.w) + 1, 120) ELSE 1 END AS INTEGER) AS bin,
         count(*) AS cnt
  FROM pos p, b GROUP BY 1
)
SELECT CAST(g.bin AS INTEGER) AS bin, b.lo0 + (g.bin - 1) * b.w AS lo, b.lo0 + g.bin * b.w AS hi,
       coalesce(c.cnt, 0) AS cnt
FROM range(1, 121) g(bin) CROSS JOIN b LEFT JOIN c ON c.bin = g.bin
WHERE b.lo0 IS NOT NULL
"""


def session_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows per session value, NULL sessions as one row."""
    return P.session_sizes(raw_events(spark, root))


SESSION_SIZES_SQL = "SELECT user_session, count(*) AS events_in_session FROM shop_events GROUP BY user_session"


def session_size_stats(spark: SparkSession, root: str) -> DataFrame:
    """Min, median, 90th and 99th percentile, max and mean of session sizes."""
    return P.session_size_stats(P.session_sizes(raw_events(spark, root)))


def price_audit(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows breaking each of four overlapping price rules."""
    return P.price_audit(raw_events(spark, root))


def brand_skew(spark: SparkSession, root: str) -> DataFrame:
    """The 30 busiest brand values with share and running share of raw rows."""
    return P.brand_skew(raw_events(spark, root), 30)


def category_skew(spark: SparkSession, root: str) -> DataFrame:
    """The 30 busiest category codes with share and running share of raw rows."""
    return P.category_skew(raw_events(spark, root), 30)


def _skew_sql(key: str) -> str:
    return f"""
WITH c AS (SELECT {key}, count(*) AS cnt FROM shop_events GROUP BY {key}),
t AS (SELECT count(*) AS n FROM shop_events),
top AS (SELECT * FROM c ORDER BY cnt DESC, {key} ASC NULLS LAST LIMIT 30)
SELECT {key}, cnt, cnt::DOUBLE / t.n AS share,
       sum(cnt) OVER (ORDER BY cnt DESC, {key} ASC NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DOUBLE / t.n AS cum_share
FROM top, t
"""


BRAND_SKEW_SQL = _skew_sql("brand")
CATEGORY_SKEW_SQL = _skew_sql("category_code")


def late_copy_share(spark: SparkSession, root: str) -> DataFrame:
    """Per day: raw rows that repeat another row (exact or in the other time spelling), and their share."""
    return P.copy_share_by_day(parse_and_flag(raw_events(spark, root)))


LATE_COPY_SHARE_SQL = f"""
WITH p AS (
  SELECT *, {event_timestamp_sql("event_time")} AS ts FROM shop_events
),
g AS (
  SELECT CAST(ts AS DATE) AS dt, count(*) AS n FROM p WHERE ts IS NOT NULL
  GROUP BY ts, event_type, product_id, category_id, category_code, brand, price, user_id, user_session
)
SELECT dt, sum(n)::BIGINT AS rows, sum(n - 1)::BIGINT AS copies, sum(n - 1)::DOUBLE / sum(n) AS copy_share
FROM g GROUP BY dt
"""


def sample_prices(spark: SparkSession, root: str) -> DataFrame:
    """Seeded random sample of positive raw prices, half a million at most."""
    return P.sample_prices(raw_events(spark, root), 500_000, seed=42)


def profile_report(spark: SparkSession, root: str) -> DataFrame:
    """Profile the raw log and write the report files; return the long-form summary.

    Writes, below a fresh folder in the shared area: a JSON summary with run
    metadata, event type counts and missing rates as spreadsheet-ready CSV,
    and session size statistics as JSON.
    """
    raw = raw_events(spark, root)
    out = fresh_dir(spark, "profile_report")
    summary = P.profile_summary(raw)
    meta = {"script": "profile_report", "input": f"{root}/shop_events.parquet"}
    report_json_export(summary, f"{out}/summary_json", meta)
    report_csv_export(P.event_type_counts(raw), f"{out}/event_type_counts_csv", 6)
    report_csv_export(P.missing_rates(raw, RAW_COLUMNS), f"{out}/missing_rates_csv", 6)
    report_json_export(P.session_size_stats(P.session_sizes(raw)), f"{out}/session_size_stats_json", meta)
    return read_report_results(spark, f"{out}/summary_json", LONG_FORM_SCHEMA)


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Audit the raw log and write the report files; return the long-form audit.

    Writes the price audit and the top-30 brand and category tables as CSV
    with a byte-order mark and 6 decimals, and a JSON quality report.
    """
    raw = raw_events(spark, root)
    out = fresh_dir(spark, "quality_report")
    summary = P.quality_summary(raw)
    meta = {"script": "quality_report", "input": f"{root}/shop_events.parquet"}
    report_csv_export(P.price_audit(raw), f"{out}/price_audit_csv", 6)
    report_csv_export(P.brand_skew(raw, 30), f"{out}/brand_top30_csv", 6)
    report_csv_export(P.category_skew(raw, 30), f"{out}/category_top30_csv", 6)
    report_json_export(summary, f"{out}/quality_json", meta)
    return read_report_results(spark, f"{out}/quality_json", LONG_FORM_SCHEMA)
