"""Jobs over detail rows: slices, enrichment, display and calendar columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import clean as C
from shoplens.operators import prices as PR
from shoplens.plans.common import detail_events, raw_events, with_detail
from shoplens.session import fresh_dir
from shoplens.sources.files import parquet_sink, read_table


def day_slice(spark: SparkSession, root: str, start: str = "2020-12-24", end: str = "2020-12-31") -> DataFrame:
    """Detail rows of an inclusive date range (default: the last week of December).

    The detail rows are computed from the raw log here, so the day range is
    also pushed into the raw scan as a time-text range.
    """
    return C.filter_days(detail_events(spark, root), start, end, text_range=True)


DAY_SLICE_SQL = with_detail("SELECT * FROM detail WHERE dt BETWEEN DATE '2020-12-24' AND DATE '2020-12-31'")


def enrich_with_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Detail rows with brand tier and home market, and the catalog list price.

    Both dimension keys are unique, so the row count is unchanged; each
    dimension is broadcast when its size check allows.
    """
    ev = detail_events(spark, root)
    brands = read_table(spark, root, "brand_directory")
    catalog = read_table(spark, root, "product_catalog")
    out = C.enrich_with_dimension(ev, brands, "brand", ["tier", "home_market"])
    return C.enrich_with_dimension(out, catalog, "product_id", ["list_price"])


ENRICH_WITH_DIMENSION_SQL = with_detail(
    """
SELECT d.*, b.tier, b.home_market, c.list_price
FROM detail d
LEFT JOIN brand_directory b ON b.brand = d.brand
LEFT JOIN product_catalog c ON c.product_id = d.product_id
"""
)


def fill_for_display(spark: SparkSession, root: str) -> DataFrame:
    """Detail rows with display labels and NULL flags for brand and category code."""
    return C.fill_for_display(detail_events(spark, root))


FILL_FOR_DISPLAY_SQL = with_detail(
    """
SELECT *, coalesce(brand, 'unknown') AS brand_display, CAST(brand IS NULL AS INTEGER) AS brand_is_null,
       coalesce(category_code, 'unknown') AS category_code_display,
       CAST(category_code IS NULL AS INTEGER) AS category_code_is_null
FROM detail
"""
)


def calendar_columns(spark: SparkSession, root: str) -> DataFrame:
    """Detail rows with ISO week, calendar month and UTC hour."""
    return C.calendar_columns(detail_events(spark, root))


CALENDAR_COLUMNS_SQL = with_detail(
    """
SELECT *, strftime(dt, '%G-W%V') AS week, strftime(dt, '%Y-%m') AS month,
       CAST(hour(event_timestamp) AS INTEGER) AS hour
FROM detail
"""
)


def dedup_events_by_instant(spark: SparkSession, root: str) -> DataFrame:
    """Detail rows with re-sent events in another time spelling removed."""
    return C.dedup_by_instant(detail_events(spark, root))


DEDUP_EVENTS_BY_INSTANT_SQL = with_detail(
    """
SELECT min(event_time) AS event_time, event_type, product_id, category_id, category_code, brand, price,
       user_id, user_session, event_timestamp, any_value(dt) AS dt, any_value(price_is_illegal) AS price_is_illegal
FROM detail WHERE event_timestamp IS NOT NULL
GROUP BY event_timestamp, event_type, product_id, category_id, category_code, brand, price, user_id, user_session
UNION ALL
SELECT * FROM detail WHERE event_timestamp IS NULL
"""
)


def brand_spelling_audit(spark: SparkSession, root: str) -> DataFrame:
    """Brand spellings in the detail rows that miss the brand directory only by case or blanks."""
    return C.brand_spelling_audit(detail_events(spark, root), read_table(spark, root, "brand_directory"))


BRAND_SPELLING_AUDIT_SQL = with_detail(
    """
, s AS (SELECT brand AS logged_brand, count(*) AS rows FROM detail WHERE brand IS NOT NULL GROUP BY brand)
SELECT s.logged_brand, b.brand, s.rows
FROM s JOIN brand_directory b ON lower(trim(s.logged_brand)) = b.brand
WHERE s.logged_brand <> b.brand
"""
)


def flag_price_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Detail rows flagged when the price is non-positive or above the 99.9th percentile."""
    return PR.flag_price_outliers(detail_events(spark, root), 0.999)


def cap_prices(spark: SparkSession, root: str) -> DataFrame:
    """Detail rows with prices above the 99.9th percentile capped in ``price_capped``."""
    return PR.cap_prices(detail_events(spark, root), 0.999)


def drop_invalid_prices(spark: SparkSession, root: str, max_rate: float = 0.001) -> DataFrame:
    """Detail rows without negative prices when those are rare enough.

    The one-row report (matched rows, their share and whether they were
    dropped) is written beside the result, in a fresh folder of the shared
    area.
    """
    path = fresh_dir(spark, "invalid_price_report")
    parquet_sink(PR.invalid_price_report(C.distinct_event_prices(raw_events(spark, root)), "negative", max_rate), path)
    return PR.drop_invalid_prices(detail_events(spark, root), "negative", max_rate, spark.read.parquet(path))[0]


DROP_INVALID_PRICES_SQL = with_detail(
    """
, r AS (
  SELECT count(*) FILTER (WHERE price < 0 AND NOT isnan(price)) AS m, count(*) AS n FROM detail
)
SELECT d.* FROM detail d, r
WHERE NOT (CASE WHEN r.n = 0 THEN 0.0 ELSE r.m::DOUBLE / r.n END < 0.001
           AND coalesce(d.price < 0 AND NOT isnan(d.price), false))
"""
)

