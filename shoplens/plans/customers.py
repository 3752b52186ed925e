"""Jobs on what customers buy and how they change: recommendations, journeys, prices, segments, propensity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import products, propensity, recommend, rfm
from shoplens.operators.clean import dedup_by_instant
from shoplens.plans.common import detail_events, parsed_events, with_detail
from shoplens.plans.marts import RFM_METRICS_SQL_BODY, RFM_SCORES_SQL_BODY

MONTH_ENDS = ("2020-10-31", "2020-11-30", "2020-12-31", "2021-01-31")


def also_bought(spark: SparkSession, root: str) -> DataFrame:
    """For each product, the ten others that most of its buyers also bought."""
    return recommend.also_bought(parsed_events(spark, root))


ALSO_BOUGHT_SQL = with_detail(
    """
, owned AS (
  SELECT DISTINCT user_id, product_id FROM detail
  WHERE event_type = 'purchase' AND user_id IS NOT NULL AND product_id IS NOT NULL
)
, products AS (SELECT product_id, count(*) AS buyers FROM owned GROUP BY product_id)
, pairs AS (
  SELECT a.product_id, b.product_id AS other_product_id, count(*) AS common_buyers
  FROM owned a JOIN owned b ON a.user_id = b.user_id AND a.product_id <> b.product_id
  GROUP BY a.product_id, b.product_id
)
SELECT p.product_id,
       row_number() OVER (PARTITION BY p.product_id ORDER BY common_buyers DESC, o.buyers, other_product_id) AS rank,
       other_product_id, common_buyers, common_buyers / a.buyers AS share,
       common_buyers / a.buyers / (o.buyers / (SELECT count(DISTINCT user_id) FROM owned)) AS lift
FROM pairs p JOIN products a ON a.product_id = p.product_id JOIN products o ON o.product_id = other_product_id
QUALIFY rank <= 10
"""
)


def product_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Price periods per product."""
    return products.price_history(detail_events(spark, root))


PRODUCT_PRICE_HISTORY_SQL = with_detail(
    """
, counts AS (
  SELECT product_id, dt, price, count(*) AS n FROM detail
  WHERE product_id IS NOT NULL AND dt IS NOT NULL AND price > 0 AND NOT isnan(price) GROUP BY ALL
)
, days AS (
  SELECT product_id, dt, price, lag(price) OVER (PARTITION BY product_id ORDER BY dt) AS before
  FROM (SELECT * FROM counts QUALIFY row_number() OVER (PARTITION BY product_id, dt ORDER BY n DESC, price) = 1)
)
, numbered AS (
  SELECT *, sum(CASE WHEN before = price THEN 0 ELSE 1 END) OVER (PARTITION BY product_id ORDER BY dt) AS period FROM days
)
, periods AS (
  SELECT product_id, min(dt) AS valid_from, any_value(price) AS price, count(*) AS days_seen FROM numbered GROUP BY product_id, period
)
SELECT product_id, valid_from, CAST(lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) - 1 AS DATE) AS valid_to, price, days_seen
FROM periods
"""
)


def purchase_journeys(spark: SparkSession, root: str) -> DataFrame:
    """For each product a user bought: the time, views and sessions it took."""
    return products.purchase_journeys(dedup_by_instant(detail_events(spark, root)))


PURCHASE_JOURNEYS_SQL = with_detail(
    """
, once AS (
  SELECT DISTINCT event_timestamp, event_type, product_id, category_id, category_code, brand, price, user_id, user_session
  FROM detail WHERE event_timestamp IS NOT NULL AND user_id IS NOT NULL AND product_id IS NOT NULL
)
, bought AS (
  SELECT user_id, product_id, min(event_timestamp) AS purchased_at FROM once WHERE event_type = 'purchase' GROUP BY ALL
)
SELECT user_id, product_id, purchased_at,
       min(event_timestamp) FILTER (WHERE event_type = 'view') AS first_viewed_at,
       epoch(purchased_at) - epoch(min(event_timestamp) FILTER (WHERE event_type = 'view')) AS seconds_to_purchase,
       count(*) FILTER (WHERE event_type = 'view') AS views,
       count(DISTINCT user_session) FILTER (WHERE event_type = 'view') AS view_sessions,
       coalesce(bool_or(event_type = 'cart'), false) AS carted
FROM once JOIN bought USING (user_id, product_id) WHERE event_timestamp <= purchased_at
GROUP BY user_id, product_id, purchased_at
"""
)


def segment_migration(spark: SparkSession, root: str) -> DataFrame:
    """How buyers move between RFM segments from one month end to the next."""
    return rfm.segment_migration(detail_events(spark, root), MONTH_ENDS)


def _segments_until(day: str) -> str:
    """Segments computed from the log up to ``day`` alone, as a subquery."""
    body = RFM_METRICS_SQL_BODY + RFM_SCORES_SQL_BODY
    return f"""(WITH detail AS (SELECT * FROM all_days WHERE dt <= DATE '{day}') {body}
  SELECT DATE '{day}' AS snapshot, user_id,
    CASE WHEN r_score > 3 AND f_score > 3 AND m_score > 3 THEN 'Core Users'
         WHEN r_score <= 3 AND f_score > 3 AND m_score > 3 THEN 'At-Risk Users'
         WHEN r_score > 3 AND m_score <= 2 THEN 'New Users' ELSE 'General Users' END AS segment
  FROM scores)"""


SEGMENT_MIGRATION_SQL = with_detail(
    f"""
, all_days AS (SELECT * FROM detail)
, segments AS ({" UNION ALL ".join("SELECT * FROM " + _segments_until(day) for day in MONTH_ENDS)})
, order_of AS (SELECT snapshot, lag(snapshot) OVER (ORDER BY snapshot) AS before FROM (SELECT DISTINCT snapshot FROM segments))
, moves AS (
  SELECT s.snapshot, b.segment AS from_segment, s.segment AS to_segment, count(*) AS buyers
  FROM segments s JOIN order_of o ON s.snapshot = o.snapshot AND o.before IS NOT NULL
  LEFT JOIN segments b ON b.snapshot = o.before AND b.user_id IS NOT DISTINCT FROM s.user_id
  GROUP BY ALL
)
SELECT *, buyers / sum(buyers) OVER (PARTITION BY snapshot, from_segment) AS share FROM moves
"""
)


def purchase_propensity(spark: SparkSession, root: str, cutoff: str = "2021-01-02") -> DataFrame:
    """How likely each known user is to buy within 30 days of the cutoff, and whether they did."""
    return propensity.purchase_propensity(detail_events(spark, root), cutoff)
