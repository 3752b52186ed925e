"""Jobs on the order system's lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import demand, orders
from shoplens.operators.clean import dedup_by_instant
from shoplens.plans.common import detail_events, with_detail, write_table
from shoplens.session import cut_lineage, use_utc
from shoplens.sources.files import read_table


def cohort_value(spark: SparkSession, root: str) -> DataFrame:
    """What each month's new buyers go on to spend."""
    use_utc(spark)
    return orders.cohort_value(read_table(spark, root, "order_lines"))


COHORT_VALUE_SQL = """
WITH lines AS (
  SELECT DISTINCT *, CAST(date_trunc('month', purchased_at) AS DATE) AS month, CAST(quantity * unit_price AS DECIMAL(28,2)) AS value
  FROM order_lines WHERE user_id IS NOT NULL
)
, first AS (SELECT user_id, min(month) AS cohort_month FROM lines GROUP BY user_id)
, sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM first GROUP BY cohort_month)
, grid AS (
  SELECT *, CAST(unnest(range(0, date_diff('month', cohort_month, (SELECT max(month) FROM lines)) + 1)) AS INT) AS period FROM sizes
)
, spent AS (
  SELECT cohort_month, date_diff('month', cohort_month, month) AS period, count(DISTINCT user_id) AS buyers,
         count(DISTINCT order_id) AS orders, sum(quantity) AS units, sum(value) AS value
  FROM lines JOIN first USING (user_id) GROUP BY ALL
)
SELECT cohort_month, period, cohort_size, coalesce(buyers, 0) AS buyers, coalesce(orders, 0) AS orders, coalesce(units, 0) AS units,
       CAST(coalesce(value, 0) AS DOUBLE) AS value,
       CAST(sum(coalesce(value, 0)) OVER (PARTITION BY cohort_month ORDER BY period) AS DOUBLE) AS value_to_date,
       value_to_date / cohort_size AS value_per_buyer
FROM grid LEFT JOIN spent USING (cohort_month, period)
"""


def order_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Hold logged purchases against the order system, day by day.

    Lines and purchases that only one side has go to the table ``unmatched_purchases``.
    """
    purchases = dedup_by_instant(detail_events(spark, root).where("event_type = 'purchase'"))
    matched = cut_lineage(orders.match_purchases(read_table(spark, root, "order_lines"), purchases))
    write_table(matched.where("NOT matched").drop("matched"), "unmatched_purchases")
    return orders.reconcile_days(matched)


ORDER_RECONCILIATION_SQL = with_detail(
    """
, lines AS (SELECT DISTINCT *, CAST(quantity * unit_price AS DECIMAL(28,2)) AS value FROM order_lines)
, purchases AS (
  SELECT event_timestamp, product_id, user_session, any_value(dt) AS dt, CASE WHEN NOT isnan(price) THEN CAST(price AS DECIMAL(28,2)) END AS value
  FROM detail WHERE event_type = 'purchase' AND dt IS NOT NULL
  GROUP BY event_timestamp, product_id, category_id, category_code, brand, price, user_id, user_session
)
, l AS (
  SELECT CAST(purchased_at AS DATE) AS dt, quantity, value, NOT EXISTS (
    SELECT 1 FROM purchases p WHERE p.event_timestamp = purchased_at AND p.product_id = lines.product_id AND p.user_session = lines.user_session) AS alone
  FROM lines
)
, p AS (
  SELECT dt, value, NOT EXISTS (
    SELECT 1 FROM lines WHERE event_timestamp = purchased_at AND purchases.product_id = lines.product_id AND purchases.user_session = lines.user_session) AS alone
  FROM purchases
)
, by_line AS (
  SELECT dt, count(*) AS lines, sum(quantity) AS units, sum(value) AS order_value, count(*) FILTER (alone) AS unlogged_lines, sum(value) FILTER (alone) AS unlogged_value
  FROM l GROUP BY dt
)
, by_purchase AS (SELECT dt, count(*) AS purchases, sum(value) AS logged_value, count(*) FILTER (alone) AS unordered_purchases FROM p GROUP BY dt)
SELECT dt, coalesce(lines, 0) AS lines, coalesce(units, 0) AS units, CAST(coalesce(order_value, 0) AS DOUBLE) AS order_value,
       coalesce(purchases, 0) AS purchases, CAST(coalesce(logged_value, 0) AS DOUBLE) AS logged_value,
       coalesce(unlogged_lines, 0) AS unlogged_lines, CAST(coalesce(unlogged_value, 0) AS DOUBLE) AS unlogged_value,
       coalesce(unordered_purchases, 0) AS unordered_purchases
FROM by_line FULL JOIN by_purchase USING (dt)
"""
)


def demand_forecast(spark: SparkSession, root: str, start: str = "2021-01-04") -> DataFrame:
    """Units expected per category and day for four weeks from ``start``, beside those ordered."""
    use_utc(spark)
    return demand.demand_forecast(read_table(spark, root, "order_lines"), read_table(spark, root, "product_catalog"), start)
