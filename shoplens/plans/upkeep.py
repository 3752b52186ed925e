"""Keeping stored tables right from day to day: nightly loads, checked releases, erasure.

Each job can be stopped anywhere and run again: the second run ends in the tables
that an undisturbed one leaves.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import arrivals
from shoplens.operators.funnel import funnel_rates, funnel_stats, top_brands
from shoplens.operators.metrics import product_daily_stats, user_daily_stats
from shoplens.operators.quality import user_checks
from shoplens.operators.retention import retention_counts
from shoplens.operators.rfm import rfm_metrics, score_and_segment
from shoplens.plans.common import raw_events, with_detail
from shoplens.plans.marts import read_detail_table
from shoplens.session import cut_lineage
from shoplens.sources.compact import erase_rows
from shoplens.sources.files import partitioned_sink, read_table, replace_partitions
from shoplens.sources.schema import RAW_COLUMNS
from shoplens.sources.versions import current_folder, publish, read_current
from shoplens.streaming.jobs import append_new_events

DAILY_TABLES = {"user_daily_stats": user_daily_stats, "product_daily_stats": product_daily_stats}
RELEASED_MARTS = ("funnel_stats", "user_retention", "user_rfm")


def day_completeness(spark: SparkSession, root: str) -> DataFrame:
    """How each day's figures grow while late rows arrive, to decide when a day is final."""
    return arrivals.day_completeness(arrivals.arrived_events(raw_events(spark, root), read_table(spark, root, "event_receipts")))


# Detail rows with the UTC day of their first receipt.
ARRIVALS_SQL = """
, first AS (SELECT event_time, event_type, user_id, CAST(min(received_at) AS DATE) AS arrived_on FROM event_receipts GROUP BY ALL)
, arrivals AS (
  SELECT detail.*, arrived_on FROM detail LEFT JOIN first ON detail.event_time IS NOT DISTINCT FROM first.event_time
    AND detail.event_type IS NOT DISTINCT FROM first.event_type AND detail.user_id IS NOT DISTINCT FROM first.user_id
)
"""

DAY_COMPLETENESS_SQL = with_detail(
    ARRIVALS_SQL
    + """
, timed AS (SELECT *, coalesce(arrived_on, dt) <= dt + days_after AS arrived, days_after FROM arrivals, (SELECT unnest(range(22))::INT AS days_after) WHERE dt IS NOT NULL)
SELECT dt, days_after, count(*) FILTER (arrived) AS row_count, count(*) FILTER (arrived AND event_type = 'view') AS pv,
       count(DISTINCT user_id) FILTER (arrived) AS uv, count(DISTINCT user_id) FILTER (arrived AND event_type = 'purchase') AS buyers,
       coalesce(CAST(sum(CASE WHEN NOT isnan(price) THEN CAST(price AS DECIMAL(28,2)) END) FILTER (arrived AND event_type = 'purchase') AS DOUBLE), 0) AS gmv,
       row_count / count(*) AS share
FROM timed GROUP BY dt, days_after
"""
)


def start_summaries(ev: DataFrame, warehouse: str, arranged: bool = False) -> None:
    """Write the detail table, its daily summaries and the retention mart below ``warehouse``.

    ``arranged`` says that the rows already lie together by day.
    """
    partitioned_sink(ev, f"{warehouse}/detail", arranged=arranged)
    stored = read_detail_table(ev.sparkSession, f"{warehouse}/detail")
    for name, summary in DAILY_TABLES.items():
        partitioned_sink(summary(stored), f"{warehouse}/{name}")
    _publish_retention(ev.sparkSession, warehouse)


def _publish_retention(spark: SparkSession, warehouse: str) -> None:
    """Retention needs only who was active when, which the user-day table has in far fewer rows than the log."""
    publish({"user_retention": retention_counts(spark.read.parquet(f"{warehouse}/user_daily_stats"))}, f"{warehouse}/retention")


def load_deliveries(delivered: DataFrame, warehouse: str, load_date: _dt.date) -> DataFrame:
    """Take one day's deliveries into the tables of :func:`start_summaries`; return a line for the load log.

    Rows that the detail table already has are not added again. The summaries of the
    days that received rows are computed anew from the stored rows, and retention
    from the user-day table, since a late row can move its user to an earlier cohort.
    """
    spark = delivered.sparkSession
    by_day = {r["dt"]: r["n"] for r in delivered.groupBy("dt").agg(F.count("*").alias("n")).collect()}
    if by_day:
        append_new_events(delivered.select(*RAW_COLUMNS), f"{warehouse}/detail")
        days = [d for d in by_day if d is not None]
        changed = read_detail_table(spark, f"{warehouse}/detail").where(F.col("dt").isin(days))
        for name, summary in DAILY_TABLES.items():
            replace_partitions(summary(changed), f"{warehouse}/{name}")
        _publish_retention(spark, warehouse)
    late = sum(n for d, n in by_day.items() if d is not None and d < load_date)
    stored = read_detail_table(spark, f"{warehouse}/detail").count()
    retention = read_current(spark, f"{warehouse}/retention", "user_retention").count()
    return spark.createDataFrame(
        [(load_date, sum(by_day.values()), late, len(by_day), stored, retention)],
        "load_date date, new_rows long, late_rows long, changed_days long, detail_rows long, retention_rows long",
    )


def failed_release_checks(ev: DataFrame) -> list[str]:
    """Names of the metric checks that speak against releasing marts made from ``ev``."""
    rates = funnel_rates(ev).select("view_to_cart", "cart_to_purchase", "view_to_purchase").first()
    failed = [] if all(r is None or 0 <= r <= 1 for r in rates) else ["rates_in_range"]
    passed = {r["check_name"]: r["passed"] for r in user_checks(ev).collect()}
    return failed + [name for name in ("uv_not_above_pv", "buyers_not_above_users") if not passed[name]]


def release_marts(ev: DataFrame, base: str, release: int) -> DataFrame:
    """Publish funnel, retention and RFM marts of ``ev`` at ``base`` together, if their checks pass.

    Otherwise readers keep the marts they had. Returns a row per mart with the checks
    that failed and the rows readers now find there (NULL before the first release).
    """
    spark = ev.sparkSession
    failed = failed_release_checks(ev)
    if not failed:
        marts = (funnel_stats(ev, top=top_brands(ev, 20)), retention_counts(ev), score_and_segment(cut_lineage(rfm_metrics(ev))))
        publish(dict(zip(RELEASED_MARTS, marts)), base)
    folder = current_folder(spark, base)
    visible = {name: spark.read.parquet(f"{folder}/{name}").count() if folder else None for name in RELEASED_MARTS}
    return spark.createDataFrame(
        [(release, name, not failed, ",".join(failed) or None, n) for name, n in visible.items()],
        "release int, table_name string, published boolean, failed_checks string, visible_rows long",
    )


def erase_users(requests: DataFrame, tables: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Erase the users of ``requests`` from stored tables; return the rows removed per user and table.

    ``tables`` maps a result column to the path of a table and its partition column.
    Only partitions that hold such users are written anew, without their rows, and
    the job fails if any is left.
    """
    users = cut_lineage(requests.select("user_id").where("user_id IS NOT NULL").distinct())
    result = users
    for column, (path, by) in tables.items():
        result = result.join(erase_rows(users, path, by).withColumnRenamed("removed", column), "user_id", "left")
    return result.fillna(0, list(tables))
