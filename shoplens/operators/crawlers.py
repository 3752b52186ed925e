"""Telling crawlers from shoppers by their sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.funnel import funnel_rates
from shoplens.operators.metrics import core_metrics


def crawled_sessions(ev: DataFrame, times: float = 3.0, quantile: float = 0.999) -> DataFrame:
    """``user_id, user_session, events`` of sessions that look at far more than shoppers do and never take anything.

    They have over ``times`` as many events as all but one session in a thousand, and
    no cart or purchase event. The limit follows the log, so it needs no upkeep when
    sessions grow longer. Events without a user or session are no one's.
    """
    sessions = ev.where("user_id IS NOT NULL AND user_session IS NOT NULL").groupBy("user_id", "user_session").agg(
        F.count("*").alias("events"), F.count_if(F.col("event_type").isin("cart", "purchase")).alias("taken")
    )
    limit = times * sessions.agg(F.percentile_approx("events", quantile, 100_000)).scalar()
    return sessions.where((F.col("taken") == 0) & (F.col("events") > limit)).drop("taken")


def without_crawlers(ev: DataFrame, crawled: DataFrame) -> DataFrame:
    """Events that belong neither to a user who crawled nor to a crawled session."""
    for key in ("user_id", "user_session"):
        ev = ev.join(crawled.select(key).distinct(), key, "left_anti").select(*ev.columns)
    return ev


def traffic_metrics(ev: DataFrame, traffic: str) -> DataFrame:
    """One row named ``traffic``: exact headline metrics and session conversion rates."""
    rates = funnel_rates(ev).select("view_to_cart", "cart_to_purchase", "view_to_purchase")
    row = rates.select(F.struct("*")).scalar()
    return core_metrics(ev, exact=True).select(F.lit(traffic).alias("traffic"), "*", row.alias("rates")).select("*", "rates.*").drop("rates")
