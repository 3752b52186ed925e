"""Headline metrics for any range of days, from a table of one row per day and brand.

Distinct users of several days cannot be added up. The daily rows therefore carry
mergeable sketches of their users and sessions, and the buyers, who are few, are
kept one by one.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import number_or_null

SKETCH_BITS = 14  # 2**14 registers: a standard error below 1 %


def daily_sketches(ev: DataFrame) -> DataFrame:
    """``dt, brand, pv, money, users, sessions`` for each known day and brand, NULL brand included."""
    buys = F.col("event_type") == "purchase"
    return ev.where("dt IS NOT NULL").groupBy("dt", "brand").agg(
        F.count_if(F.col("event_type") == "view").alias("pv"),
        F.sum(F.when(buys, number_or_null("price").cast("decimal(28,2)"))).alias("money"),
        F.hll_sketch_agg("user_id", F.lit(SKETCH_BITS)).alias("users"),
        F.hll_sketch_agg("user_session", F.lit(SKETCH_BITS)).alias("sessions"),
    )


def daily_buyers(ev: DataFrame) -> DataFrame:
    """``dt, brand, user_id``: who bought what brand on which day."""
    return ev.where("dt IS NOT NULL AND user_id IS NOT NULL AND event_type = 'purchase'").select("dt", "brand", "user_id").distinct()


def range_metrics(daily: DataFrame, buyers: DataFrame, ranges: Sequence[tuple[str | _dt.date, str | _dt.date]]) -> DataFrame:
    """Metrics of each range of days, first and last included: over everything, and per brand.

    ``level, brand, start_dt, end_dt, pv, uv, sessions, buyers, gmv``, with level
    ``all`` or ``brand``. ``uv`` and ``sessions`` come from the sketches of
    :func:`daily_sketches`; the rest is exact. Days between two neighbouring range
    bounds are merged once, however many ranges hold them.
    """
    spark = daily.sparkSession
    days = [(_dt.date.fromisoformat(str(a)), _dt.date.fromisoformat(str(b))) for a, b in ranges]
    bounds = sorted({x for a, b in days for x in (a, b + _dt.timedelta(days=1))})
    steps = [(bounds[k], a, b) for a, b in sorted(set(days)) for k in range(len(bounds)) if a <= bounds[k] <= b]
    steps = F.broadcast(spark.createDataFrame(steps, "step date, start_dt date, end_dt date"))  # as long as the request

    starts = F.array(*[F.lit(b) for b in bounds])
    with_step = lambda df: df.withColumn("starts", starts).withColumn("step", F.array_max(F.filter("starts", lambda b: b <= F.col("dt")))).drop("starts")
    merge = lambda *names: [F.hll_union_agg(n).alias(n) for n in names]
    sums = [F.sum("pv").alias("pv"), F.sum("money").alias("money")]
    keys = ["level", "brand", "start_dt", "end_dt"]
    levels = F.explode(F.array(F.lit("all"), F.lit("brand")))
    brand = F.when(F.col("level") == "brand", F.col("brand")).alias("brand")

    merged = with_step(daily).groupBy("step", "brand").agg(*sums, *merge("users", "sessions")).withColumn("level", levels)
    merged = merged.withColumn("brand", brand).groupBy("step", "level", "brand").agg(*sums, *merge("users", "sessions"))
    merged = merged.join(steps, "step").groupBy(*keys).agg(*sums, *merge("users", "sessions"))
    bought = with_step(buyers).select("step", "brand", "user_id").distinct().withColumn("level", levels).withColumn("brand", brand)
    bought = bought.join(steps, "step").groupBy(*keys).agg(F.count_distinct("user_id").alias("buyers"))

    same = [merged[k].eqNullSafe(bought[k]) for k in keys]
    return merged.join(bought, same, "left").select(
        *[merged[k] for k in keys], "pv", F.hll_sketch_estimate("users").alias("uv"), F.hll_sketch_estimate("sessions").alias("sessions"),
        F.coalesce("buyers", F.lit(0)).alias("buyers"), F.coalesce(F.col("money").cast("double"), F.lit(0.0)).alias("gmv"),
    )
