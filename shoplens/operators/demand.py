"""Units expected per category and day, from recent orders."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import ratio, utc_date
from shoplens.operators.orders import order_lines


def category_units(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """``category_id, dt, quantity`` of each distinct order line whose product is listed."""
    listed = catalog.select("product_id", "category_id")
    return order_lines(lines).join(listed, "product_id").select("category_id", utc_date("purchased_at").alias("dt"), "quantity")


def expected_units(past: DataFrame, start: str, history: int = 56, bulk_share: float = 0.01) -> tuple[DataFrame, DataFrame]:
    """Each category's usual units a day, and how far each weekday lies above or below that.

    Both come from the ``history`` days before ``start``. A few bulk orders would
    carry a small category's mean for weeks, so the largest ``bulk_share`` of lines
    count no more than the line just below them. Weekdays are compared over the whole
    shop by their median day, which a promotion cannot move.
    """
    first = _dt.date.fromisoformat(start) - _dt.timedelta(days=history)
    past = past.where(F.col("dt").between(F.lit(first), F.date_sub(F.lit(start).cast("date"), 1)))
    most = past.agg(F.percentile_approx("quantity", 1 - bulk_share, 10_000)).scalar()
    usual = past.withColumn("quantity", F.least("quantity", most))
    levels = usual.groupBy("category_id").agg((F.sum("quantity") / history).alias("level"))
    days = usual.groupBy("dt").agg(F.sum("quantity").alias("units"))
    weekdays = days.groupBy(F.weekday("dt").alias("weekday")).agg(F.median("units").alias("units"))
    return levels, weekdays.select("weekday", ratio("units", weekdays.agg(F.avg("units")).scalar()).alias("factor"))


def demand_forecast(lines: DataFrame, catalog: DataFrame, start: str, days: int = 28) -> DataFrame:
    """``category_id, dt, units, forecast`` for every listed category and each of ``days`` days from ``start``.

    ``units`` is what was ordered, 0 without orders. The forecast has seen only lines
    from before ``start``; a category without recent orders is expected to sell none.
    """
    sold = category_units(lines, catalog)
    levels, weekdays = expected_units(sold, start)
    first = F.lit(start).cast("date")
    grid = catalog.select("category_id").distinct().withColumn("dt", F.explode(F.sequence(first, F.date_add(first, days - 1))))
    units = sold.where(F.col("dt") >= first).groupBy("category_id", "dt").agg(F.sum("quantity").alias("units"))
    return (
        grid.join(units, ["category_id", "dt"], "left").join(levels, "category_id", "left")
        .withColumn("weekday", F.weekday("dt")).join(weekdays, "weekday", "left")
        .select("category_id", "dt", F.coalesce("units", F.lit(0)).cast("long").alias("units"), (F.coalesce("level", F.lit(0.0)) * F.coalesce("factor", F.lit(1.0))).alias("forecast"))
    )
