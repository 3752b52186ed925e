"""Histories of single products: their prices over time and the way to a purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def price_history(ev: DataFrame) -> DataFrame:
    """Periods of equal price per product: ``product_id, valid_from, valid_to, price, days_seen``.

    A product's price of a day is the most frequent positive one among its rows,
    the lowest on a tie. Days follow one another as the log has them, so a period
    runs on across days without rows; ``valid_to`` is the day before the next
    period, NULL for the last. Rows are counted per day and price first, so the
    windows see one row for each day of a product.
    """
    priced = ev.where("product_id IS NOT NULL AND dt IS NOT NULL AND price > 0 AND NOT isnan(price)")
    counts = priced.groupBy("product_id", "dt", "price").agg(F.count("*").alias("n"))
    days = counts.groupBy("product_id", "dt").agg(F.min(F.struct((-F.col("n")).alias("n"), "price"))["price"].alias("price"))
    order = Window.partitionBy("product_id").orderBy("dt")
    changes = F.coalesce(F.col("price") != F.lag("price").over(order), F.lit(True)).cast("int")
    periods = days.withColumn("changes", changes).withColumn("period", F.sum("changes").over(order))
    periods = periods.groupBy("product_id", "period").agg(F.min("dt").alias("valid_from"), F.first("price").alias("price"), F.count("*").alias("days_seen"))
    following = F.lead("valid_from").over(Window.partitionBy("product_id").orderBy("valid_from"))
    return periods.select("product_id", "valid_from", F.date_sub(following, 1).alias("valid_to"), "price", "days_seen")


def purchase_journeys(ev: DataFrame) -> DataFrame:
    """How each user came to buy each product for the first time.

    ``user_id, product_id, purchased_at, first_viewed_at, seconds_to_purchase,
    views, view_sessions, carted``, from the user's rows for the product up to the
    purchase. Rows sent twice must be removed before. The purchase times are
    joined back to the rows, so a user with very many rows is spread over tasks
    and their counts combine before the shuffle.
    """
    rows = ev.where("user_id IS NOT NULL AND product_id IS NOT NULL AND event_timestamp IS NOT NULL")
    rows = rows.select("user_id", "product_id", "event_type", "event_timestamp", "user_session")
    keys = ["user_id", "product_id"]
    bought = rows.where("event_type = 'purchase'").groupBy(*keys).agg(F.min("event_timestamp").alias("purchased_at"))
    before = rows.join(bought, keys).where("event_timestamp <= purchased_at")
    view = F.col("event_type") == "view"
    journeys = before.groupBy(*keys, "purchased_at").agg(
        F.min(F.when(view, F.col("event_timestamp"))).alias("first_viewed_at"),
        F.count_if(view).alias("views"),
        F.count_distinct(F.when(view, F.col("user_session"))).alias("view_sessions"),
        F.max(F.col("event_type") == "cart").alias("carted"),
    )
    seconds = (F.unix_micros("purchased_at") - F.unix_micros("first_viewed_at")) / 1e6
    return journeys.select(*keys, "purchased_at", "first_viewed_at", seconds.alias("seconds_to_purchase"), "views", "view_sessions", F.coalesce("carted", F.lit(False)).alias("carted"))
