"""When events reached the collector, and how each day's figures grow until the last ones are in.

The collector's receipts have no key of their own: a receipt belongs to the events
with its time text, type and user, and the earliest one tells when they arrived.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import number_or_null, parse_event_time, ratio, utc_date
from shoplens.operators.clean import parse_distinct, with_day

RECEIPT_KEYS = ["event_time", "event_type", "user_id"]


def with_arrival(ev: DataFrame, receipts: DataFrame) -> DataFrame:
    """Add ``arrived_on``, the UTC day an event was first received; NULL without a receipt.

    Receipts take part in the one exchange of the events, so no join is needed. The
    result lies together by ``dt``.
    """
    keys = ["dt", "user_id", "event_time", "event_type"]
    received = receipts.select(*RECEIPT_KEYS, utc_date(parse_event_time("event_time")).alias("dt"), "received_at", F.lit(False).alias("is_event"))
    rows = ev.withColumn("is_event", F.lit(True)).unionByName(received, allowMissingColumns=True).repartitionByRange(*keys)
    first = F.min("received_at").over(Window.partitionBy(*keys))
    return rows.withColumn("arrived_on", utc_date(first)).where("is_event").select(*ev.columns, "arrived_on")


def arrived_events(raw: DataFrame, receipts: DataFrame) -> DataFrame:
    """The detail rows of ``raw`` as :func:`with_arrival` returns them, in the same single exchange.

    Copies of an event have its arrival too, so they can go after it is known.
    """
    return parse_distinct(with_arrival(with_day(raw), receipts).dropDuplicates(), "arrived_on")


def day_completeness(arrivals: DataFrame, last: int = 21) -> DataFrame:
    """The figures of each day as they stood 0 to ``last`` days later.

    Takes events from :func:`with_arrival`; one without a receipt counts from its own
    day. Users are counted from the day their first event of a day was in, so each
    later figure is a running sum and no event is looked at twice.
    """
    delay = F.greatest(F.lit(0), F.coalesce(F.datediff("arrived_on", "dt"), F.lit(0)))
    buy = F.col("event_type") == "purchase"
    by_user = arrivals.where("dt IS NOT NULL").groupBy("dt", "user_id", F.least(delay, F.lit(last + 1)).alias("days_after")).agg(
        F.count("*").alias("row_count"), F.count_if(F.col("event_type") == "view").alias("pv"), F.count_if(buy).alias("bought"),
        F.sum(F.when(buy, number_or_null("price")).cast("decimal(28,2)")).alias("gmv"),
    )
    user_day = Window.partitionBy("dt", "user_id")
    known = F.col("user_id").isNotNull()
    first_seen = F.min("days_after").over(user_day)
    first_bought = F.min(F.when(F.col("bought") > 0, F.col("days_after"))).over(user_day)
    grown = by_user.withColumns({"new_user": known & (F.col("days_after") == first_seen), "new_buyer": known & (F.col("days_after") == first_bought)})
    steps = grown.groupBy("dt", "days_after").agg(
        F.sum("row_count").alias("row_count"), F.sum("pv").alias("pv"), F.count_if("new_user").alias("uv"),
        F.count_if("new_buyer").alias("buyers"), F.sum("gmv").alias("gmv"),
    )
    # One small row set per day: a step for each delay, those without arrivals included.
    by_day = steps.groupBy("dt").agg(F.sum("row_count").alias("all_rows"), F.collect_list(F.struct("days_after", "row_count", "pv", "uv", "buyers", "gmv")).alias("steps"))
    days = by_day.withColumn("days_after", F.explode(F.sequence(F.lit(0), F.lit(last))))
    arrived = days.select("*", F.explode("steps").alias("step"))
    so_far = F.col("step.days_after") <= F.col("days_after")

    def total(name: str) -> Column:
        return F.coalesce(F.sum(F.when(so_far, F.col(f"step.{name}"))), F.lit(0))

    return arrived.groupBy("dt", "days_after").agg(
        *[total(c).cast("long").alias(c) for c in ("row_count", "pv", "uv", "buyers")],
        total("gmv").cast("double").alias("gmv"),
        ratio(total("row_count"), F.max("all_rows")).alias("share"),
    )
