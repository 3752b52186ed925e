"""The order system's lines: what buyers spend over time, and how far the event log agrees.

An order line has ``order_id, line_no, purchased_at, user_id, user_session,
product_id, quantity, unit_price``. Lines equal in every column are one line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import money_sum, utc_date

LINE_COLUMNS = ["order_id", "line_no", "purchased_at", "user_id", "user_session", "product_id", "quantity", "unit_price"]


def _money(value: Column) -> Column:
    return F.coalesce(money_sum(value), F.lit(0.0))


def _count(x: Column) -> Column:
    return F.coalesce(F.sum(x), F.lit(0)).cast("long")


def order_lines(lines: DataFrame) -> DataFrame:
    """Distinct order lines with their ``value``."""
    return lines.select(*LINE_COLUMNS).distinct().withColumn("value", F.col("quantity") * F.col("unit_price"))


def cohort_value(lines: DataFrame) -> DataFrame:
    """Monthly spending of buyers by the month of their first order.

    Every cohort has a row for each month up to the latest one in the data, also
    where nobody ordered. Lines without a user belong to no cohort.
    """
    lines = order_lines(lines).where("user_id IS NOT NULL").withColumn("month", F.trunc(utc_date("purchased_at"), "month"))
    first = lines.groupBy("user_id").agg(F.min("month").alias("cohort_month"))
    period = F.months_between("month", "cohort_month").cast("int")
    spent = lines.join(first, "user_id").groupBy("cohort_month", period.alias("period")).agg(
        F.count_distinct("user_id").alias("buyers"), F.count_distinct("order_id").alias("orders"),
        _count(F.col("quantity")).alias("units"), _money(F.col("value")).alias("value"),
    )
    last = lines.agg(F.max("month")).scalar()
    grid = first.groupBy("cohort_month").agg(F.count("*").alias("cohort_size")).withColumn(
        "period", F.explode(F.sequence(F.lit(0), F.months_between(last, "cohort_month").cast("int")))
    )
    so_far = Window.partitionBy("cohort_month").orderBy("period")
    to_date = F.round(F.sum("value").over(so_far), 2)
    return (
        grid.join(spent, ["cohort_month", "period"], "left")
        .fillna(0, ["buyers", "orders", "units", "value"])
        .withColumn("value_to_date", to_date)
        .select("cohort_month", "period", "cohort_size", "buyers", "orders", "units", "value", "value_to_date", (F.col("value_to_date") / F.col("cohort_size")).alias("value_per_buyer"))
    )


def match_purchases(lines: DataFrame, ev: DataFrame) -> DataFrame:
    """Order lines and logged purchases in one table, with ``matched`` telling whether the other side has them.

    They match on instant, product and session, none of them NULL. Each side is
    held against the distinct keys of the other, so repeats never multiply.
    ``source`` is ``order`` or ``log``; logged purchases have no order id or quantity.
    """
    keys = ["at", "product_id", "user_session"]
    ordered = order_lines(lines).withColumnRenamed("purchased_at", "at")
    logged = ev.where("event_type = 'purchase' AND dt IS NOT NULL").withColumn("at", F.col("event_timestamp"))

    def held_against(rows: DataFrame, others: DataFrame) -> DataFrame:
        known = others.select(*keys).distinct().withColumn("matched", F.lit(True))
        return rows.join(known, keys, "left").withColumn("matched", F.coalesce("matched", F.lit(False)))

    columns = ["source", F.col("at"), utc_date("at").alias("dt"), "order_id", "line_no", "user_id", "user_session", "product_id", "quantity", "value", "matched"]
    none = {"order_id": F.lit(None).cast("long"), "line_no": F.lit(None).cast("int"), "quantity": F.lit(None).cast("int")}
    from_orders = held_against(ordered, logged).withColumn("source", F.lit("order")).select(*columns)
    from_log = held_against(logged, ordered).withColumns({"source": F.lit("log"), "value": F.col("price"), **none}).select(*columns)
    return from_orders.unionByName(from_log)


def reconcile_days(matched: DataFrame) -> DataFrame:
    """Per day, counts and value of both sides of ``match_purchases``, and of what only one side has."""
    order, log, alone = F.col("source") == "order", F.col("source") == "log", ~F.col("matched")
    value = lambda which: _money(F.when(which, F.col("value")))
    return matched.groupBy("dt").agg(
        F.count_if(order).alias("lines"), _count(F.when(order, F.col("quantity"))).alias("units"), value(order).alias("order_value"),
        F.count_if(log).alias("purchases"), value(log).alias("logged_value"),
        F.count_if(order & alone).alias("unlogged_lines"), value(order & alone).alias("unlogged_value"),
        F.count_if(log & alone).alias("unordered_purchases"),
    )
