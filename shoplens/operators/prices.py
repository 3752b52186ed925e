"""Price outlier handling on the detail table.

The threshold is an approximate high quantile of known prices, evaluated
once as a scalar subquery and compared row by row, so no table is joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import known_number, ratio_or_zero
from shoplens.operators.profile import price_threshold


def flag_price_outliers(ev: DataFrame, q: float = 0.999) -> DataFrame:
    """Add ``price_is_outlier``: 1 when price <= 0 or above the ``q`` quantile.

    NULL and NaN prices give 0.
    """
    t = price_threshold(ev, q)
    p = F.col("price")
    flag = F.when(known_number(p) & ((p <= 0) | (p > t)), 1).otherwise(0).cast("int")
    return ev.withColumn("price_is_outlier", flag)


def cap_prices(ev: DataFrame, q: float = 0.999) -> DataFrame:
    """Add ``price_capped``: the ``q`` quantile for prices above it, else the price.

    NULL stays NULL and NaN stays NaN (a plain ``least`` would skip NULLs and
    rank NaN above every number).
    """
    t = price_threshold(ev, q)
    p = F.col("price")
    return ev.withColumn("price_capped", F.when(known_number(p) & (p > t), t).otherwise(p).cast("double"))


def invalid_price_rule(rule: str = "negative"):
    p = F.col("price")
    if rule == "negative":
        return known_number(p) & (p < 0)
    if rule == "non_positive":
        return known_number(p) & (p <= 0)
    raise ValueError(f"rule must be 'negative' or 'non_positive', not {rule!r}")


def invalid_price_report(ev: DataFrame, rule: str = "negative", max_rate: float = 0.001) -> DataFrame:
    """One row: ``rule, matched, total, rate, max_rate, dropped``."""
    agg = ev.agg(F.count_if(invalid_price_rule(rule)).alias("matched"), F.count(F.lit(1)).alias("total"))
    return agg.select(
        F.lit(rule).alias("rule"),
        "matched",
        "total",
        ratio_or_zero("matched", "total").alias("rate"),
        F.lit(float(max_rate)).alias("max_rate"),
    ).withColumn("dropped", F.col("rate") < F.col("max_rate"))


def drop_invalid_prices(
    ev: DataFrame, rule: str = "negative", max_rate: float = 0.001, report: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Drop rows breaking ``rule`` only when they are rarer than ``max_rate``.

    Returns ``(rows, report)``: the kept rows, with the input's columns, and
    the one-row :func:`invalid_price_report`. The decision is a scalar
    subquery, so both results stay lazy. A ``report`` made before saves counting
    the rows again.
    """
    if report is None:
        report = invalid_price_report(ev, rule, max_rate)
    drop = report.select("dropped").scalar()
    kept = ev.where(~(drop & F.coalesce(invalid_price_rule(rule), F.lit(False))))
    return kept, report
