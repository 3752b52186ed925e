"""Pre-release checks of the detail table and its metrics.

Each check yields ``check_name, observed, passed``; all the checks of one
table are computed in a single pass of conditional counts and then unpivoted.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import ratio_or_zero
from shoplens.operators.funnel import daily_conversion_rates
from shoplens.sources.schema import KNOWN_EVENT_TYPES

CHECK_COLUMNS = ["check_name", "observed", "passed"]

# Shop calendar covered by the log.
DEFAULT_START = "2020-10-01"
DEFAULT_END = "2021-01-31"


def missing_rate_tiers(rates: DataFrame) -> DataFrame:
    """Label each column's missing rate, highest first.

    ``review`` above 50%, ``auxiliary_only`` above 30%, ``caution`` from 5%,
    otherwise ``ok``.
    """
    r = F.col("missing_rate")
    tier = (
        F.when(r > 0.50, "review").when(r > 0.30, "auxiliary_only").when(r >= 0.05, "caution").otherwise("ok")
    )
    return rates.select("column", "missing_rate", tier.alias("tier")).orderBy(F.col("missing_rate").desc(), "column")


def _check_rows(one_row: DataFrame, names: list[str], passed_when_zero: bool = True) -> DataFrame:
    """Unpivot a one-row table of observed values named ``names`` into check rows."""
    long = one_row.select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).cast("double").alias("observed")) for n in names])).alias("r")
    ).select("r.check_name", "r.observed")
    ok = (F.col("observed") == 0) if passed_when_zero else (F.col("observed") <= 0)
    return long.withColumn("passed", ok)


def reconcile_row_counts(raw: DataFrame, ev: DataFrame, tol: float = 0.001) -> DataFrame:
    """``row_count_reconciled``: share of raw rows removed by cleaning, passing below ``tol``."""
    detail_n = ev.agg(F.count(F.lit(1))).scalar()
    one = raw.agg(F.count(F.lit(1)).alias("raw_n"))
    return one.select(
        F.lit("row_count_reconciled").alias("check_name"),
        ratio_or_zero(F.col("raw_n") - detail_n, F.col("raw_n")).alias("observed"),
    ).withColumn("passed", F.col("observed") < F.lit(tol))


def row_problems(start: str | _dt.date = DEFAULT_START, end: str | _dt.date = DEFAULT_END) -> dict[str, Column]:
    """What can be wrong with a detail row, as a condition per problem."""
    et = F.col("event_type")
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    return {
        "null_user_id": F.col("user_id").isNull(),
        "null_event_time": F.col("event_time").isNull(),
        "null_event_type": et.isNull(),
        "unknown_event_type": et.isNotNull() & ~et.isin(KNOWN_EVENT_TYPES),
        "unflagged_negative_price": (F.col("price") < 0) & ~F.isnan("price") & (F.col("price_is_illegal") == 0),
        "unparsed_event_time": F.col("event_time").isNotNull() & F.col("event_timestamp").isNull(),
        "dt_out_of_range": F.col("dt").isNotNull() & ~F.col("dt").between(lo, hi),
    }


def with_reject_reasons(ev: DataFrame, start: str | _dt.date = DEFAULT_START, end: str | _dt.date = DEFAULT_END) -> DataFrame:
    """Add ``reasons``: the problems that keep a row from being loaded, joined by commas, else NULL.

    A price that was not flagged is a fault of the cleaning job, not of the row.
    """
    problems = {name: c for name, c in row_problems(start, end).items() if name != "unflagged_negative_price"}
    found = F.concat_ws(",", *[F.when(c, F.lit(name)) for name, c in problems.items()])
    return ev.withColumn("reasons", F.nullif(found, F.lit("")))


def detail_checks(ev: DataFrame, start: str | _dt.date = DEFAULT_START, end: str | _dt.date = DEFAULT_END) -> DataFrame:
    """Counts of offending detail rows per check; a check passes at 0.

    Checks: NULL user, time or type; unknown event type; negative price not
    flagged; time text present but unparsed; day outside ``start..end``.
    """
    conds = row_problems(start, end)
    one = ev.agg(*[F.count_if(c).alias(n) for n, c in conds.items()])
    return _check_rows(one, list(conds))


def user_checks(ev: DataFrame) -> DataFrame:
    """The checks of :func:`metric_checks` that compare counts of users, without its daily rates."""
    counts = ev.agg(
        F.count_distinct("user_id").alias("users"),
        F.count_if(F.col("event_type") == "view").alias("pv"),
        F.count_distinct(F.when(F.col("event_type") == "purchase", F.col("user_id"))).alias("buyers"),
    ).select((F.col("users") - F.col("pv")).alias("uv_not_above_pv"), (F.col("buyers") - F.col("users")).alias("buyers_not_above_users"))
    return _check_rows(counts, ["uv_not_above_pv", "buyers_not_above_users"], passed_when_zero=False)


def metric_checks(ev: DataFrame) -> DataFrame:
    """Sanity checks of derived metrics.

    ``conversion_rate_in_range``: daily user conversion rates outside 0..1;
    ``uv_not_above_pv``: exact users minus view rows (passes at <= 0);
    ``buyers_not_above_users``: buyers minus users (passes at <= 0).
    """
    rates = daily_conversion_rates(ev)
    rate_cols = ["view_to_cart", "cart_to_purchase", "view_to_purchase"]
    bad = sum(
        (F.count_if(F.col(c).isNotNull() & ((F.col(c) < 0) | (F.col(c) > 1))) for c in rate_cols), F.lit(0)
    )
    out_of_range = rates.agg(bad.alias("observed")).select(
        F.lit("conversion_rate_in_range").alias("check_name"), F.col("observed").cast("double")
    ).withColumn("passed", F.col("observed") == 0)
    return out_of_range.unionByName(user_checks(ev))


def missing_dates(ev: DataFrame, start: str | _dt.date = DEFAULT_START, end: str | _dt.date = DEFAULT_END) -> DataFrame:
    """One ``dt`` row per calendar day in ``start..end`` without any row."""
    spark = ev.sparkSession
    calendar = spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("dt")
    )
    present = ev.where(F.col("dt").isNotNull()).select("dt").distinct()
    return calendar.join(present, "dt", "left_anti")


def acceptance_checks(raw: DataFrame, ev: DataFrame, start: str | _dt.date = DEFAULT_START, end: str | _dt.date = DEFAULT_END) -> DataFrame:
    """All pre-release checks in one table, for a go or no-go decision."""
    gaps = missing_dates(ev, start, end).agg(F.count(F.lit(1)).cast("double").alias("observed")).select(
        F.lit("missing_dates").alias("check_name"), "observed"
    ).withColumn("passed", F.col("observed") == 0)
    return (
        reconcile_row_counts(raw, ev)
        .unionByName(detail_checks(ev, start, end))
        .unionByName(metric_checks(ev))
        .unionByName(gaps)
    )
