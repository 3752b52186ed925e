"""Profiling, auditing and skew reports over the raw log or the detail table.

Every report is one or two grouped aggregates; thresholds such as the 99.9th
percentile or the row total are scalar subqueries that Spark evaluates once
and shares. Results are small tables meant for people to read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.columns import is_missing, known_number, money_sum, ratio, ratio_or_zero
from shoplens.functions.quantiles import APPROX_ACCURACY, approx_quantiles, exact_quantiles_by_column
from shoplens.sources.schema import RAW_COLUMNS

PRICE_PROBS = (0.01, 0.5, 0.99, 0.999)
PRICE_PROB_NAMES = ("p01", "p50", "p99", "p999")

# Price rules of the audit, in report order.
PRICE_RULES = ("price < 0", "price = 0", "price <= 0", "price > P99.9")


def _count() -> Column:
    return F.count(F.lit(1))


def event_totals(df: DataFrame) -> DataFrame:
    """One row: ``row_count`` (copies counted) and ``price_sum`` over every event type."""
    return df.agg(_count().alias("row_count"), money_sum("price").alias("price_sum"))


def distinct_counts(df: DataFrame, rsd: float = 0.01, exact: bool = False) -> DataFrame:
    """One row: distinct users ``uv`` and sessions ``sessions``; NULLs ignored.

    The default is a HyperLogLog++ sketch with relative standard deviation
    ``rsd``, which merges across partitions in constant memory; ``exact``
    switches to exact distinct counts.
    """
    if exact:
        return df.agg(
            F.count_distinct("user_id").alias("uv"), F.count_distinct("user_session").alias("sessions")
        )
    return df.agg(
        F.approx_count_distinct("user_id", rsd).alias("uv"),
        F.approx_count_distinct("user_session", rsd).alias("sessions"),
    )


def key_counts(df: DataFrame, key: str = "brand") -> DataFrame:
    """``<key>, cnt`` for every value, the NULL group included."""
    return df.groupBy(key).agg(_count().alias("cnt"))


def event_type_counts(df: DataFrame) -> DataFrame:
    """``event_type, cnt``, largest first; values compared exactly, NULL as one row."""
    return key_counts(df, "event_type").orderBy(F.col("cnt").desc(), F.col("event_type").asc_nulls_last())


def missing_rates(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """``column, missing_count, missing_rate`` per column in one pass, worst first.

    NULL is missing; in floating-point columns NaN is too. Empty strings are
    values. The rate divides by all rows and is 0.0 for an empty input.
    """
    cols = list(cols) if cols is not None else list(df.columns)
    floats = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    wide = df.agg(
        _count().alias("_n"),
        *[F.count_if(is_missing(c, c in floats)).alias(f"m{i}") for i, c in enumerate(cols)],
    )
    long = wide.select(
        "_n",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"m{i}").alias("missing_count")) for i, c in enumerate(cols)])
        ).alias("r"),
    )
    return long.select(
        "r.column",
        F.col("r.missing_count").cast("long").alias("missing_count"),
        ratio_or_zero(F.col("r.missing_count"), F.col("_n")).alias("missing_rate"),
    ).orderBy(F.col("missing_count").desc(), F.col("column"))


def price_quantiles(
    df: DataFrame,
    probs: Sequence[float] = PRICE_PROBS,
    names: Sequence[str] = PRICE_PROB_NAMES,
    accuracy: int = APPROX_ACCURACY,
    exact: bool = False,
) -> DataFrame:
    """One row of price quantiles; NULL and NaN skipped, non-positive kept.

    By default a sketch with rank error at most n / ``accuracy``; ``exact``
    computes the exact quantiles by bracketing (three passes).
    """
    if exact:
        q = exact_quantiles_by_column(df, ["price"], probs).select(F.col("price").alias("q"))
    else:
        q = df.where(known_number("price")).agg(approx_quantiles("price", probs, accuracy).alias("q"))
    return q.select(*[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(names)])


def price_threshold(df: DataFrame, q: float = 0.999, accuracy: int = APPROX_ACCURACY) -> Column:
    """The approximate ``q`` quantile of known prices, as a scalar subquery."""
    return df.agg(approx_quantiles("price", [q], accuracy)[0]).scalar()


def price_histogram(df: DataFrame, bins: int = 120) -> DataFrame:
    """Equal-width histogram of positive prices: ``bin, lo, hi, cnt``.

    Bins run from the lowest to the highest positive price; the maximum goes
    to the last bin and, when all prices are equal, everything goes to bin 1.
    Empty bins have ``cnt`` 0; with no positive price there are no rows.
    """
    pos = df.where(known_number("price") & (F.col("price") > 0)).select("price")
    bounds = pos.agg(F.min("price").alias("lo0"), F.max("price").alias("hi0"))
    lo0 = bounds.select("lo0").scalar()
    hi0 = bounds.select("hi0").scalar()
    width = (hi0 - lo0) / F.lit(float(bins))
    b = F.when(width > 0, F.least(F.floor((F.col("price") - lo0) / width) + 1, F.lit(bins))).otherwise(1)
    counts = pos.groupBy(b.cast("int").alias("bin")).agg(_count().alias("cnt"))
    grid = (
        df.sparkSession.range(1, bins + 1)
        .select(F.col("id").cast("int").alias("bin"))
        .where(lo0.isNotNull())
    )
    out = grid.join(counts, "bin", "left")
    return out.select(
        "bin",
        (lo0 + (F.col("bin") - 1) * width).alias("lo"),
        (lo0 + F.col("bin") * width).alias("hi"),
        F.coalesce("cnt", F.lit(0)).cast("long").alias("cnt"),
    )


def session_sizes(df: DataFrame, drop_null: bool = False) -> DataFrame:
    """``user_session, events_in_session``; all NULL sessions form one row."""
    rows = df.where(F.col("user_session").isNotNull()) if drop_null else df
    return rows.groupBy("user_session").agg(_count().alias("events_in_session"))


def session_size_stats(sizes: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """One row over session sizes: exact ``min, max, avg``, approximate ``p50, p90, p99``."""
    e = F.col("events_in_session")
    q = F.percentile_approx(e, [0.5, 0.9, 0.99], accuracy)
    return sizes.agg(
        F.min(e).alias("min"), q.alias("q"), F.max(e).alias("max"), F.avg(e).cast("double").alias("avg")
    ).select(
        F.col("min").cast("long"), F.col("q")[0].cast("long").alias("p50"), F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"), F.col("max").cast("long"), "avg",
    )


def price_audit(df: DataFrame, q: float = 0.999) -> DataFrame:
    """``rule, count, rate, threshold`` for four overlapping price rules.

    NULL and NaN prices match no rule; rates divide by all rows (0.0 when
    there are none); only the quantile rule carries its threshold.
    """
    t = price_threshold(df, q)
    p = F.col("price")
    known = known_number(p)
    conds = [known & (p < 0), known & (p == 0), known & (p <= 0), known & (p > t)]
    wide = df.agg(_count().alias("_n"), *[F.count_if(c).alias(f"c{i}") for i, c in enumerate(conds)])
    long = wide.select(
        "_n",
        F.explode(
            F.array(*[F.struct(F.lit(r).alias("rule"), F.col(f"c{i}").alias("count"), F.lit(i).alias("i")) for i, r in enumerate(PRICE_RULES)])
        ).alias("r"),
    )
    return long.select(
        "r.rule",
        F.col("r.count").cast("long").alias("count"),
        ratio_or_zero(F.col("r.count"), F.col("_n")).alias("rate"),
        F.when(F.col("r.i") == 3, t).cast("double").alias("threshold"),
    )


def salted_counts(df: DataFrame, key: str = "brand", salts: int = 10) -> DataFrame:
    """``<key>, cnt`` counted in two stages over ``salts`` salt values.

    Rows are spread over (key, salt) by a hash of their content, so a hot
    key's rows are shared among ``salts`` reducers in the first stage; the
    second stage sums at most ``salts`` partial counts per key. The key and
    salt stay separate columns, so keys containing any character are safe,
    and the salt is deterministic, so reruns agree. Equals :func:`key_counts`.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salts))
    stage1 = df.groupBy(key, salt.alias("_salt")).agg(_count().alias("_c"))
    return stage1.groupBy(key).agg(F.sum("_c").cast("long").alias("cnt"))


def key_skew(df: DataFrame, key: str, n: int = 30) -> DataFrame:
    """The ``n`` most frequent ``key`` values with ``cnt``, ``share`` and ``cum_share``.

    NULL competes as a value; ties go to the value sorting first, NULL last.
    Shares divide by all rows, not only the kept ones. The running sum runs
    over at most ``n`` rows.
    """
    total = df.agg(_count()).scalar()
    top = key_counts(df, key).orderBy(F.col("cnt").desc(), F.col(key).asc_nulls_last()).limit(n)
    w = Window.orderBy(F.col("cnt").desc(), F.col(key).asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return top.select(
        key, "cnt", ratio("cnt", total).alias("share"), ratio(F.sum("cnt").over(w), total).alias("cum_share")
    )


def brand_skew(df: DataFrame, n: int = 30) -> DataFrame:
    return key_skew(df, "brand", n)


def category_skew(df: DataFrame, n: int = 30) -> DataFrame:
    return key_skew(df, "category_code", n)


def copy_share_by_day(parsed: DataFrame) -> DataFrame:
    """Per day: raw rows, the rows that repeat another row, and their share.

    Rows repeat each other when they agree on the instant and the eight
    other raw columns, whatever the time spelling; a group of n such rows
    holds n - 1 copies. Rows whose time does not parse have no day and are
    left out. Two grouped aggregates: copy groups collapse map-side, however
    often one row was re-sent.
    """
    keys = ["dt", "event_timestamp"] + [c for c in RAW_COLUMNS if c != "event_time"]
    groups = parsed.where(F.col("dt").isNotNull()).groupBy(*keys).agg(_count().alias("n"))
    per_day = groups.groupBy("dt").agg(
        F.sum("n").cast("long").alias("rows"), F.sum(F.col("n") - 1).cast("long").alias("copies")
    )
    return per_day.withColumn("copy_share", ratio("copies", "rows"))


def sample_prices(df: DataFrame, n: int = 500_000, seed: int = 42) -> DataFrame:
    """Random sample of positive prices for plotting a distribution.

    Each positive price is drawn with probability ``min(1, n / all rows)``
    and at most ``n`` draws are kept. The fraction is a scalar subquery, so
    no count reaches the driver; the same seed over the same input gives the
    same rows.
    """
    total = df.agg(_count()).scalar()
    f = F.least(F.lit(1.0), F.lit(float(n)) / total)
    pos = df.where(known_number("price") & (F.col("price") > 0))
    return pos.where(F.rand(seed) < f).select("price").limit(n)


def _long(section: str, item: Column, value: Column) -> list[Column]:
    return [F.lit(section).alias("section"), item.cast("string").alias("item"), value.cast("double").alias("value")]


def profile_summary(df: DataFrame, top: int = 10) -> DataFrame:
    """Long-form profile ``section, item, value`` of a log.

    Sections: ``rows``; ``distinct`` users and sessions (sketch);
    ``event_type`` top values; ``missing`` share of every column;
    ``price_quantile`` p01, p50, p99 and p999.
    """
    rows = df.agg(_count().alias("v")).select(*_long("rows", F.lit("row_count"), F.col("v")))
    dist = distinct_counts(df).select(
        F.explode(F.array(F.struct(F.lit("user_id").alias("k"), F.col("uv").alias("v")),
                          F.struct(F.lit("user_session").alias("k"), F.col("sessions").alias("v")))).alias("r")
    ).select(*_long("distinct", F.col("r.k"), F.col("r.v")))
    types = event_type_counts(df).limit(top).select(*_long("event_type", F.col("event_type"), F.col("cnt")))
    miss = missing_rates(df, RAW_COLUMNS).select(*_long("missing", F.col("column"), F.col("missing_rate")))
    pq = price_quantiles(df).select(
        F.explode(F.array(*[F.struct(F.lit(k).alias("k"), F.col(k).alias("v")) for k in PRICE_PROB_NAMES])).alias("r")
    ).select(*_long("price_quantile", F.col("r.k"), F.col("r.v")))
    return rows.unionByName(dist).unionByName(types).unionByName(miss).unionByName(pq)


def quality_summary(df: DataFrame, top: int = 10, q: float = 0.999) -> DataFrame:
    """Long-form audit ``section, item, value`` of a log.

    Sections: ``rows``; ``threshold`` p999; ``rule_count`` and ``rule_rate``
    for the four price rules; ``brand_share`` and ``category_share`` of the
    ``top`` most frequent values, NULL competing.
    """
    rows = df.agg(_count().alias("v")).select(*_long("rows", F.lit("row_count"), F.col("v")))
    audit = price_audit(df, q)
    thr = audit.where(F.col("threshold").isNotNull()).select(*_long("threshold", F.lit("p999"), F.col("threshold")))
    rc = audit.select(*_long("rule_count", F.col("rule"), F.col("count")))
    rr = audit.select(*_long("rule_rate", F.col("rule"), F.col("rate")))
    bs = key_skew(df, "brand", top).select(*_long("brand_share", F.col("brand"), F.col("share")))
    cs = key_skew(df, "category_code", top).select(*_long("category_share", F.col("category_code"), F.col("share")))
    return rows.unionByName(thr).unionByName(rc).unionByName(rr).unionByName(bs).unionByName(cs)
