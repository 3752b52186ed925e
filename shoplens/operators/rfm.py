"""RFM (recency, frequency, monetary) metrics, quintile scores and segments."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import money_sum, ratio
from shoplens.functions.quantiles import count_cuts_at_or_below, exact_quantiles_by_column
from shoplens.session import cut_lineage

RFM_COLUMNS = ["user_id", "recency", "frequency", "monetary"]
SCORE_PROBS = (0.2, 0.4, 0.6, 0.8)

# Segment labels, keyed by rule.
DEFAULT_LABELS = {
    "core": "Core Users",
    "at_risk": "At-Risk Users",
    "new": "New Users",
    "general": "General Users",
}


def attach_as_of_date(df: DataFrame, ev: DataFrame, name: str = "as_of") -> DataFrame:
    """Add the latest ``dt`` over all rows of ``ev`` (any event type) as a column.

    The date is a scalar subquery evaluated once, not a join.
    """
    return df.withColumn(name, ev.agg(F.max("dt")).scalar())


def rfm_metrics(ev: DataFrame, as_of: Column | None = None, count_all_purchases: bool = False) -> DataFrame:
    """Per buyer: ``recency``, ``frequency`` and ``monetary``.

    Buyers are the ``user_id`` values of purchase rows (NULL is one buyer).
    ``recency`` is days from the last purchase day to ``as_of``, which
    defaults to the latest ``dt`` over all rows of any type; ``frequency``
    counts purchase rows with a session; ``monetary`` sums purchase prices,
    non-positive ones included, NULL when no price counts. With
    ``count_all_purchases`` the frequency counts every purchase row,
    sessionless ones too. One grouped aggregate with a map-side partial step,
    so a heavy buyer never loads one task.
    """
    as_of = ev.agg(F.max("dt")).scalar() if as_of is None else as_of
    buys = ev.where(F.col("event_type") == "purchase")
    per_user = buys.groupBy("user_id").agg(
        F.max("dt").alias("last_dt"),
        (F.count(F.lit(1)) if count_all_purchases else F.count("user_session")).alias("frequency"),
        money_sum("price").alias("monetary"),
    )
    return per_user.select(
        "user_id",
        F.datediff(as_of, F.col("last_dt")).cast("int").alias("recency"),
        F.col("frequency").cast("long"),
        "monetary",
    )


def rfm_scores(rfm: DataFrame, buckets: int = 5) -> DataFrame:
    """Quantile scores: ``r_score = buckets - b`` and ``f_score``, ``m_score = b + 1``.

    For each metric, b counts the distinct exact cut points (the 1/buckets,
    2/buckets, ... quantiles; 20/40/60/80% for quintiles) at or below the
    buyer's value, so ties are never split. The cut points come from one
    scalar subquery (see :func:`exact_quantiles_by_column`), computed once
    and shared by every row.
    """
    metrics = ["recency", "frequency", "monetary"]
    probs = SCORE_PROBS if buckets == 5 else tuple(i / buckets for i in range(1, buckets))
    cuts = exact_quantiles_by_column(rfm, metrics, probs)
    # One scalar subquery holding the three arrays of cut points.
    with_cuts = rfm.withColumn("_cuts", cuts.select(F.array(*metrics)).scalar())
    b = {m: count_cuts_at_or_below(m, F.col("_cuts")[j], len(probs)) for j, m in enumerate(metrics)}
    return with_cuts.select(
        *RFM_COLUMNS,
        (F.lit(buckets) - b["recency"]).cast("int").alias("r_score"),
        (b["frequency"] + 1).cast("int").alias("f_score"),
        (b["monetary"] + 1).cast("int").alias("m_score"),
    )


def segment_label(r: Column, f: Column, m: Column, labels: Mapping[str, str] | None = None) -> Column:
    """The segment that three scores give (see :func:`rfm_segments`)."""
    lab = dict(DEFAULT_LABELS, **(labels or {}))
    return (
        F.when((r > 3) & (f > 3) & (m > 3), lab["core"])
        .when((r <= 3) & (f > 3) & (m > 3), lab["at_risk"])
        .when((r > 3) & (m <= 2), lab["new"])
        .otherwise(lab["general"])
    )


def rfm_segments(scores: DataFrame, labels: Mapping[str, str] | None = None) -> DataFrame:
    """Label each buyer; the first matching rule wins.

    Core: r > 3, f > 3, m > 3. At-risk: r <= 3, f > 3, m > 3. New: r > 3,
    m <= 2. Otherwise general.
    """
    return scores.withColumn("rfm_segment", segment_label(F.col("r_score"), F.col("f_score"), F.col("m_score"), labels))


def rfm_mart(ev: DataFrame) -> DataFrame:
    """The RFM mart: metrics, scores and segment per buyer."""
    return score_and_segment(rfm_metrics(ev))


def score_and_segment(metrics: DataFrame) -> DataFrame:
    """The RFM mart from per-buyer metrics (see :func:`rfm_metrics`).

    The cut points read the metrics several times, so pass a materialised
    metrics table when the metrics come from a long plan.
    """
    out = rfm_segments(rfm_scores(metrics))
    return out.select(*RFM_COLUMNS, "f_score", "m_score", "r_score", "rfm_segment")


def purchase_gaps(ev: DataFrame) -> DataFrame:
    """Per buyer with a known user and day: ``gaps``, ``gap_sum``, ``gap_min``, ``gap_max``.

    Gaps are the days between consecutive distinct purchase days. Each
    buyer's purchase days are collected as a set (at most one entry per
    calendar day, merged map-side), sorted, and differenced in place, so no
    window runs over events.
    """
    days = (
        ev.where((F.col("event_type") == "purchase") & F.col("user_id").isNotNull() & F.col("dt").isNotNull())
        .groupBy("user_id")
        .agg(F.array_sort(F.collect_set("dt")).alias("d"))
    )
    diffs = F.transform(F.slice("d", 2, F.greatest(F.size("d") - 1, F.lit(0))), lambda x, i: F.datediff(x, F.col("d")[i]))
    gaps = days.select("user_id", diffs.alias("g"))
    return gaps.select(
        "user_id",
        F.size("g").cast("long").alias("gaps"),
        F.aggregate("g", F.lit(0).cast("long"), lambda acc, x: acc + x).alias("gap_sum"),
        F.array_min("g").alias("gap_min"),
        F.array_max("g").alias("gap_max"),
    )


def repurchase_by_segment(mart: DataFrame, gaps: DataFrame, label: str = "rfm_segment") -> DataFrame:
    """Per segment: buyers, repeat buyers, gaps and their mean, minimum and maximum in days."""
    joined = mart.select("user_id", label).join(gaps, "user_id", "left")
    per = joined.groupBy(label).agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("gaps") > 0).alias("repeat_buyers"),
        F.coalesce(F.sum("gaps"), F.lit(0)).cast("long").alias("gaps"),
        F.sum("gap_sum").alias("_s"),
        F.min("gap_min").alias("min_gap_days"),
        F.max("gap_max").alias("max_gap_days"),
    )
    return per.select(
        label, "buyers", "repeat_buyers", "gaps", ratio("_s", "gaps").alias("avg_gap_days"), "min_gap_days", "max_gap_days"
    )


def segment_shares(df: DataFrame, label: str = "rfm_segment") -> DataFrame:
    """Per label: ``users``, ``share`` of all buyers and mean recency, frequency, money."""
    total = df.agg(F.count(F.lit(1))).scalar()
    per = df.groupBy(label).agg(
        F.count(F.lit(1)).alias("users"),
        F.avg("recency").alias("avg_recency"),
        F.avg("frequency").alias("avg_frequency"),
        F.avg("monetary").alias("avg_monetary"),
    )
    return per.select(
        label, "users", ratio(F.col("users"), total).alias("share"),
        "avg_recency", "avg_frequency", "avg_monetary",
    )


def segments_at(ev: DataFrame, snapshots: Sequence[str]) -> DataFrame:
    """Each buyer's RFM segment on each of the dates ``snapshots``, as the log stood then.

    One row per buyer: ``user_id`` and ``segments``, an array with one entry per
    snapshot, NULL before the first purchase. As-of date, cut points and scores
    are taken anew for each date. All dates share one aggregate per buyer and the
    three passes that find all their exact cut points.
    """
    dated = ev.where(F.col("dt").isNotNull())
    buys = dated.where(F.col("event_type") == "purchase")
    until = [F.col("dt") <= F.lit(str(day)).cast("date") for day in snapshots]
    latest = dated.agg(F.array(*[F.max(F.when(u, F.col("dt"))) for u in until])).scalar()
    columns = []
    for k, u in enumerate(until):
        columns += [
            F.max(F.when(u, F.col("dt"))).alias(f"last_{k}"),
            F.count(F.when(u, F.col("user_session"))).alias(f"count_{k}"),
            money_sum(F.when(u, F.col("price"))).alias(f"monetary_{k}"),
        ]
    wide = buys.groupBy("user_id").agg(*columns)
    names = [f"{metric}_{k}" for k in range(len(snapshots)) for metric in ("recency", "frequency", "monetary")]
    wide = cut_lineage(wide.select(
        "user_id",
        *[F.datediff(latest[k], f"last_{k}").alias(f"recency_{k}") for k in range(len(snapshots))],
        *[F.when(F.col(f"last_{k}").isNotNull(), F.col(f"count_{k}")).alias(f"frequency_{k}") for k in range(len(snapshots))],
        *[f"monetary_{k}" for k in range(len(snapshots))],
    ))
    # A few numbers per date; as literals they keep the scoring plan small.
    found = exact_quantiles_by_column(wide, names, SCORE_PROBS, eager=True).first()
    segments = []
    for k in range(len(snapshots)):
        cuts = {name: F.array(*[F.lit(x).cast("double") for x in found[name]]) for name in names[3 * k : 3 * k + 3]}
        r, f, m = (count_cuts_at_or_below(name, points, len(SCORE_PROBS)) for name, points in cuts.items())
        label = segment_label(F.lit(5) - r, f + 1, m + 1)
        segments.append(F.when(F.col(f"recency_{k}").isNotNull(), label))
    return wide.select("user_id", F.array(*segments).alias("segments"))


def segment_migration(ev: DataFrame, snapshots: Sequence[str]) -> DataFrame:
    """How buyers move between RFM segments from each snapshot to the next.

    ``snapshot, from_segment, to_segment, buyers, share``: ``from_segment`` is
    NULL for those who had not bought by the snapshot before; ``share`` is the
    part of the buyers with the same snapshot and ``from_segment``.
    """
    moves = [
        F.struct(F.lit(str(day)).cast("date").alias("snapshot"), F.col("segments")[k].alias("from_segment"), F.col("segments")[k + 1].alias("to_segment"))
        for k, day in enumerate(snapshots[1:])
    ]
    steps = segments_at(ev, snapshots).select(F.explode(F.array(*moves)).alias("m")).select("m.*").where("to_segment IS NOT NULL")
    counts = steps.groupBy("snapshot", "from_segment", "to_segment").agg(F.count("*").alias("buyers"))
    all_from = F.sum("buyers").over(Window.partitionBy("snapshot", "from_segment"))
    return counts.withColumn("share", ratio("buyers", all_from))
