"""Conversion funnels over the detail table.

Funnel counts are distinct sessions and distinct users per event type and
slice. Each event type is counted on its own (a purchase counts whether or
not the session carted first); :func:`funnel_steps` is the ordered variant.
Distinct counts ignore exact copies of rows, so these operators give the same
answer on deduplicated or raw-but-parsed rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import ratio
from shoplens.operators.clean import enrich_with_dimension

FUNNEL_COLUMNS = ["event_type", "session_count", "user_count", "dimension", "dt", "brand"]

# Ordered funnel steps and their event types.
DEFAULT_STEPS = ("view", "cart", "purchase")


def _distinct_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count_distinct("user_session").alias("session_count"),
        F.count_distinct("user_id").alias("user_count"),
    )


def top_brands(ev: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` non-NULL brands with most rows of any type: ``brand, cnt``.

    Ties go to the brand that sorts first by code point. The count is a
    partial-then-final aggregate, so a brand holding a large share of rows
    never loads one task; the top-n is taken without a global sort.
    """
    counts = ev.where(F.col("brand").isNotNull()).groupBy("brand").agg(F.count(F.lit(1)).alias("cnt"))
    return counts.orderBy(F.col("cnt").desc(), F.col("brand").asc()).limit(n)


def keep_top_brands(ev: DataFrame, top: DataFrame) -> DataFrame:
    """Rows whose brand is one of ``top``'s brands (exact match).

    ``top`` is a top-n result, so its size is bounded by n and it is safe to
    broadcast; the event side is filtered in place without a shuffle.
    """
    return ev.join(F.broadcast(top.select("brand")), "brand", "left_semi")


def funnel_global(ev: DataFrame) -> DataFrame:
    """Distinct sessions and users per event type over all rows."""
    return _distinct_counts(ev, ["event_type"])


def funnel_daily(ev: DataFrame) -> DataFrame:
    """Distinct sessions and users per ``dt`` and event type; NULL ``dt`` is a group."""
    return _distinct_counts(ev, ["dt", "event_type"]).select(
        "event_type", "session_count", "user_count", "dt"
    )


def funnel_brand(ev: DataFrame, n: int = 20, top: DataFrame | None = None) -> DataFrame:
    """Distinct sessions and users per event type for each of the top-n brands."""
    top = top_brands(ev, n) if top is None else top
    return _distinct_counts(keep_top_brands(ev, top), ["brand", "event_type"]).select(
        "event_type", "session_count", "user_count", "brand"
    )


def funnel_category(ev: DataFrame) -> DataFrame:
    """Distinct sessions and users per category code and event type, NULL code included."""
    return _distinct_counts(ev, ["category_code", "event_type"]).select(
        "event_type", "session_count", "user_count", "category_code"
    )


def funnel_by(ev: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct sessions and users per event type within each slice of ``keys``."""
    return _distinct_counts(ev, [*keys, "event_type"]).select(*keys, "event_type", "session_count", "user_count")


def product_conversion_ranking(ev: DataFrame, min_views: int = 5, n: int = 100) -> DataFrame:
    """The ``n`` products converting best from viewing to buying, by session.

    Per product: ``view_sessions`` and ``purchase_sessions`` (distinct
    sessions with a view, or a purchase, of it) and ``conversion``, their
    ratio; only products viewed in at least ``min_views`` sessions compete.
    Ranked by conversion, then by views, then by product id; ``rank`` starts
    at 1. The ranking window runs over the ``n`` kept rows only.
    """
    counts = _step_sessions(ev.where(F.col("product_id").isNotNull()), ["product_id"], "user_session")
    scored = counts.where(F.col("v") >= min_views).select(
        "product_id",
        F.col("v").alias("view_sessions"),
        F.col("p").alias("purchase_sessions"),
        ratio("p", "v").alias("conversion"),
    )
    order = [F.col("conversion").desc(), F.col("view_sessions").desc(), F.col("product_id").asc()]
    top = scored.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def cart_abandonment(ev: DataFrame) -> DataFrame:
    """Per ``dt``: sessions that carted that day and how many did not buy that day.

    ``cart_sessions`` counts distinct sessions with a cart row on the day,
    ``abandoned_sessions`` those among them without a purchase row on the
    same day, and ``abandonment_rate`` their share. Two grouped aggregates
    (per day and session, then per day), so a huge session is reduced
    map-side like any other.
    """
    et = F.col("event_type")
    per_session = (
        ev.where(F.col("user_session").isNotNull() & F.col("dt").isNotNull())
        .groupBy("dt", "user_session")
        .agg(F.max((et == "cart").cast("int")).alias("c"), F.max((et == "purchase").cast("int")).alias("p"))
        .where(F.col("c") == 1)
    )
    per_day = per_session.groupBy("dt").agg(
        F.count(F.lit(1)).alias("cart_sessions"),
        F.count_if(F.col("p") == 0).alias("abandoned_sessions"),
    )
    return per_day.withColumn("abandonment_rate", ratio("abandoned_sessions", "cart_sessions"))


def promo_day_conversion(ev: DataFrame, catalog: DataFrame, max_price_ratio: float = 0.9) -> DataFrame:
    """Per listed product: session conversion on its promotion days against its other days.

    A product's day is a promotion day when its lowest positive known event
    price that day is at most ``max_price_ratio`` times the catalog list
    price. Per kind of day: ``*_view_sessions`` and ``*_purchase_sessions``
    (distinct sessions with a view, or a purchase, of the product on such a
    day) and their ratio. Rows are reduced to (product, day, session) flags
    before the per-day price is joined back, so a busy product-day is
    collapsed map-side; the catalog joins after a size check.
    """
    rows = ev.where(F.col("product_id").isNotNull() & F.col("dt").isNotNull() & F.col("user_session").isNotNull())
    rows = enrich_with_dimension(rows, catalog, "product_id", ["list_price"]).where(F.col("list_price").isNotNull())
    p = F.col("price")
    per_day = rows.groupBy("product_id", "dt").agg(
        (F.min(F.when(p.isNotNull() & ~F.isnan(p) & (p > 0), p)) <= F.max("list_price") * F.lit(float(max_price_ratio))).alias("promo")
    )
    et = F.col("event_type")
    per_session = rows.groupBy("product_id", "dt", "user_session").agg(
        F.max((et == "view").cast("int")).alias("viewed"), F.max((et == "purchase").cast("int")).alias("bought")
    )
    tagged = per_session.join(per_day, ["product_id", "dt"]).withColumn("promo", F.coalesce("promo", F.lit(False)))

    def sessions(promo: bool, flag: str):
        return F.count_distinct(F.when((F.col("promo") == promo) & (F.col(flag) == 1), F.col("user_session")))

    out = tagged.groupBy("product_id").agg(
        sessions(True, "viewed").alias("promo_view_sessions"),
        sessions(True, "bought").alias("promo_purchase_sessions"),
        sessions(False, "viewed").alias("regular_view_sessions"),
        sessions(False, "bought").alias("regular_purchase_sessions"),
    )
    return out.select(
        "product_id",
        "promo_view_sessions",
        "promo_purchase_sessions",
        ratio("promo_purchase_sessions", "promo_view_sessions").alias("promo_conversion"),
        "regular_view_sessions",
        "regular_purchase_sessions",
        ratio("regular_purchase_sessions", "regular_view_sessions").alias("regular_conversion"),
    )


def funnel_stats(ev: DataFrame, top_n: int = 20, top: DataFrame | None = None) -> DataFrame:
    """The funnel mart: global, daily and top-brand funnels in one table.

    ``dimension`` is ``global``, ``daily`` or ``brand``; the unused ``dt`` and
    ``brand`` columns are typed NULLs. ``top`` may be passed when the ranking
    must come from different rows than the counts (for example counts over
    raw rows, ranking over deduplicated ones).
    """
    top = top_brands(ev, top_n) if top is None else top
    glob = funnel_global(ev).select(
        "event_type", "session_count", "user_count",
        F.lit("global").alias("dimension"), F.lit(None).cast("date").alias("dt"),
        F.lit(None).cast("string").alias("brand"),
    )
    daily = funnel_daily(ev).select(
        "event_type", "session_count", "user_count",
        F.lit("daily").alias("dimension"), "dt", F.lit(None).cast("string").alias("brand"),
    )
    brand = funnel_brand(ev, top=top).select(
        "event_type", "session_count", "user_count",
        F.lit("brand").alias("dimension"), F.lit(None).cast("date").alias("dt"), "brand",
    )
    return glob.unionByName(daily).unionByName(brand)


def _step_sessions(ev: DataFrame, by: Sequence[str], unit: str) -> DataFrame:
    """Per slice: distinct units with a view, a cart and a purchase, in one pass."""
    u = F.col(unit)
    et = F.col("event_type")
    return ev.groupBy(*by).agg(
        F.count_distinct(F.when(et == "view", u)).alias("v"),
        F.count_distinct(F.when(et == "cart", u)).alias("c"),
        F.count_distinct(F.when(et == "purchase", u)).alias("p"),
    )


def _rates(df: DataFrame, v: str, c: str, p: str) -> DataFrame:
    return (
        df.withColumn("view_to_cart", ratio(c, v))
        .withColumn("cart_to_purchase", ratio(p, c))
        .withColumn("view_to_purchase", ratio(p, v))
    )


def funnel_rates(ev: DataFrame, basis: str = "user_session", by: Sequence[str] = ()) -> DataFrame:
    """View-to-cart, cart-to-purchase and view-to-purchase rates per slice.

    ``basis`` is the unit counted (``user_session`` or ``user_id``); each step
    counts units with at least one row of its type, independently. A zero
    denominator gives NULL; rates can exceed 1 and are not clamped.
    """
    prefix = "sessions" if basis == "user_session" else "users"
    counts = _step_sessions(ev, by, basis).select(
        *by,
        F.col("v").alias(f"view_{prefix}"),
        F.col("c").alias(f"cart_{prefix}"),
        F.col("p").alias(f"purchase_{prefix}"),
    )
    return _rates(counts, f"view_{prefix}", f"cart_{prefix}", f"purchase_{prefix}")


def daily_conversion_rates(ev: DataFrame) -> DataFrame:
    """Per ``dt``: distinct viewers, carters and buyers and the rates between them."""
    counts = _step_sessions(ev, ["dt"], "user_id").select(
        "dt", F.col("v").alias("viewers"), F.col("c").alias("carters"), F.col("p").alias("buyers")
    )
    return _rates(counts, "viewers", "carters", "buyers")


def brand_conversion_rates(ev: DataFrame, n: int = 20, top: DataFrame | None = None) -> DataFrame:
    """Session conversion rates for each of the top-n brands."""
    top = top_brands(ev, n) if top is None else top
    return funnel_rates(keep_top_brands(ev, top), "user_session", ["brand"])


def session_conversion(ev: DataFrame) -> DataFrame:
    """Share of sessions with a purchase: ``purchase_sessions, total_sessions, conversion``."""
    s = F.col("user_session")
    agg = ev.agg(
        F.count_distinct(F.when(F.col("event_type") == "purchase", s)).alias("purchase_sessions"),
        F.count_distinct(s).alias("total_sessions"),
    )
    return agg.withColumn("conversion", ratio("purchase_sessions", "total_sessions"))


def _hot_keys(rows: DataFrame, keys: Sequence[str] | str, partitions: int) -> DataFrame:
    """Keys holding more than 1 / (4 * partitions) of ``rows``: at most 4 * partitions of them.

    The bound makes the result safe to broadcast whatever the data.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    total = rows.agg(F.count(F.lit(1))).scalar()
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") * F.lit(4 * partitions) > total).select(*keys, F.lit(True).alias("_hot"))


def earliest_at_or_after(
    rows: DataFrame,
    starts: DataFrame,
    key: str,
    ts: str = "event_timestamp",
    ordered: bool = True,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Per key of ``starts`` (``key, t``): the earliest ``ts`` of ``rows`` at or after ``t``.

    An equi-join on ``key`` followed by a minimum. A key holding a large
    share of ``rows`` (a crawler session) would land in one task, and the
    minimum after the join keeps adaptive execution from splitting it, so
    hot keys are salted: their rows are spread over as many salt values as
    there are shuffle partitions, and their single start row is copied to
    each salt. The hot-key set is bounded by construction (see
    :func:`_hot_keys`), so it is safe to broadcast; pass ``hot`` (``key,
    _hot``) when it is already known. With ``ordered`` false, ``t`` is
    ignored.
    """
    spark = rows.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    hot = F.broadcast(_hot_keys(rows, key, parts) if hot is None else hot)
    is_hot = F.coalesce(F.col("_hot"), F.lit(False))
    salted_rows = rows.join(hot, key, "left").withColumn(
        "_salt", F.when(is_hot, F.pmod(F.xxhash64(F.col(ts)), F.lit(parts))).otherwise(F.lit(0)).cast("int")
    ).drop("_hot")
    salted_starts = starts.join(hot, key, "left").withColumn(
        "_salt", F.explode(F.when(is_hot, F.sequence(F.lit(0), F.lit(parts - 1))).otherwise(F.array(F.lit(0))))
    ).drop("_hot")
    joined = salted_rows.join(salted_starts, [key, "_salt"], "inner")
    if ordered:
        joined = joined.where(F.col(ts) >= F.col("t"))
    return joined.groupBy(key).agg(F.min(ts).alias("t"))


def funnel_steps(ev: DataFrame, unit: str = "user_session", steps: Sequence[str] = DEFAULT_STEPS, ordered: bool = True) -> DataFrame:
    """Units reaching each step: ``step_no, event_type, reached``.

    Ordered: a unit reaches step 1 at its earliest row of that type and step
    k at its earliest row of step k's type at or after reaching step k-1.
    Unordered: a unit reaches step k when it has rows of all of the first k
    types. Units and times that are NULL do not count.

    Step 1 is one aggregate per unit; each later step is an equi-join of
    that step's rows with the units reached so far, then a minimum (see
    :func:`earliest_at_or_after`, which salts units holding a large share of
    rows so none is processed in one task).
    """
    rows = ev.where(F.col(unit).isNotNull() & F.col("event_timestamp").isNotNull()).select(
        unit, "event_type", "event_timestamp"
    )
    parts = int(ev.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Hot units of every later step in one pass. Only the unit and type are
    # read, so the time text is not parsed; rows without a readable time may
    # be counted too, which only widens the salted set.
    typed = ev.where(F.col(unit).isNotNull() & F.col("event_type").isin(list(steps[1:]))).select(unit, "event_type")
    hot = _hot_keys(typed, [unit, "event_type"], parts)
    counts = []
    reached = None
    for i, step in enumerate(steps):
        of_type = rows.where(F.col("event_type") == step).select(unit, "event_timestamp")
        if reached is None:
            cur = of_type.groupBy(unit).agg(F.min("event_timestamp").alias("t"))
        else:
            hot_here = hot.where(F.col("event_type") == step).select(unit, "_hot")
            cur = earliest_at_or_after(of_type, reached, unit, "event_timestamp", ordered, hot_here)
        reached = cur
        counts.append(
            cur.agg(F.count(F.lit(1)).alias("reached")).select(
                F.lit(i + 1).alias("step_no"), F.lit(step).alias("event_type"), "reached"
            )
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.select(F.col("step_no").cast("int"), "event_type", F.col("reached").cast("long"))
