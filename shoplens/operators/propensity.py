"""How likely each user is to buy soon, learned from what users did before an earlier date."""

from __future__ import annotations

import datetime as _dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.session import cut_lineage

RECENT_DAYS = (7, 30)


def _behaviour(cutoff: _dt.date, prefix: str) -> dict[str, Column]:
    """Aggregates over a user's rows from before ``cutoff``."""
    day, kind = F.lit(cutoff), F.col("event_type")
    before = F.col("dt") < day
    log = lambda n: F.log1p(n.cast("double"))
    columns = {
        "rows": log(F.count_if(before)),
        **{k: log(F.count_if(before & (kind == k))) for k in ("cart", "purchase")},
        **{f"last_{n}": log(F.count_if(before & (F.col("dt") >= F.date_sub(day, n)))) for n in RECENT_DAYS},
        "idle": log(F.datediff(day, F.max(F.when(before, F.col("dt"))))),
        "since_purchase": F.exp(-F.datediff(day, F.max(F.when(before & (kind == "purchase"), F.col("dt")))) / 30.0),
        "sessions": log(F.approx_count_distinct(F.when(before, F.col("user_session")))),
        "days": log(F.approx_count_distinct(F.when(before, F.col("dt")))),
    }
    return {f"{prefix}_{name}": F.coalesce(c, F.lit(0.0)) for name, c in columns.items()}


def purchase_propensity(ev: DataFrame, cutoff: str | _dt.date, days: int = 30) -> DataFrame:
    """Score each user's chance of a purchase in the ``days`` days from ``cutoff`` on.

    ``user_id, score, bought``, one row per known user with a row before the
    cutoff; ``bought`` tells what came of it. The model, a logistic regression on
    activity, recency and earlier carts and purchases, learns from the ``days``
    days before the cutoff what followed from behaviour before those. No later row
    has any influence on a score. One aggregate per user yields both sets of
    features. If nobody or everybody bought in the days learned from, all users
    get that share.
    """
    cutoff = _dt.date.fromisoformat(str(cutoff))
    earlier, end = cutoff - _dt.timedelta(days=days), cutoff + _dt.timedelta(days=days)
    buys, dt = F.col("event_type") == "purchase", F.col("dt")
    old, new = _behaviour(earlier, "old"), _behaviour(cutoff, "new")
    users = ev.where("user_id IS NOT NULL AND dt IS NOT NULL").groupBy("user_id").agg(
        F.min("dt").alias("first_dt"),
        F.max((buys & (dt >= F.lit(earlier)) & (dt < F.lit(cutoff))).cast("int")).alias("label"),
        F.max((buys & (dt >= F.lit(cutoff)) & (dt < F.lit(end))).cast("int")).alias("bought"),
        *[c.alias(name) for name, c in {**old, **new}.items()],
    )
    users = users.withColumn("label", F.coalesce("label", F.lit(0))).withColumn("bought", F.coalesce("bought", F.lit(0)))
    users = cut_lineage(users.where(F.col("first_dt") < F.lit(cutoff)))

    known = users.where(F.col("first_dt") < F.lit(earlier))
    share = known.agg(F.avg("label")).first()[0] or 0.0
    if share in (0.0, 1.0):
        return users.select("user_id", F.lit(share).alias("score"), "bought")
    model = LogisticRegression(regParam=1e-3).fit(VectorAssembler(inputCols=list(old), outputCol="features").transform(known))
    scored = model.transform(VectorAssembler(inputCols=list(new), outputCol="features").transform(users))
    # Rounding hides the order in which tasks happened to add up.
    return scored.select("user_id", F.round(vector_to_array("probability")[1], 9).alias("score"), "bought")
