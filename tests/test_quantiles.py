"""Exact quantiles and score buckets against brute force."""

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from shoplens.functions.quantiles import count_cuts_at_or_below, exact_quantiles, exact_quantiles_by_column
from shoplens.operators.rfm import rfm_scores


def brute(values, q):
    vals = sorted(v for v in values if v is not None and not (isinstance(v, float) and math.isnan(v)))
    if not vals:
        return None
    n = len(vals)
    for i, v in enumerate(vals):
        if (i + 1) * Fraction(q).limit_denominator(1_000_000).denominator >= Fraction(q).limit_denominator(1_000_000).numerator * n:
            return v
    return vals[-1]


PROBS = [0.01, 0.2, 0.4, 0.5, 0.6, 0.8, 0.99, 0.999]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_matches_brute_force(spark, seed):
    rnd = random.Random(seed)
    n = rnd.choice([1, 2, 7, 100, 2500])
    vals = [float(rnd.choice([rnd.randint(0, 5), rnd.randint(0, 1000), rnd.random()])) for _ in range(n)]
    vals += [None, float("nan")]
    df = spark.createDataFrame([(v,) for v in vals], "x double").repartition(5)
    got = exact_quantiles(df, "x", PROBS).first()["quantiles"]
    assert got == [brute(vals, q) for q in PROBS]


def test_several_columns_at_once(spark):
    rows = [(i, float(i % 7), None if i % 5 == 0 else float(-i)) for i in range(1, 301)]
    df = spark.createDataFrame(rows, "a long, b double, c double")
    got = exact_quantiles_by_column(df, ["a", "b", "c"], [0.2, 0.4, 0.6, 0.8]).first()
    for j, name in enumerate("abc"):
        col = [r[j] for r in rows]
        assert got[name] == [brute([None if v is None else float(v) for v in col], q) for q in [0.2, 0.4, 0.6, 0.8]]


def test_empty_input_gives_nulls(spark):
    df = spark.createDataFrame([], "x double")
    assert exact_quantiles(df, "x", [0.5]).first()["quantiles"] == [None]


@pytest.mark.parametrize(
    "values,cuts,buckets",
    [
        (list(range(1, 11)), [2, 4, 6, 8], [0, 1, 1, 2, 2, 3, 3, 4, 4, 4]),
        ([1] * 70 + [2] * 15 + [3] * 10 + [9] * 5, None, [1] * 70 + [2] * 30),
        ([1] * 20, None, [1] * 20),
    ],
)
def test_score_buckets(spark, values, cuts, buckets):
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    q = exact_quantiles(df, "x", [0.2, 0.4, 0.6, 0.8]).first()["quantiles"]
    if cuts is not None:
        assert q == [float(c) for c in cuts]
    got = (
        df.withColumn("c", F.array(*[F.lit(v) for v in q]))
        .select("x", count_cuts_at_or_below("x", F.col("c"), 4).alias("b"))
        .orderBy("x")
        .collect()
    )
    assert [r["b"] for r in got] == buckets


def test_rfm_scores_never_split_ties(spark):
    rows = [(i, i % 3, (i % 4) + 1, float(i % 5)) for i in range(1, 61)] + [(99, None, 1, None)]
    rfm = spark.createDataFrame(rows, "user_id long, recency int, frequency long, monetary double")
    out = rfm_scores(rfm).collect()
    by_value = {}
    for r in out:
        by_value.setdefault(("r", r["recency"]), set()).add(r["r_score"])
        by_value.setdefault(("m", r["monetary"]), set()).add(r["m_score"])
    assert all(len(s) == 1 for s in by_value.values())
    nulls = [r for r in out if r["user_id"] == 99][0]
    assert nulls["r_score"] is None and nulls["m_score"] is None and nulls["f_score"] is not None
    assert all(1 <= r["f_score"] <= 5 for r in out)


def test_exact_price_quantiles_option(spark):
    from shoplens.operators.profile import price_quantiles

    vals = [float(v) for v in range(-3, 200)] + [float("nan")]
    df = spark.createDataFrame([(v,) for v in vals] + [(None,)], "price double")
    got = price_quantiles(df, exact=True).first()
    assert [got["p01"], got["p50"], got["p99"], got["p999"]] == [brute(vals, q) for q in (0.01, 0.5, 0.99, 0.999)]


def test_rfm_scores_with_other_bucket_counts(spark):
    rfm = spark.createDataFrame([(i, i, i, float(i)) for i in range(1, 11)], "user_id long, recency int, frequency long, monetary double")
    out = {r["user_id"]: r for r in rfm_scores(rfm, buckets=2).collect()}
    assert out[1]["f_score"] == 1 and out[10]["f_score"] == 2 and out[1]["r_score"] == 2 and out[10]["r_score"] == 1
