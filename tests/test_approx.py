"""Approximate results stay within their stated bounds of the exact answers."""

import math

import duckdb
import pytest
from pyspark.sql import functions as F
from shoplens.operators import prices as PR
from shoplens.operators import profile as P
from shoplens.plans.common import detail_events, raw_events
from tests.helpers import data_dir


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def prices(root):
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT price FROM read_parquet('{root}/shop_events.parquet') WHERE price IS NOT NULL AND NOT isnan(price) ORDER BY price"
    ).fetchall()
    return [r[0] for r in rows]


def rank_ok(sorted_vals, value, q, tol=0.001):
    """The value's rank range overlaps q * n within tol * n."""
    n = len(sorted_vals)
    lo = sum(1 for v in sorted_vals if v < value)
    hi = sum(1 for v in sorted_vals if v <= value)
    target = math.ceil(q * n)
    return lo - tol * n <= target <= hi + tol * n


def test_distinct_counts_within_five_percent(spark, root):
    raw = raw_events(spark, root)
    approx = P.distinct_counts(raw).first()
    exact = P.distinct_counts(raw, exact=True).first()
    for k in ("uv", "sessions"):
        assert abs(approx[k] - exact[k]) <= 0.05 * exact[k]


def test_price_quantiles_rank(spark, root, prices):
    got = P.price_quantiles(raw_events(spark, root)).first()
    for name, q in zip(P.PRICE_PROB_NAMES, P.PRICE_PROBS):
        assert rank_ok(prices, got[name], q), name


def test_price_audit_counts(spark, root, prices):
    rows = {r["rule"]: r for r in P.price_audit(raw_events(spark, root)).collect()}
    n = raw_events(spark, root).count()
    assert rows["price < 0"]["count"] == sum(1 for p in prices if p < 0)
    assert rows["price = 0"]["count"] == sum(1 for p in prices if p == 0)
    assert rows["price <= 0"]["count"] == sum(1 for p in prices if p <= 0)
    t = rows["price > P99.9"]["threshold"]
    assert rank_ok(prices, t, 0.999)
    assert rows["price > P99.9"]["count"] == sum(1 for p in prices if p > t)
    assert all(r["threshold"] is None for k, r in rows.items() if k != "price > P99.9")
    assert rows["price < 0"]["rate"] == pytest.approx(rows["price < 0"]["count"] / n)


def test_session_size_stats(spark, root):
    sizes = P.session_sizes(raw_events(spark, root))
    vals = sorted(r[0] for r in sizes.select("events_in_session").collect())
    s = P.session_size_stats(sizes).first()
    assert s["min"] == vals[0] and s["max"] == vals[-1]
    assert s["avg"] == pytest.approx(sum(vals) / len(vals))
    for k, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
        assert rank_ok(vals, s[k], q)
    assert sum(vals) == raw_events(spark, root).count()


def test_sample_prices(spark, root, prices):
    raw = raw_events(spark, root)
    a = P.sample_prices(raw, n=1000, seed=7)
    got = [r[0] for r in a.collect()]
    assert len(got) <= 1000
    assert all(p > 0 for p in got)
    again = [r[0] for r in P.sample_prices(raw, n=1000, seed=7).collect()]
    assert sorted(got) == sorted(again)
    positives = sum(1 for p in prices if p > 0)
    f = min(1.0, 1000 / raw.count())
    mean = f * positives
    sd = math.sqrt(positives * f * (1 - f))
    assert abs(len(got) - min(mean, 1000)) <= 5 * sd + 1
    full = [r[0] for r in P.sample_prices(raw, n=10**9, seed=1).collect()]
    assert len(full) == positives


def test_outlier_flags_and_caps(spark, root):
    ev = detail_events(spark, root)
    flagged = PR.flag_price_outliers(ev)
    capped = PR.cap_prices(ev)
    vals = sorted(r[0] for r in ev.where(~F.isnan("price") & F.col("price").isNotNull()).select("price").collect())
    t = capped.agg(F.max(F.when(~F.isnan("price"), F.col("price_capped")))).first()[0]
    assert rank_ok(vals, t, 0.999)
    bad = flagged.where(
        (F.col("price_is_outlier") == 1) != (F.col("price").isNotNull() & ~F.isnan("price") & ((F.col("price") <= 0) | (F.col("price") > t)))
    )
    assert bad.count() == 0
    assert capped.where(F.col("price").isNull() & F.col("price_capped").isNotNull()).count() == 0
    assert capped.where(F.isnan("price") & ~F.isnan("price_capped")).count() == 0
    assert flagged.count() == ev.count()
