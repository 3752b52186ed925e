"""Long-form profile and audit reports against exact values, and the files they write."""

import glob
import math

import duckdb
import pytest
from shoplens.plans import reports as RP
from shoplens.session import shared_root
from tests.helpers import data_dir


@pytest.fixture(scope="module")
def root():
    return data_dir("odd")


@pytest.fixture(scope="module")
def con(root):
    c = duckdb.connect()
    c.execute(f"CREATE VIEW shop_events AS SELECT * FROM read_parquet('{root}/shop_events.parquet')")
    return c


def as_dict(df):
    return {(r["section"], r["item"]): r["value"] for r in df.collect()}


def prices(con):
    return [r[0] for r in con.execute("SELECT price FROM shop_events WHERE price IS NOT NULL AND NOT isnan(price) ORDER BY price").fetchall()]


def rank_ok(vals, v, q, tol=0.001):
    n = len(vals)
    lo = sum(1 for x in vals if x < v)
    hi = sum(1 for x in vals if x <= v)
    return lo - tol * n <= math.ceil(q * n) <= hi + tol * n


def test_profile_report(spark, root, con):
    got = as_dict(RP.profile_report(spark, root))
    n = con.execute("SELECT count(*) FROM shop_events").fetchone()[0]
    assert got[("rows", "row_count")] == n
    uv, ss = con.execute("SELECT count(DISTINCT user_id), count(DISTINCT user_session) FROM shop_events").fetchone()
    assert abs(got[("distinct", "user_id")] - uv) <= 0.05 * uv
    assert abs(got[("distinct", "user_session")] - ss) <= 0.05 * ss
    types = con.execute("SELECT event_type, count(*) FROM shop_events GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10").fetchall()
    assert {(k[1]): v for k, v in got.items() if k[0] == "event_type"} == {t: float(c) for t, c in types}
    miss_price = con.execute("SELECT count(*) FILTER (WHERE price IS NULL OR isnan(price)) FROM shop_events").fetchone()[0]
    assert got[("missing", "price")] == pytest.approx(miss_price / n)
    assert len([k for k in got if k[0] == "missing"]) == 9
    vals = prices(con)
    for item, q in (("p01", 0.01), ("p50", 0.5), ("p99", 0.99), ("p999", 0.999)):
        assert rank_ok(vals, got[("price_quantile", item)], q)
    local_root = shared_root(spark).removeprefix("file:")
    written = glob.glob(f"{local_root}/profile_report-*/")
    assert written
    latest = sorted(written)[-1]
    csv = glob.glob(f"{latest}/missing_rates_csv/*.csv")[0]
    assert open(csv, encoding="utf-8").read().startswith("\ufeffcolumn,")
    assert glob.glob(f"{latest}/session_size_stats_json/*.json")


def test_quality_report(spark, root, con):
    got = as_dict(RP.quality_report(spark, root))
    n = con.execute("SELECT count(*) FROM shop_events").fetchone()[0]
    t = got[("threshold", "p999")]
    assert rank_ok(prices(con), t, 0.999)
    above = con.execute(f"SELECT count(*) FROM shop_events WHERE price > {t!r} AND NOT isnan(price)").fetchone()[0]
    assert got[("rule_count", "price > P99.9")] == above
    neg = con.execute("SELECT count(*) FROM shop_events WHERE price < 0").fetchone()[0]
    assert got[("rule_count", "price < 0")] == neg
    assert got[("rule_rate", "price < 0")] == pytest.approx(neg / n)
    top = con.execute(
        "SELECT brand, count(*) FROM shop_events GROUP BY brand ORDER BY 2 DESC, brand ASC NULLS LAST LIMIT 10"
    ).fetchall()
    assert {k[1]: v for k, v in got.items() if k[0] == "brand_share"} == pytest.approx({b: c / n for b, c in top})
