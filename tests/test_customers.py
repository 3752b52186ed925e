"""Recommendations, price periods, journeys, segment moves, propensity and date ranges on small made-up logs."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from shoplens.operators import products, propensity, ranges, recommend, rfm
from shoplens.operators.clean import clean_events
from shoplens.sources.schema import RAW_SCHEMA

DAY = dt.date(2020, 11, 1)


def log(spark, rows):
    """Detail rows from ``(day number, type, product, price, user, session)``."""
    times = [f"{DAY + dt.timedelta(days=d)} {k % 24:02d}:{k // 24 % 60:02d}:{k // 1440 % 60:02d} UTC" for k, (d, *_) in enumerate(rows)]
    return clean_events(spark.createDataFrame([(t, kind, p, None, None, f"b{(p or 0) % 3}", price, user, s) for t, (_, kind, p, price, user, s) in zip(times, rows)], RAW_SCHEMA))


@pytest.mark.parametrize("wide_buyers, wide_products, block", [(8, 1000, 200), (2, 20, 7), (0, 1, 3), (3, 1, 200)])
def test_also_bought_with_a_buyer_of_everything(spark, monkeypatch, wide_buyers, wide_products, block):
    monkeypatch.setattr(recommend, "BLOCK_PRODUCTS", block)
    pick = random.Random(2)
    owned = {(1, p) for p in range(60)} | {(2, p) for p in range(0, 60, 2)} | {(3, 7)} | {(u, pick.randrange(60)) for u in range(4, 40) for _ in range(4)}
    rows = [(1, "purchase", p, 1.0, u, "s") for u, p in sorted(owned)] * 2 + [(1, "view", 61, 1.0, 1, "s"), (1, "purchase", None, 1.0, 1, "s"), (1, "purchase", 5, 1.0, None, "s")]
    got = recommend.also_bought(log(spark, rows), 10, wide_buyers, wide_products).collect()
    buyers = {p: {u for u, q in owned if q == p} for p in range(60)}
    want = set()
    for p in buyers:
        others = sorted((-len(buyers[p] & buyers[q]), len(buyers[q]), q) for q in buyers if q != p and buyers[p] & buyers[q])
        want |= {(p, r, q, -n) for r, (n, _, q) in enumerate(others[:10], 1)}
    assert {(r.product_id, r.rank, r.other_product_id, r.common_buyers) for r in got} == want
    for r in got[:50]:
        share = r.common_buyers / len(buyers[r.product_id])
        assert r.share == pytest.approx(share)
        assert r.lift == pytest.approx(share / (len(buyers[r.other_product_id]) / len({u for u, _ in owned})))


def test_price_periods(spark):
    prices = {0: [5, 5, 6], 1: [6, 5], 2: [7], 5: [7, 7], 6: [0, -1], 8: [5], 9: [float("nan"), None, 5]}
    rows = [(d, "view", 1, None if p is None else float(p), k, "s") for d, ps in prices.items() for k, p in enumerate(ps)]
    got = products.price_history(log(spark, rows + [(0, "view", None, 3.0, 1, "s")])).orderBy("valid_from").collect()
    day = lambda n: DAY + dt.timedelta(days=n)
    # Day 1 is a tie, which the lower price wins.
    assert [tuple(r)[1:] for r in got] == [(day(0), day(1), 5.0, 2), (day(2), day(7), 7.0, 2), (day(8), None, 5.0, 2)]


def test_later_rows_do_not_change_a_journey(spark):
    rows = [(0, "view", 1, 1.0, 1, "a"), (1, "view", 1, 1.0, 1, "b"), (2, "cart", 1, 1.0, 1, None), (3, "purchase", 1, 1.0, 1, "b"), (4, "purchase", 2, 1.0, 1, "b")]
    later = [(5, "view", 1, 1.0, 1, "c"), (6, "purchase", 1, 1.0, 1, "c"), (7, "cart", 2, 1.0, 1, "c"), (8, "view", 3, 1.0, 1, "c")]
    short, long = (sorted(products.purchase_journeys(log(spark, x)).collect()) for x in (rows, rows + later))
    assert short == long
    assert [(r.product_id, r.views, r.view_sessions, r.carted) for r in long] == [(1, 2, 2, True), (2, 0, 0, False)]
    assert long[0].seconds_to_purchase == 3 * 86400 + 3 * 3600 and long[1].seconds_to_purchase is None


def random_log(seed, users, days):
    pick = random.Random(seed)
    rows = []
    for user in range(users):
        eager = pick.random() ** 3
        for d in range(days):
            if pick.random() < eager:
                rows += [(d, "view", pick.randrange(9), 2.0, user, f"{user}-{d}")] * pick.randrange(1, 3)
                if pick.random() < eager / 2:
                    rows.append((d, "purchase", pick.randrange(9), pick.choice([1.5, 20.0, None]), user, pick.choice([f"{user}-{d}", None])))
    return rows


def test_snapshots_equal_the_mart_of_each_cut_off_log(spark):
    ev = log(spark, random_log(3, 60, 40) + [(3, "purchase", 1, 2.0, None, "s")]).cache()
    dates = ["2020-10-01", "2020-11-10", "2020-11-25", "2020-12-31"]  # nobody had bought by the first
    got = {r.user_id: r.segments for r in rfm.segments_at(ev, dates).collect()}
    for k, day in enumerate(dates):
        mart = {r.user_id: r.rfm_segment for r in rfm.rfm_mart(ev.where(F.col("dt") <= day)).collect()}
        assert {u: s[k] for u, s in got.items() if s[k]} == mart
    moves = rfm.segment_migration(ev, dates).collect()
    assert sum(r.buyers for r in moves if str(r.snapshot) == dates[-1]) == len(got)
    assert sum(r.share for r in moves if str(r.snapshot) == dates[-1] and r.from_segment is None) == pytest.approx(1)


def test_later_rows_change_no_score(spark):
    rows = random_log(5, 150, 90)
    cutoff = DAY + dt.timedelta(days=60)
    whole = {r.user_id: r for r in propensity.purchase_propensity(log(spark, rows), cutoff).collect()}
    before = {r.user_id: r for r in propensity.purchase_propensity(log(spark, [r for r in rows if r[0] < 60]), cutoff).collect()}
    assert {u: r.score for u, r in whole.items()} == pytest.approx({u: r.score for u, r in before.items()}, abs=1e-7)
    assert set(whole) == {r[4] for r in rows if r[0] < 60} and not any(r.bought for r in before.values())
    bought, rest = ([r.score for r in whole.values() if r.bought == b] for b in (1, 0))
    assert bought and rest and sum(bought) / len(bought) > 1.5 * sum(rest) / len(rest)


def test_without_earlier_purchases_all_get_the_same_score(spark):
    got = propensity.purchase_propensity(log(spark, [(0, "view", 1, 1.0, 1, "s"), (70, "purchase", 1, 1.0, 1, "s")]), DAY + dt.timedelta(days=60)).collect()
    assert [tuple(r) for r in got] == [(1, 0.0, 1)]


def test_any_range_of_days(spark):
    rows = random_log(7, 80, 30) + [(2, "purchase", 1, float("nan"), 5, None)]
    ev = log(spark, rows).cache()
    day = lambda n: DAY + dt.timedelta(days=n)
    asked = [(day(0), day(29)), (day(3), day(3)), (day(3), day(11)), (day(10), day(20)), (day(50), day(60))]
    got = {(r.level, r.brand, r.start_dt, r.end_dt): r for r in ranges.range_metrics(ranges.daily_sketches(ev), ranges.daily_buyers(ev), asked).collect()}
    seen = 0
    for a, b in asked:
        for level, keys in (("all", []), ("brand", ["brand"])):
            exact = ev.where(F.col("dt").between(a, b)).groupBy(*keys).agg(
                F.count_if(F.col("event_type") == "view").alias("pv"), F.count_distinct("user_id").alias("uv"), F.count_distinct("user_session").alias("sessions"),
                F.count_distinct(F.when(F.col("event_type") == "purchase", F.col("user_id"))).alias("buyers"), F.count("*").alias("n"),
            )
            for r in exact.where("n > 0").collect():
                mine = got[level, r.brand if keys else None, a, b]
                assert (mine.pv, mine.buyers) == (r.pv, r.buyers)
                assert mine.uv == pytest.approx(r.uv, rel=0.05) and mine.sessions == pytest.approx(r.sessions, rel=0.05)
                seen += 1
    assert seen == len(got) > 12
