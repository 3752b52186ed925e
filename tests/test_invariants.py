"""Laws that hold whatever the data: skewed keys, empty input, row accounting."""

import pytest
from pyspark.sql import functions as F

from shoplens.operators import clean as C
from shoplens.operators import funnel as FN
from shoplens.operators import profile as P
from shoplens.sources.schema import RAW_SCHEMA
from shoplens.plans.common import detail_events, raw_events
from tests.helpers import data_dir


def test_salted_counts_equal_plain_with_a_hot_brand(spark):
    # Made-up log where one brand holds 90% of rows, plus tricky brand spellings.
    brands = ["hot"] * 900 + ["a_b"] * 40 + ["A_b"] * 30 + ["a_b "] * 20 + [None] * 10
    rows = [(f"2020-12-01 00:00:{i % 60:02d} UTC", "view", i, 1, None, b, 1.0, i % 17, f"s{i % 13}") for i, b in enumerate(brands)]
    ev = C.clean_events(spark.createDataFrame(rows, RAW_SCHEMA))
    plain = sorted(map(tuple, P.key_counts(ev, "brand").collect()), key=str)
    for salts in (2, 10, 64):
        assert sorted(map(tuple, P.salted_counts(ev, "brand", salts).collect()), key=str) == plain
    assert dict(plain)["hot"] == 900 and dict(plain)["a_b"] == 40


@pytest.fixture(scope="module")
def sample(spark):
    root = data_dir("odd")
    return raw_events(spark, root), detail_events(spark, root)


def test_row_accounting(sample):
    raw, ev = sample
    n = raw.count()
    assert P.event_type_counts(raw).agg(F.sum("cnt")).first()[0] == n
    assert P.session_sizes(raw).agg(F.sum("events_in_session")).first()[0] == n
    assert P.key_counts(ev, "brand").agg(F.sum("cnt")).first()[0] == ev.count()
    pos = raw.where(~F.isnan("price") & (F.col("price") > 0)).count()
    assert P.price_histogram(raw).agg(F.sum("cnt")).first()[0] == pos


def test_funnel_steps_never_rise(sample):
    _, ev = sample
    reached = [r["reached"] for r in FN.funnel_steps(ev).orderBy("step_no").collect()]
    assert reached == sorted(reached, reverse=True) and len(reached) == 3


def test_cleaning_is_idempotent(sample):
    _, ev = sample
    again = C.clean_events(ev.select(*ev.columns[:9]))
    assert again.exceptAll(ev).count() == 0 and ev.exceptAll(again).count() == 0


def test_dedup_by_instant_law(sample):
    _, ev = sample
    out = C.dedup_by_instant(ev)
    keys = ["event_timestamp", "event_type", "product_id", "category_id", "category_code", "brand", "price", "user_id", "user_session"]
    timed = out.where(F.col("event_timestamp").isNotNull())
    assert timed.count() == timed.dropDuplicates(keys).count()
    assert out.where(F.col("event_timestamp").isNull()).count() == ev.where(F.col("event_timestamp").isNull()).count()


def test_funnel_steps_with_a_hot_session(spark):
    # Made-up log: one session holds most cart and purchase rows.
    rows = []
    for i in range(400):
        rows.append((f"2020-12-01 00:{i // 60:02d}:{i % 60:02d} UTC", "cart", i, 1, None, "b", 1.0, 1, "hot"))
    for i in range(200):
        rows.append((f"2020-12-01 01:{i // 60:02d}:{i % 60:02d} UTC", "purchase", i, 1, None, "b", 1.0, 1, "hot"))
    rows.append(("2020-12-01 00:03:30 UTC", "view", 1, 1, None, "b", 1.0, 1, "hot"))
    for s in range(30):
        rows.append(("2020-12-01 02:00:00 UTC", "view", s, 1, None, "b", 1.0, s, f"s{s}"))
        if s % 2:
            rows.append(("2020-12-01 02:00:01 UTC", "cart", s, 1, None, "b", 1.0, s, f"s{s}"))
        if s % 4 == 1:
            rows.append(("2020-12-01 01:59:59 UTC", "purchase", s, 1, None, "b", 1.0, s, f"s{s}"))
        if s % 4 == 3:
            rows.append(("2020-12-01 02:00:02 UTC", "purchase", s, 1, None, "b", 1.0, s, f"s{s}"))
    ev = C.clean_events(spark.createDataFrame(rows, RAW_SCHEMA))
    reached = [r["reached"] for r in FN.funnel_steps(ev).orderBy("step_no").collect()]
    # Views: hot + 30. Carts after the view: hot + 15 odd sessions. Purchases after
    # the cart: hot + the 7 sessions with s % 4 == 3 (3, 7, ..., 27).
    assert reached == [31, 16, 8]
    carts = ev.where(F.col("event_type") == "cart").select("user_session", "event_timestamp")
    assert [r[0] for r in FN._hot_keys(carts, "user_session", 8).collect()] == ["hot"]
