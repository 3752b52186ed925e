"""Hand-worked answers on the twelve-row log."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplens.operators import clean as C
from shoplens.operators import funnel as FN
from shoplens.operators import profile as P
from shoplens.operators import quality as Q
from shoplens.operators import rfm as RF
from shoplens.sources.schema import RAW_SCHEMA
from tests.golden import golden_raw

D = dt.date


@pytest.fixture(scope="module")
def raw(spark):
    return golden_raw(spark)


@pytest.fixture(scope="module")
def ev(raw):
    return C.clean_events(raw).cache()


def test_month_filter(raw):
    assert C.filter_month(raw, "2019-12").count() == 9


def test_clean(ev):
    assert ev.count() == 11
    assert ev.where("price_is_illegal = 1").count() == 2
    assert ev.where("dt IS NULL").count() == 0
    iso = ev.where(F.col("event_time") == "2019-12-30T00:00:01.000Z").first()
    assert iso["dt"] == D(2019, 12, 30)


def test_clean_is_idempotent(ev):
    again = C.clean_events(ev.select(*ev.columns[:9]))
    assert sorted(map(str, again.collect())) == sorted(map(str, ev.collect()))


def test_calendar_weeks(ev):
    weeks = {r["dt"]: r["week"] for r in C.calendar_columns(ev).select("dt", "week").distinct().collect()}
    assert weeks[D(2019, 12, 29)] == "2019-W52"
    assert all(w == "2020-W01" for d, w in weeks.items() if d != D(2019, 12, 29))


def test_missing_rates(raw):
    got = {r["column"]: r["missing_count"] for r in P.missing_rates(raw).collect()}
    assert got == {
        "category_code": 2, "price": 2, "brand": 1, "user_session": 1,
        "event_time": 0, "event_type": 0, "product_id": 0, "category_id": 0, "user_id": 0,
    }


def test_brand_counts_plain_and_salted(ev):
    want = {"acme": 6, "acme_pro": 2, "zed": 2, None: 1}
    assert {r["brand"]: r["cnt"] for r in P.key_counts(ev, "brand").collect()} == want
    for salts in (1, 3, 10):
        assert {r["brand"]: r["cnt"] for r in P.salted_counts(ev, "brand", salts).collect()} == want


def test_funnel_global(ev):
    got = {r["event_type"]: (r["session_count"], r["user_count"]) for r in FN.funnel_global(ev).collect()}
    assert got == {"view": (4, 3), "cart": (2, 2), "purchase": (3, 3), "remove_from_cart": (1, 1)}


def test_funnel_rates_by_session(ev):
    r = FN.funnel_rates(ev).first()
    assert (r["view_to_cart"], r["cart_to_purchase"], r["view_to_purchase"]) == (0.5, 1.5, 0.75)


def test_funnel_steps(ev):
    ordered = [r["reached"] for r in FN.funnel_steps(ev).orderBy("step_no").collect()]
    unordered = [r["reached"] for r in FN.funnel_steps(ev, ordered=False).orderBy("step_no").collect()]
    assert ordered == [4, 1, 1]
    assert unordered == [4, 2, 1]


def test_session_conversion(ev):
    r = FN.session_conversion(ev).first()
    assert (r["purchase_sessions"], r["total_sessions"]) == (3, 6)


def test_rfm_metrics(ev):
    got = {r["user_id"]: (r["recency"], r["frequency"], r["monetary"]) for r in RF.rfm_metrics(ev).collect()}
    assert got == {1: (6, 1, 10.0), 2: (6, 1, 25.5), 3: (4, 1, -5.0)}


def test_missing_dates(ev):
    got = sorted(r["dt"] for r in Q.missing_dates(ev, "2019-12-29", "2020-01-05").collect())
    assert got == [D(2019, 12, 31), D(2020, 1, 2), D(2020, 1, 3), D(2020, 1, 4)]


@pytest.mark.parametrize(
    "text,ok",
    [
        ("2020-12-05 10:15:00 UTC", True),
        ("2020-12-05T10:15:00.123Z", True),
        ("2020-02-29T23:30:00.000Z", True),
        ("2020-12-05T10:15:00.1Z", False),
        ("2020-12-05T10:15:00.1234Z", False),
        ("2020-12-05T10:15:00Z", False),
        ("2020-12-05 10:15:00 utc", False),
        ("2020-12-05 10:15:00 PST", False),
        ("2020-12-5 10:15:00 UTC", False),
        ("2020-12-05 24:00:00 UTC", False),
        ("2021-02-29 10:00:00 UTC", False),
        ("2020-12-05 10:15:60 UTC", False),
        ("2020/12/05 10:15:00", False),
        ("N/A", False),
        ("", False),
        (" 2020-12-05 10:15:00 UTC", False),
    ],
)
def test_time_text_is_read_strictly(spark, text, ok):
    from shoplens.functions.columns import parse_event_time

    got = spark.createDataFrame([(text,)], "t string").select(parse_event_time("t").alias("ts")).first()["ts"]
    assert (got is not None) == ok


def test_cart_abandonment(ev):
    got = {r["dt"]: (r["cart_sessions"], r["abandoned_sessions"]) for r in FN.cart_abandonment(ev).collect()}
    assert got == {D(2019, 12, 29): (1, 0), D(2019, 12, 30): (1, 1)}


def test_purchase_gaps(ev):
    got = {r["user_id"]: (r["gaps"], r["gap_sum"], r["gap_min"], r["gap_max"]) for r in RF.purchase_gaps(ev).collect()}
    assert got == {1: (1, 1, 1, 1), 2: (0, 0, None, None), 3: (0, 0, None, None)}


def test_rfm_frequency_can_count_every_purchase(ev):
    got = {r["user_id"]: r["frequency"] for r in RF.rfm_metrics(ev, count_all_purchases=True).collect()}
    assert got == {1: 2, 2: 1, 3: 1}


def _cells(df, cohort_col):
    return {(r[cohort_col], r["period"]): (r["retention_count"], r["cohort_size"]) for r in df.collect()}


def test_brand_spelling_audit(spark, ev):
    # A made-up directory and two made-up misspelt rows.
    directory = spark.createDataFrame([("acme",), ("zed",)], "brand string")
    extra = spark.createDataFrame(
        [("2020-01-02 00:00:00 UTC", "view", 9, 1, None, "Acme", 1.0, 9, "s9"),
         ("2020-01-02 00:00:01 UTC", "view", 9, 1, None, " zed ", 1.0, 9, "s9")], RAW_SCHEMA
    )
    rows = C.clean_events(ev.select(*ev.columns[:9]).unionByName(extra))
    got = sorted(map(tuple, C.brand_spelling_audit(rows, directory).collect()))
    assert got == [(" zed ", "zed", 1), ("Acme", "acme", 1)]


def test_copy_share_by_day(raw):
    got = {r["dt"]: (r["rows"], r["copies"]) for r in P.copy_share_by_day(C.parse_and_flag(raw)).collect()}
    assert got[D(2019, 12, 29)] == (5, 1)
    assert sum(c for _, c in got.values()) == 1
