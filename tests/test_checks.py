"""Every pre-release check passes on clean input and fails on the fault it guards against."""

from pyspark.sql import functions as F

from shoplens.operators import clean as C
from shoplens.operators import quality as Q
from shoplens.sources.schema import RAW_SCHEMA
from tests.golden import golden_raw

# A made-up log with one fault per check.
FAULTY = [
    ("2020-12-01 10:00:00 UTC", "view", 1, 1, None, "b", 5.0, None, "s1"),           # NULL user
    (None, "view", 1, 1, None, "b", 5.0, 2, "s2"),                                    # NULL time
    ("2020-12-01 10:00:00 UTC", None, 1, 1, None, "b", 5.0, 3, "s3"),                 # NULL type
    ("2020-12-01 10:00:00 UTC", "wishlist", 1, 1, None, "b", 5.0, 4, "s4"),           # unknown type
    ("2020/12/01 10:00:00", "view", 1, 1, None, "b", 5.0, 5, "s5"),                   # unparsed time
    ("1970-01-01 00:00:00 UTC", "view", 1, 1, None, "b", 5.0, 6, "s6"),               # out of range
    ("2020-12-02 10:00:00 UTC", "view", 1, 1, None, "b", 5.0, 8, "s8"),               # one viewer,
    ("2020-12-02 10:01:00 UTC", "cart", 1, 1, None, "b", 5.0, 8, "s8"),               # two carters:
    ("2020-12-02 11:00:00 UTC", "cart", 1, 1, None, "b", 5.0, 9, "s9"),               # view_to_cart = 2
]


def observed(df):
    return {r["check_name"]: (r["observed"], r["passed"]) for r in df.collect()}


def test_detail_checks_fail_on_each_fault(spark):
    ev = C.clean_events(spark.createDataFrame(FAULTY, RAW_SCHEMA))
    # A negative price that escaped flagging.
    ev = ev.unionByName(ev.limit(1).withColumn("price", F.lit(-1.0)).withColumn("price_is_illegal", F.lit(0)))
    got = observed(Q.detail_checks(ev))
    for name in ("null_user_id", "null_event_time", "null_event_type", "unknown_event_type",
                 "unflagged_negative_price", "unparsed_event_time", "dt_out_of_range"):
        assert got[name][0] > 0 and got[name][1] is False, name


def test_detail_checks_pass_on_clean_rows(spark):
    ev = C.clean_events(golden_raw(spark)).where(F.col("user_id").isNotNull())
    got = observed(Q.detail_checks(ev, "2019-12-01", "2020-01-31"))
    assert all(passed for _, passed in got.values())


def test_metric_checks_fail_and_pass(spark):
    bad = C.clean_events(spark.createDataFrame(FAULTY, RAW_SCHEMA))
    got = observed(Q.metric_checks(bad))
    assert got["conversion_rate_in_range"] == (1.0, False)
    assert got["uv_not_above_pv"][1] is False
    good = observed(Q.metric_checks(C.clean_events(golden_raw(spark))))
    assert good["uv_not_above_pv"][1] is True and good["buyers_not_above_users"][1] is True


def test_reconcile_fails_with_many_copies(spark):
    raw = golden_raw(spark)
    got = observed(Q.reconcile_row_counts(raw, C.clean_events(raw)))
    assert got["row_count_reconciled"] == (1 / 12, False)
    assert observed(Q.reconcile_row_counts(raw, raw))["row_count_reconciled"] == (0.0, True)
