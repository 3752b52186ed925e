"""How often whole rows are exchanged between tasks, and that fewer exchanges give the same rows."""

import re

import pytest
from pyspark.sql import functions as F

from shoplens.operators import clean as C
from shoplens.operators.arrivals import arrived_events
from shoplens.operators.prices import cap_prices, flag_price_outliers
from shoplens.plans import analysis, detail
from shoplens.plans.common import detail_events, raw_events
from tests.golden import golden_raw


def rows(df):
    return sorted(map(str, df.collect()))


def exchanges(df) -> int:
    """Exchanges that run, once reused ones are left out."""
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    return len(re.findall(r"(?<!Reused)Exchange (?:hash|range)partitioning", final))


@pytest.fixture
def raw(spark):
    made_up = [("N/A", "view", None, 1, "a", None, 1.0, 1, "s"), ("N/A", "view", 1, None, None, "a", 1.0, 1, "s")] * 2
    return golden_raw(spark).unionByName(spark.createDataFrame(made_up, golden_raw(spark).schema))


@pytest.mark.parametrize("arrange", [C.clean_events_by_day, lambda raw: C.clean_events_by(raw, "dt", "brand")])
def test_arranged_rows_are_the_detail_rows(raw, arrange):
    assert rows(arrange(raw)) == rows(C.clean_events(raw))
    assert exchanges(arrange(raw)) == 1


def test_new_events_are_found_in_one_exchange(raw):
    stored = C.parse_and_flag(raw.where("event_type = 'view'"))
    new = C.new_events_by_day(raw, stored)
    assert rows(new) == rows(C.clean_events(raw).where("event_type IS DISTINCT FROM 'view'")) and new.count() > 0
    assert exchanges(new) == 1


def test_arrivals_are_found_in_the_exchange_of_the_rows(spark, raw):
    # Made-up receipts: events received twice, one with neither time nor user, and one of an event that is not in the log.
    sent = raw.select("event_time", "event_type", "user_id").where("event_type = 'view'")
    times = F.explode(F.array(*[F.lit(t).cast("timestamp") for t in ("2020-02-02 10:00:00", "2020-02-01 23:59:59")])).alias("received_at")
    unknown = spark.createDataFrame([(None, "view", None), ("2020-01-01 00:00:00 UTC", "view", 404)], sent.schema)
    got = arrived_events(raw, sent.unionByName(unknown).select("*", times))
    day = F.when(F.col("event_type") == "view", F.lit("2020-02-01").cast("date"))
    assert rows(got) == rows(C.clean_events(raw).withColumn("arrived_on", day))
    assert exchanges(got) == 1


def test_prices_of_distinct_rows(raw):
    assert rows(C.distinct_event_prices(raw)) == rows(C.clean_events(raw).select("price"))


@pytest.mark.parametrize("change", [cap_prices, flag_price_outliers])
def test_price_limit_shares_the_exchange_of_the_rows(spark, root01, change):
    df = change(detail_events(spark, root01))
    df.collect()
    assert "ReusedExchange" in df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job, module, name",
    [
        (analysis.product_daily_stats, C, "clean_events_by"),
        (detail.drop_invalid_prices, C, "distinct_event_prices"),
    ],
)
def test_jobs_start_from_arranged_rows(spark, root01, monkeypatch, job, module, name):
    used, real = [], getattr(module, name)
    monkeypatch.setattr(module, name, lambda *a: used.append(name) or real(*a))
    assert job(spark, root01).limit(1).count() == 1 and used
