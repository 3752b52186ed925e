"""Nightly loads, checked releases, erasure, arrival figures and forecasts."""

import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from shoplens.operators import arrivals, crawlers, demand, quality
from shoplens.operators.clean import clean_events
from shoplens.plans import orders, upkeep
from shoplens.sources.files import partitioned_sink, read_table
from shoplens.sources.versions import read_current
from tests.golden import golden_raw
from tests.helpers import assert_same, data_dir, duck


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_day_completeness_against_check_query(spark, scale):
    assert_same(upkeep.day_completeness(spark, data_dir(scale)), duck(data_dir(scale)), upkeep.DAY_COMPLETENESS_SQL)


def test_a_user_counts_from_the_first_arrival(spark):
    day, nan = dt.date(2021, 1, 5), float("nan")
    made_up = [(day, "view", 1, 1.0, 2), (day, "purchase", 1, 4.5, 1), (day, "purchase", None, nan, None), (day, "view", 2, 1.0, 40), (day, "purchase", 3, None, -1)]
    ev = spark.createDataFrame(made_up, "dt date, event_type string, user_id long, price double, late int").withColumn("arrived_on", F.date_add("dt", F.col("late")))
    got = [tuple(r)[1:] for r in arrivals.day_completeness(ev, last=3).orderBy("days_after").collect()]
    assert got == [(0, 2, 0, 1, 1, 0.0, 0.4), (1, 3, 0, 2, 2, 4.5, 0.6), (2, 4, 1, 2, 2, 4.5, 0.8), (3, 4, 1, 2, 2, 4.5, 0.8)]


def summaries(spark, folder):
    names = ("detail", *upkeep.DAILY_TABLES)
    tables = [spark.read.parquet(f"{folder}/{name}") for name in names] + [read_current(spark, f"{folder}/retention", "user_retention")]
    return [rows(t.select(sorted(t.columns))) for t in tables]


def test_loads_equal_tables_made_anew_also_after_a_stop(spark, tmp_path, monkeypatch):
    ev = clean_events(golden_raw(spark)).cache()
    # The first day of user 1 comes last, and moves them to an earlier cohort.
    late = (F.col("dt") == "2019-12-29") & (F.col("user_id") == 1)
    untimed = spark.createDataFrame([("N/A", "view", 1, 10, None, None, 1.0, 9, "s9")], golden_raw(spark).schema)  # made up
    delivered = ev.where(late).unionByName(clean_events(untimed))
    live, anew = str(tmp_path / "live"), str(tmp_path / "anew")
    upkeep.start_summaries(ev.where(~late), live)
    upkeep.start_summaries(ev.unionByName(clean_events(untimed)), anew)
    with monkeypatch.context() as patched:
        patched.setattr(upkeep, "_publish_retention", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            upkeep.load_deliveries(delivered, live, dt.date(2020, 1, 6))
    for _ in range(2):  # the second time, nothing is new
        log = upkeep.load_deliveries(delivered, live, dt.date(2020, 1, 6)).first()
        assert tuple(log)[1:5] == (4, 3, 2, 12)
        assert summaries(spark, live) == summaries(spark, anew)
    nothing = upkeep.load_deliveries(ev.limit(0), live, dt.date(2020, 1, 7)).first()
    assert tuple(nothing)[1:5] == (0, 0, 0, 12)


def test_release_checks_compute_no_daily_rates(spark, monkeypatch):
    monkeypatch.setattr(quality, "daily_conversion_rates", lambda *_: pytest.fail("a release is not judged by daily rates"))
    ev = clean_events(golden_raw(spark))
    assert upkeep.failed_release_checks(ev.where("event_type = 'view'")) == []
    assert upkeep.failed_release_checks(ev.where("event_type = 'purchase'")) == ["uv_not_above_pv"]


def files_holding(folder, user):
    found = []
    for at, _, names in os.walk(folder):
        for path in (os.path.join(at, n) for n in names if n.endswith(".parquet")):
            if duckdb.execute("SELECT count(*) FROM read_parquet(?) WHERE user_id = ?", [path, user]).fetchone()[0]:
                found.append(path)
    return found


def test_forecast_sees_only_the_past_and_beats_the_plain_mean(spark):
    root = data_dir("sf0.1")
    lines, catalog = read_table(spark, root, "order_lines"), read_table(spark, root, "product_catalog")
    got = orders.demand_forecast(spark, root).toPandas()
    assert len(got) == catalog.select("category_id").distinct().count() * 28 and (got.forecast >= 0).all()
    sold = demand.category_units(lines, catalog).where("dt BETWEEN '2020-12-07' AND '2021-01-03'").groupBy("category_id").agg((F.sum("quantity") / 28).alias("mean")).toPandas()
    plain = got.merge(sold, "left", "category_id")["mean"].fillna(0)
    assert (got.forecast - got.units).abs().sum() < (plain - got.units).abs().sum()
    assert got.units.sum() / 2 < got.forecast.sum() < got.units.sum() * 2
    changed = lines.where("purchased_at < '2021-01-04'").unionByName(lines.where("purchased_at >= '2021-01-04'").withColumn("quantity", F.lit(500)))
    after = demand.demand_forecast(changed, catalog, "2021-01-04").toPandas()
    key = ["category_id", "dt"]
    assert got.sort_values(key).forecast.round(9).tolist() == after.sort_values(key).forecast.round(9).tolist()
    empty = demand.demand_forecast(lines.limit(0), catalog, "2021-01-04").agg(F.count("forecast"), F.max("forecast")).first()
    assert tuple(empty) == (len(got), 0.0)


def test_busy_shoppers_are_not_crawlers(spark):
    # Made-up sessions: 2,000 short ones, a long one with a purchase, and a long one of views.
    shoppers = spark.range(2000).selectExpr("id AS user_id", "concat('s', id) AS user_session", "'view' AS event_type")
    long = spark.range(500).selectExpr("explode(array(-1L, -2L)) AS user_id", "concat('long', user_id) AS user_session", "if(id = 9 AND user_id = -1, 'purchase', 'view') AS event_type")
    nobody = spark.range(900).selectExpr("NULL AS user_id", "'none' AS user_session", "'view' AS event_type")
    ev = shoppers.union(long).union(nobody)
    assert [r.user_id for r in crawlers.crawled_sessions(ev, quantile=0.99).collect()] == [-2]
    assert crawlers.without_crawlers(ev, crawlers.crawled_sessions(ev, quantile=0.99)).count() == 3400
    assert crawlers.crawled_sessions(ev.limit(0)).count() == 0
