"""Physical plans: pruning, bounded broadcasts, no Python in the hot path."""

import pytest

from shoplens.operators import clean as C
from shoplens.operators import funnel as FN
from shoplens.plans import analysis as A
from shoplens.plans.common import detail_events, parsed_events
from tests.helpers import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.001")


def test_funnel_reads_only_needed_columns(spark, root):
    p = plan(FN.funnel_daily(parsed_events(spark, root)))
    assert "ReadSchema: struct<event_time:string,event_type:string,user_id:bigint,user_session:string>" in p


def test_top_brand_filter_is_a_broadcast(spark, root):
    p = plan(FN.funnel_brand(parsed_events(spark, root), top=FN.top_brands(detail_events(spark, root))))
    assert "BroadcastHashJoin" in p and "LeftSemi" in p


def test_hot_key_counts_use_partial_aggregation(spark, root):
    p = plan(A.brand_counts(spark, root))
    assert "partial_count" in p


@pytest.mark.parametrize(
    "build",
    [
        lambda ev: FN.funnel_stats(ev),
        lambda ev: FN.funnel_steps(ev),
    ],
)
def test_no_python_udfs(spark, root, build):
    p = plan(build(detail_events(spark, root)))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_dimension_join_broadcasts_small_side(spark, root):
    ev = detail_events(spark, root)
    dim = spark.read.parquet(f"{root}/brand_directory.parquet")
    p = plan(C.enrich_with_dimension(ev, dim, "brand", ["tier"]))
    assert "BroadcastHashJoin" in p
    assert C.enrich_with_dimension(ev, dim, "brand", ["tier"]).count() == ev.count()


def test_results_do_not_depend_on_partitioning(spark, root):
    ev = detail_events(spark, root)
    a = sorted(map(tuple, FN.funnel_stats(ev.coalesce(1)).collect()), key=str)
    b = sorted(map(tuple, FN.funnel_stats(ev.repartition(7)).collect()), key=str)
    assert a == b
    x = sorted(map(tuple, A.rfm_scores(spark, root).collect()), key=str)
    assert len(x) > 0


def test_day_slice_over_raw_rows_pushes_a_time_text_range(spark, root):
    p = plan(C.filter_days(detail_events(spark, root), "2020-12-24", "2020-12-31", text_range=True))
    assert "GreaterThanOrEqual(event_time,2020-12-24)" in p and "LessThan(event_time,2021-01-01)" in p
