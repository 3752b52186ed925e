"""Jobs on order lines against their check queries and a hand-worked case."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplens.operators import orders as O
from shoplens.plans import orders
from shoplens.plans.common import current_table
from tests.helpers import assert_same, data_dir, duck

LINES = "order_id long, line_no int, purchased_at timestamp, user_id long, user_session string, product_id long, quantity int, unit_price double"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [(orders.cohort_value, orders.COHORT_VALUE_SQL), (orders.order_reconciliation, orders.ORDER_RECONCILIATION_SQL)])
def test_against_check_query(spark, scale, job, sql):
    assert_same(job(spark, data_dir(scale)), duck(data_dir(scale)), sql)


def test_unmatched_rows_are_kept_apart(spark):
    days = orders.order_reconciliation(spark, data_dir("odd")).agg(F.sum(F.col("unlogged_lines") + F.col("unordered_purchases"))).first()[0]
    assert current_table(spark, "unmatched_purchases").count() == days > 0


def test_cohorts_have_a_row_for_every_month(spark):
    at = lambda month, day: dt.datetime(2020, month, day, tzinfo=dt.timezone.utc)
    rows = [(1, 1, at(10, 3), 7, "a", 1, 2, 5.0), (1, 1, at(10, 3), 7, "a", 1, 2, 5.0), (2, 1, at(12, 1), 7, "b", 1, 1, 1.5), (3, 1, at(12, 31), 8, "c", 1, 1, 4.0), (4, 1, at(9, 1), None, "d", 1, 1, 9.0)]
    got = [tuple(r)[1:] for r in O.cohort_value(spark.createDataFrame(rows, LINES)).orderBy("cohort_month", "period").collect()]
    assert got == [(0, 1, 1, 1, 2, 10.0, 10.0, 10.0), (1, 1, 0, 0, 0, 0.0, 10.0, 10.0), (2, 1, 1, 1, 1, 1.5, 11.5, 11.5), (0, 1, 1, 1, 1, 4.0, 4.0, 4.0)]
