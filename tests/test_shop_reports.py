"""Shop reports against plain SQL over the same tables, plus ordering rules."""

import pytest

from shoplens.plans import shop_queries
from shoplens.plans.oracle_sql import load_sql, sql_names

from helpers import assert_same_rows, duck_connection

SHOP_QUERIES = [n for n in sql_names() if hasattr(shop_queries, n)]


@pytest.fixture(scope="module")
def duck(sf_small):
    return duck_connection(sf_small)


@pytest.mark.parametrize("name", SHOP_QUERIES)
def test_report_matches_sql(spark, sf_small, duck, name):
    df = getattr(shop_queries, name)(spark, sf_small)
    expected = duck.execute(load_sql(name)).fetchall()
    got = [tuple(r) for r in df.collect()]
    assert_same_rows(got, expected, df.columns)


def test_revenue_by_status_order(spark, sf_small):
    rows = shop_queries.orders_revenue_by_status(spark, sf_small).collect()
    revenues = [r.revenue for r in rows]
    non_null = [r for r in revenues if r is not None]
    assert non_null == sorted(non_null, reverse=True)
    assert revenues[: len(non_null)] == non_null


def test_monthly_trend_ascends_with_null_first(spark, sf_small):
    months = [r.month for r in shop_queries.monthly_sales_trend(spark, sf_small).collect()]
    if None in months:
        assert months[0] is None
    rest = [m for m in months if m is not None]
    assert rest == sorted(rest)


def test_positions_are_dense_and_ordered(spark, sf_small):
    rows = shop_queries.orders_sorted_by_total(spark, sf_small).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
