"""Reports over a few made-up rows, with results worked out by hand.

The rows hold a line loaded twice, missing amounts and dates, and an unknown customer.
"""

import datetime as dt
from decimal import Decimal

import pytest

from shoplens.plans import reports

JAN5, JAN20 = dt.date(2024, 1, 5), dt.date(2024, 1, 20)
FEB1, FEB10, FEB11, FEB12 = (dt.date(2024, 2, day) for day in (1, 10, 11, 12))
MAR1 = dt.date(2024, 3, 1)


def money(value):
    return None if value is None else Decimal(value)


@pytest.fixture(scope="module")
def customers(spark):
    return spark.createDataFrame(
        [(1, "N", True, JAN5), (2, "N", None, JAN20), (3, "S", False, FEB1), (4, "S", False, None)],
        "customer_id long, state string, is_premium boolean, join_date date")


@pytest.fixture(scope="module")
def orders(spark):
    rows = [(10, 1, FEB1, "100"), (11, 1, MAR1, "50"), (12, 2, FEB10, "30.01"), (13, 4, FEB11, None),
            (14, None, FEB12, "7"), (15, 9, None, "5")]
    return spark.createDataFrame(
        [(order, customer, day, "Delivered", money(total)) for order, customer, day, total in rows],
        "order_id long, customer_id long, order_date date, status string, total_amount decimal(12,2)")


@pytest.fixture(scope="module")
def products(spark):
    return spark.createDataFrame([(1, "P1", "A", 2), (2, "P2", "B", 2), (3, "P3", "A", None)],
                                 "product_id long, product_name string, category string, stock_qty int")


@pytest.fixture(scope="module")
def items(spark):
    rows = [(1, 10, 1, 2, "40", "10"), (1, 10, 1, 2, "40", "10"), (2, 10, 2, 1, "20", "0"), (3, 11, 2, 1, "45", "5"),
            (4, 12, 1, None, "30.01", None), (5, 14, None, 1, "7", "0"), (6, 15, 1, 1, "5", "15")]
    return spark.createDataFrame(
        [(*row[:4], money(row[4]), money(row[5])) for row in rows],
        "item_id long, order_id long, product_id long, quantity int, unit_price decimal(10,2), "
        "discount_pct decimal(5,2)")


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def expect(df, *rows):
    assert rows_of(df) == sorted(rows, key=str)


D = Decimal


def test_order_values_per_month(orders):
    expect(reports.average_order_value_by_month(orders), ("2024-02", 3, D("45.67")), ("2024-03", 1, D("50.00")))


def test_order_summary_lists_every_customer(customers, orders):
    expect(reports.customer_order_summary(customers, orders),
           (1, 2, D("150.00"), FEB1, MAR1), (2, 1, D("30.01"), FEB10, FEB10),
           (3, 0, None, None, None), (4, 1, None, FEB11, FEB11))


def test_two_orders_make_a_repeat_customer(orders):
    expect(reports.repeat_customer_revenue(orders),
           ("repeat", 1, 2, D("150.00"), D("150.00")), ("one_time", 3, 3, D("35.01"), D("11.67")))


def test_revenue_per_customer_attribute(customers, orders):
    expect(reports.revenue_by_state(customers, orders), ("N", 2, 3, D("180.01")), ("S", 1, 1, None))
    expect(reports.premium_customer_revenue(customers, orders),
           (True, 1, 2, D("150.00")), (None, 1, 1, D("30.01")), (False, 1, 1, None))


def test_cohorts_count_customers_once_a_month(customers, orders):
    expect(reports.join_month_cohorts(customers, orders.union(orders)),
           ("2024-01", "2024-02", 2, 2), ("2024-01", "2024-03", 2, 1))


def test_totals_that_differ_from_their_lines(orders, items):
    expect(reports.order_total_mismatches(orders, items),
           (11, D("50.00"), D("45.00"), D("5.00")), (12, D("30.01"), None, None))


def test_category_revenue_per_month(items, orders, products):
    expect(reports.category_monthly_revenue(items, orders, products),
           ("2024-02", "A", 2, D("80.00")), ("2024-02", "B", 1, D("20.00")), ("2024-03", "B", 1, D("45.00")))


def test_units_against_stock(products, items):
    expect(reports.product_units_vs_stock(products, items),
           (1, "P1", 2, 3, True), (2, "P2", 2, 2, False), (3, "P3", None, 0, None))


def test_discounts_per_category(items, products):
    expect(reports.line_discount_by_category(items, products), ("A", 3, 2, D("12.50")), ("B", 2, 1, D("5.00")))
