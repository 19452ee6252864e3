"""Reports on a small shop whose results are known by hand.

The rows are made up for the tests, except the ids, categories, prices,
dates, statuses, totals and line quantities that decide the results.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoplens.operators import quality
from shoplens.plans import checks, reports

D = Decimal


@pytest.fixture(scope="module")
def shop(spark):
    states = {101: "Maharashtra", 107: "Maharashtra"}
    customers = spark.createDataFrame(
        [(cid, f"First{cid}", f"Last{cid}", f"c{cid}@example.test", "Town",
          states.get(cid, "Karnataka"), dt.date(2024, 1 + cid % 12, 5), cid % 2 == 0)
         for cid in range(101, 109)],
        "customer_id bigint, first_name string, last_name string, email string, city string, "
        "state string, join_date date, is_premium boolean")
    prices = {201: ("Electronics", "1499"), 202: ("Clothing", "799"),
              203: ("Electronics", "2999"), 204: ("Clothing", "4599"),
              205: ("Electronics", "3499"), 206: ("Home", "1299"),
              207: ("Electronics", "899"), 208: ("Home", "599")}
    products = spark.createDataFrame(
        [(pid, f"P{pid}", cat, "Brand", D(price), 10) for pid, (cat, price) in prices.items()],
        "product_id bigint, product_name string, category string, brand string, "
        "unit_price decimal(10,2), stock_qty int")
    orders = spark.createDataFrame(
        [(1001, 101, dt.date(2024, 8, 1), "Delivered", D("4498")),
         (1002, 102, dt.date(2024, 8, 3), "Delivered", D("799")),
         (1003, 103, dt.date(2024, 8, 5), "Shipped", D("7498")),
         (1004, 101, dt.date(2024, 8, 10), "Delivered", D("3499")),
         (1005, 104, dt.date(2024, 8, 12), "Cancelled", D("2999")),
         (1006, 105, dt.date(2024, 8, 15), "Delivered", D("5898")),
         (1007, 106, dt.date(2024, 8, 18), "Pending", D("1299")),
         (1008, 103, dt.date(2024, 8, 20), "Delivered", D("899")),
         (1009, 107, dt.date(2024, 8, 25), "Shipped", D("6098")),
         (1010, 108, dt.date(2024, 8, 28), "Delivered", D("1598"))],
        "order_id bigint, customer_id bigint, order_date date, status string, "
        "total_amount decimal(12,2)")
    lines = [(1001, 201, 2, 0), (1001, 207, 1, 10), (1002, 202, 1, 0), (1003, 203, 1, 0),
             (1003, 204, 1, 5), (1004, 205, 1, 0), (1005, 203, 1, 0), (1006, 201, 1, 10),
             (1006, 204, 1, 5), (1007, 206, 1, 0), (1008, 207, 1, 0), (1009, 205, 1, 0),
             (1009, 208, 2, 15), (1010, 206, 1, 0), (1010, 208, 1, 0)]
    items = spark.createDataFrame(
        [(5001 + i, o, p, q, D(prices[p][1]), D(d)) for i, (o, p, q, d) in enumerate(lines)],
        "item_id bigint, order_id bigint, product_id bigint, quantity int, "
        "unit_price decimal(10,2), discount_pct decimal(5,2)")
    return customers, products, orders, items


def ids(df, col):
    return sorted(r[col] for r in df.collect())


def test_counts_and_filters(shop):
    customers, products, orders, items = shop
    counts = {r.table_name: r.row_count for r in reports.row_counts(
        {"customers": customers, "products": products, "orders": orders, "items": items}).collect()}
    assert counts == {"customers": 8, "products": 8, "orders": 10, "items": 15}
    assert ids(reports.orders_with_status(orders), "order_id") == [1001, 1002, 1004, 1006, 1008, 1010]
    assert sorted(r.product_name for r in
                  reports.products_in_category_above(products, "Electronics", 2000).collect()) \
        == ["P203", "P205"]
    joined = reports.customers_in_state_joined_between(customers, "Maharashtra", "2024-01-01",
                                                       "2024-12-31")
    assert sorted(r.first_name for r in joined.collect()) == ["First101", "First107"]
    assert ids(reports.orders_between_excluding(orders, "2024-08-10", "2024-08-25"),
               "order_id") == [1004, 1006, 1007, 1008, 1009]


def test_aggregates(shop):
    _, products, orders, _ = shop
    assert reports.count_with_status(orders).first()[0] == 6
    assert reports.revenue_with_status(orders).first()[0] == D("17191.00")
    assert {r.category: r.avg_price for r in reports.avg_price_by_category(products).collect()} \
        == {"Clothing": D("2699.00"), "Electronics": D("2224.00"), "Home": D("949.00")}
    assert [(r.status, r.total_orders, r.revenue) for r in
            reports.revenue_by_status(orders).collect()] == [
        ("Delivered", 6, D("17191.00")), ("Shipped", 2, D("13596.00")),
        ("Cancelled", 1, D("2999.00")), ("Pending", 1, D("1299.00"))]
    assert {r.category: (r.highest_price, r.lowest_price)
            for r in reports.price_range_by_category(products).collect()} == {
        "Clothing": (D("4599.00"), D("799.00")), "Electronics": (D("3499.00"), D("899.00")),
        "Home": (D("1299.00"), D("599.00"))}
    assert {r.category: r.avg_price for r in
            reports.categories_avg_price_above(products, 2000).collect()} == {
        "Clothing": D("2699.00"), "Electronics": D("2224.00")}
    assert [(r.month, r.total_sales) for r in reports.monthly_sales(orders).collect()] == [
        ("2024-08", D("35085.00"))]


def test_joins_and_top_k(shop):
    customers, products, orders, items = shop
    assert reports.orders_with_customers(orders, customers).count() == 10
    assert reports.customers_with_orders(customers, orders).count() == 10
    assert reports.order_line_details(orders, items, products).count() == 15
    assert [(r.customer_id, r.total_spending) for r in
            reports.top_customers(customers, orders).collect()] == [
        (103, D("8397.00")), (101, D("7997.00")), (107, D("6098.00")), (105, D("5898.00")),
        (104, D("2999.00"))]
    assert [(r.product_name, r.units_sold) for r in reports.top_products(items, products).collect()] \
        == [("P201", 3), ("P208", 3), ("P203", 2), ("P204", 2), ("P205", 2)]


def test_checks_find_nothing_on_clean_rows(shop):
    customers, products, orders, items = shop
    assert reports.orphan_orders(orders, customers).count() == 0
    assert checks.duplicate_emails_of(customers).count() == 0
    assert checks.nonpositive_prices_of(products).count() == 0
    assert checks.duplicate_item_ids_of(items).count() == 0
    assert checks.orders_missing_customer_of(orders, customers).count() == 0
    assert checks.items_missing_parent(items, orders, products).count() == 0


def test_edge_cases(spark, shop):
    customers, products, orders, items = shop
    more = spark.createDataFrame(
        [(109, "New", "Person", "c109@example.test", "Town", "Goa", dt.date(2024, 3, 1), False)],
        customers.schema)
    with_new = customers.unionByName(more)
    assert reports.customers_with_orders(with_new, orders).count() == 11
    assert reports.customers_with_orders(with_new, orders).where(
        F.col("order_id").isNull()).count() == 1
    assert reports.orders_with_customers(orders, with_new).count() == 10
    stray = spark.createDataFrame(
        [(1011, 999, dt.date(2024, 8, 12), "Delivered", D("10")),
         (1012, None, dt.date(2024, 8, 12), None, D("10"))], orders.schema)
    dirty = orders.unionByName(stray)
    assert ids(reports.orphan_orders(dirty, customers), "order_id") == [1011, 1012]
    assert ids(checks.orders_missing_customer_of(dirty, customers), "order_id") == [1011]
    assert reports.orders_with_customers(dirty, customers).count() == 10
    assert 1012 not in ids(reports.orders_between_excluding(dirty, "2024-08-10", "2024-08-25"),
                           "order_id")
    assert None in [r.status for r in reports.revenue_by_status(dirty).collect()]
    tied = products.unionByName(spark.createDataFrame(
        [(301, "X1", "Garden", "B", D("2000.00"), 1), (302, "X2", "Garden", "B", D("2000.00"), 1),
         (303, "X3", "Garden", "B", D("2000.01"), 1)], products.schema))
    assert {r.category: r.avg_price for r in
            reports.categories_avg_price_above(tied, 2000).collect()}["Garden"] == D("2000.00")
    renamed = products.withColumn(
        "product_name", F.when(F.col("product_id") == 208, "P201").otherwise(F.col("product_name")))
    assert reports.top_products(items, renamed).first() == ("P201", 6)
    twins = customers.withColumn(
        "email", F.when(F.col("customer_id").isin(101, 102), "same@example.test")
        .otherwise(F.col("email")))
    assert [r.email for r in checks.duplicate_emails_of(twins).collect()] == ["same@example.test"]
    case_twins = customers.withColumn(
        "email", F.when(F.col("customer_id") == 101, "Same@example.test")
        .when(F.col("customer_id") == 102, "same@example.test").otherwise(F.col("email")))
    assert checks.duplicate_emails_of(case_twins).count() == 0
    assert quality.repeated_values(case_twins, "email", collation="UNICODE_CI_AI").count() == 1
    nulls = customers.withColumn(
        "email", F.when(F.col("customer_id").isin(101, 102), None).otherwise(F.col("email")))
    assert [r.email_count for r in checks.duplicate_emails_of(nulls).collect()] == [2]
    assert quality.unique_violations(None, nulls, "email").count() == 0
    prices = products.unionByName(spark.createDataFrame(
        [(401, "Z0", "Misc", "B", D("0"), 1), (402, "Z1", "Misc", "B", D("-1"), 1),
         (403, "Z2", "Misc", "B", None, 1)], products.schema))
    assert ids(checks.nonpositive_prices_of(prices), "product_id") == [401, 402]
