"""Dashboard totals against their SQL, and current products against a plain version."""

import datetime as dt
import re
from collections import defaultdict
from decimal import Decimal

import pytest
from helpers import assert_same_rows, duck_connection

from shoplens.plans import catalog
from shoplens.plans.dashboard import dashboard_totals, sales_dashboard_totals
from shoplens.plans.oracle_sql import load_sql


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_totals_of_every_combination(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    got = sales_dashboard_totals(spark, tables)
    rows = [tuple(r) for r in got.collect()]
    assert_same_rows(rows, duck_connection(tables).execute(load_sql("sales_dashboard_totals")).fetchall(), got.columns)
    for column in ("units", "revenue"):
        at, sums = got.columns.index(column), defaultdict(int)
        for row in rows:
            sums[row[0]] += row[at] or 0
        assert len(sums) == 16 and len(set(sums.values())) == 1


def scraped(text):
    """The time as a text that sorts by age; empty if it is no real time."""
    try:
        return text if re.fullmatch("[0-9-]{10} [0-9:]{8}", text or "") and dt.datetime.fromisoformat(text) else ""
    except ValueError:
        return ""


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_current_products_take_the_latest_known_values(spark, data_root, folder):
    typed = catalog.typed_catalog(spark, f"{data_root}/{folder}")
    rows = defaultdict(list)
    for row in typed.collect():
        rows[row.sku].append(row)
    rows.pop(None, None)
    expected = set()
    for sku, own in rows.items():
        latest = []
        for column in typed.columns[1:]:
            known = [(scraped(r.scraped_at), r[column]) for r in own if r[column] is not None]
            newest = max((time for time, _ in known), default=None)
            latest.append(min((value for time, value in known if time == newest), default=None))
        expected.add((sku, *latest))
    got = [tuple(r) for r in catalog.catalog_current_products(spark, f"{data_root}/{folder}").collect()]
    assert len(got) == len(rows) and set(got) == expected


def test_customers_count_once_without_a_row_for_each_combination(spark):
    order = "order_id int, customer_id int, order_date date"
    line = "item_id int, order_id int, product_id int, quantity int, unit_price decimal(10,2)"
    may, june = dt.date(2024, 5, 1), dt.date(2024, 6, 1)
    shop = spark.createDataFrame([(1, 7, may), (2, 7, june), (3, 8, may), (4, None, may), (5, 7, None)], order)
    web = spark.createDataFrame([(1, 7, may), (2, 9, june)], order)
    bought = spark.createDataFrame([(n, o, p, 1, Decimal(2)) for n, (o, p) in enumerate(
        [(1, 1), (1, 2), (2, 1), (3, 2), (4, 1), (5, 1)])], line)
    online = spark.createDataFrame([(0, 1, 1, 1, Decimal(2)), (1, 2, 3, 1, Decimal(2))], line)
    got = dashboard_totals({"shop": (bought, shop), "web": (online, web)},
                           spark.createDataFrame([(7, "N"), (8, "S")], "customer_id int, state string"),
                           spark.createDataFrame([(1, "a"), (2, "b")], "product_id int, category string"))
    found = {(r.level, r.channel, r.month, r.state, r.category): (r.orders, r.customers) for r in got.collect()}
    assert found["", None, None, None, None] == (6, 3)
    assert found["channel", "shop", None, None, None] == (4, 2)
    assert found["month,state", None, "2024-05", "N", None] == (2, 1)
    assert found["state", None, None, None, None] == (2, 1)
    assert found["channel,state", "shop", None, None, None] == (1, 0)
    assert found["category", None, None, None, "a"] == (4, 1)
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    multiplied = [row for row in plan.splitlines() if "Expand" in row]
    assert multiplied and not any("customer_id" in row for row in multiplied)
