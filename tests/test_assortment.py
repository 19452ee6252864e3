"""Product classes, price history, market prices and the sales line table."""

from decimal import Decimal

import pytest

from shoplens.plans import assortment
from shoplens.plans.oracle_sql import load_sql

from helpers import assert_same_rows, duck_connection


@pytest.mark.parametrize("name", ["product_abc_classes", "catalog_price_history", "sales_line_mart",
                                  "market_price_comparison"])
def test_job_matches_sql(spark, sf_small, name):
    df = getattr(assortment, name)(spark, sf_small)
    expected = duck_connection(sf_small).execute(load_sql(name)).fetchall()
    assert expected
    assert_same_rows([tuple(r) for r in df.collect()], expected, df.columns)


def test_classes_start_at_the_share_held_above(spark, monkeypatch):
    monkeypatch.setattr(assortment, "RUN_ROWS", 2)  # several runs in a small table
    items = spark.createDataFrame(
        [(1, 1, 8, Decimal(10)), (1, 1, 8, Decimal(10)), (2, 2, 1, Decimal(15)), (3, 3, 1, Decimal(3)),
         (4, 4, 1, Decimal(2)), (5, 5, None, Decimal(9)), (6, 9, 1, Decimal(99)), (7, None, 1, Decimal(9))],
        "item_id long, product_id long, quantity int, unit_price decimal(10,2)")
    products = spark.createDataFrame([(i,) for i in range(1, 7)], "product_id long")
    rows = assortment.abc_classes(items, products).orderBy("revenue_rank").collect()
    assert [(r.product_id, r.revenue_rank, r.abc_class) for r in rows] == [
        (1, 1, "A"), (2, 2, "B"), (3, 3, "C"), (4, 4, "C")]
    assert [r.cumulative_share for r in rows] == [0.8, 0.95, 0.98, 1.0]
    assert assortment.abc_classes(items.limit(0), products).count() == 0


def test_price_periods_cross_months(spark):
    cells = spark.createDataFrame([
        ("a", "2025-01-01 10:00:00", "1,250.50"), ("a", "2025-01-20 10:00:00", "1250.5"),
        ("a", "2025-03-01 10:00:00", "1250.50"), ("a", "2025-03-02 10:00:00", "900"),
        ("a", "2025-03-02 10:00:00", "800"), ("a", "2025-05-01 00:00:00", "900"),
        ("a", "2025-02-30 10:00:00", "1"), ("a", "2025-02-10 10:00:00", "12,50"),
        ("a", "2025-02-11 10:00:00", None), ("a", None, "5"), ("b", "2025-02-11 10:00:00", "7\n")],
        "sku string, scraped_at string, final_price string")
    rows = assortment.price_history(cells).orderBy("valid_from").collect()
    assert [tuple(r) for r in rows] == [
        ("a", "2025-01-01 10:00:00", "2025-03-02 10:00:00", 1250.5, None),
        ("a", "2025-03-02 10:00:00", "2025-05-01 00:00:00", 800.0, -450.5),
        ("a", "2025-05-01 00:00:00", None, 900.0, 100.0)]


def test_month_folders_are_replaced(spark, tmp_path):
    path = str(tmp_path / "lines")
    first = spark.createDataFrame([(1, "2025-01"), (2, None)], "item_id long, month string")
    assert sorted(tuple(r) for r in assortment.write_by_month(first, path).collect()) == [(1, "2025-01"), (2, None)]
    second = spark.createDataFrame([(3, "2025-02")], "item_id long, month string")
    assert [tuple(r) for r in assortment.write_by_month(second, path).collect()] == [(3, "2025-02")]
    assert (tmp_path / "lines" / "month=2025-02").is_dir()


def test_market_uses_each_sku_at_its_latest_time(spark):
    products = spark.createDataFrame(
        [(1, "Red  Lamp", "Acme", Decimal("9.00")), (2, "RED LAMP", "acme ", None), (3, "NA", "Acme", Decimal(1)),
         (4, "Red Lamp", None, Decimal(1)), (5, "Blue Lamp", "Acme", Decimal(1))],
        "product_id long, product_name string, brand string, unit_price decimal(10,2)")
    old, new = "2025-01-01 10:00:00", "2025-02-01 10:00:00"
    cells = spark.createDataFrame(
        [("a", old, "1", "red lamp", "ACME"), ("a", new, "8.5", "red lamp", "ACME"), ("a", new, "8.5", "red lamp", "ACME"),
         ("a", new, "12", "Red\nLamp", "Acme"), ("a", "2025-03-01 10:00:00", "no price", "red lamp", "Acme"),
         ("b", old, "1,000", "red lamp", "acme"), ("c", old, "2", "blue lamp", "Acme"), ("c", new, "3", "green lamp", "Acme"),
         ("d", new, "3", "NA", "Acme"), ("e", new, "3", None, None)],
        "sku string, scraped_at string, final_price string, title string, brand string")
    rows = assortment.market_prices(products, cells).orderBy("product_id").collect()
    assert [tuple(r) for r in rows] == [(1, "Red  Lamp", Decimal("9.00"), 2, 8.5, 1000.0, True),
                                        (2, "RED LAMP", None, 2, 8.5, 1000.0, None)]
