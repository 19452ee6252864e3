"""Demand forecast per product."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplens.plans.demand import forecast_demand
from shoplens.sources.tables import read_table


def _tables(spark, quantity):
    """Made-up sales: product 1 sells twice as much as product 2, product 3 nothing."""
    months = [dt.date(2022 + m // 12, m % 12 + 1, 9) for m in range(36)]
    orders = spark.createDataFrame([(m, day) for m, day in enumerate(months)] + [(99, None)], "order_id long, order_date date")
    lines = [(2 * m + p, m, p, quantity(m) * (3 - p)) for m in range(36) for p in (1, 2)]
    lines += [lines[0], (900, 5, 3, None), (901, 99, 3, 50), (902, 777, 3, 50), (903, 5, 44, 50)]
    items = spark.createDataFrame(lines, "item_id long, order_id long, product_id long, quantity int")
    return spark.createDataFrame([(1,), (2,), (3,)], "product_id long"), items, orders


def test_forecast_follows_the_shop_and_the_product_share(spark):
    rows = forecast_demand(*_tables(spark, lambda m: 100 + 10 * m)).collect()
    assert len(rows) == 18
    found = {(r.product_id, r.month): r for r in rows}
    assert found[1, "2024-12"].actual_units == 900 and found[3, "2024-12"].actual_units == 0
    assert found[1, "2025-03"].actual_units is None
    assert found[1, "2025-03"].forecast_units == pytest.approx(2 * 480, rel=0.01)
    assert found[2, "2024-11"].forecast_units == pytest.approx(440, rel=0.01)
    assert found[3, "2025-01"].forecast_units == 0


def test_test_months_are_forecast_from_earlier_months_only(spark, sf_small):
    products, items, orders = [read_table(spark, sf_small, t) for t in ("products", "order_items", "shop_orders")]
    last = orders.agg(F.add_months(F.trunc(F.max("order_date"), "month"), -2)).first()[0]
    late = orders.where(F.col("order_date") >= last).select("order_id", F.lit(True).alias("late"))
    changed = items.join(late, "order_id", "left").withColumn(
        "quantity", F.when(F.col("late"), F.lit(1000)).otherwise(F.col("quantity"))).drop("late")

    def tested(lines):
        out = forecast_demand(products, lines, orders).where("actual_units IS NOT NULL")
        return {(r.product_id, r.month): r.forecast_units for r in out.collect()}

    before = tested(items)
    assert len(before) == 3 * products.count() and min(before.values()) >= 0
    assert tested(changed) == pytest.approx(before)


def test_no_sales(spark):
    products, items, orders = _tables(spark, lambda m: 1)
    assert forecast_demand(products, items.limit(0), orders).count() == 0
