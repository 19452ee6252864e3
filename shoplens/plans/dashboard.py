"""The table behind a sales dashboard: totals for every combination of its filters."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import MONEY, month_label
from shoplens.plans.reports import lines_once
from shoplens.sources.tables import read_table, read_tables

FEATURES = ("channel", "month", "state", "category")
TURNING = FEATURES[:3]


def _mark(group: Iterable[str]) -> str:
    return "_".join(["first", *[c for c in TURNING if c in group]])


def _mark_first(rows: DataFrame, fixed: list[str]) -> DataFrame:
    """Mark one row of each customer and combination of values, for every set of features.

    ``rows`` has each customer and combination of all features once. Three sort orders do for
    all marks, as every set of the first three features begins one of them; the ``fixed``
    features are in every set.
    """
    known = F.col("customer_id").isNotNull()
    for n in range(len(TURNING)):
        order = TURNING[n:] + TURNING[:n]
        own = Window.partitionBy("customer_id", *fixed).orderBy(*order)
        new = F.row_number().over(own) == 1
        marks = {_mark(()): new}
        for size, column in enumerate(order[:-1], 1):
            new = new | ~F.col(column).eqNullSafe(F.lag(column).over(own))
            marks[_mark(order[:size])] = new
        rows = rows.withColumns({name: (m & known).cast("int") for name, m in marks.items() if name not in rows.columns})
    return rows.withColumn(_mark(TURNING), known.cast("int"))


def _totals(rows: DataFrame, sets: list[tuple[str, ...]]) -> DataFrame:
    """Totals of rows that each stand for one order, for every set of features.

    A customer counts once in every combination. As the customers' first rows are marked
    before, adding up the marks is enough, and no task holds all combinations' customers.
    """
    features = [c for c in FEATURES if c in rows.columns]
    bought = rows.groupBy("customer_id", *features).agg(
        F.count("*").alias("orders"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
    level = F.concat_ws(",", *[F.when(F.grouping(c) == 0, c) for c in features])
    customers = F.coalesce(*[F.when(level == ",".join(s), F.sum(_mark(s))) for s in sets])
    marked = _mark_first(bought, [c for c in features if c not in TURNING])
    return marked.groupingSets([[F.col(c) for c in s] for s in sets], *features).agg(
        level.alias("level"), F.sum("orders").alias("orders"), customers.alias("customers"),
        F.sum("units").alias("units"), F.sum("revenue").cast(MONEY).alias("revenue"))


def dashboard_totals(channels: dict[str, tuple[DataFrame, DataFrame]], customers: DataFrame,
                     products: DataFrame) -> DataFrame:
    """Orders, customers, units and revenue for every combination of the four features.

    ``channels`` maps each channel's name to its order lines and orders. Lines count once per
    ``item_id``, and only with a dated order. ``level`` names the features that a row is
    about; the others are null.

    An order has one channel, month and state but lines of several categories. So lines are
    first added up per order and category, and per order, and only those few rows are
    multiplied by the combinations.
    """
    lines = None
    for channel, (items, orders) in channels.items():
        placed = orders.where(F.col("order_date").isNotNull()).select(
            "order_id", "customer_id", month_label("order_date").alias("month"))
        part = lines_once(items).join(placed, "order_id").withColumn("channel", F.lit(channel))
        part = part.select("channel", "order_id", "customer_id", "month", "product_id", "quantity", "unit_price")
        lines = part if lines is None else lines.unionByName(part)
    order = ["channel", "month", "order_id", "customer_id"]
    bought = lines.join(products.select("product_id", "category"), "product_id", "left").groupBy(*order, "category").agg(
        F.sum("quantity").alias("units"), F.sum(F.col("quantity") * F.col("unit_price")).alias("revenue"))
    by_category = bought.join(customers.select("customer_id", "state"), "customer_id", "left")
    by_order = by_category.groupBy(*order, "state").agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
    sets = [s for n in range(4) for s in combinations(TURNING, n)]
    columns = ["level", *FEATURES, "orders", "customers", "units", "revenue"]
    whole = _totals(by_order, sets).withColumn("category", F.lit(None).cast("string"))
    return _totals(by_category, [(*s, "category") for s in sets]).select(columns).unionByName(whole.select(columns))


def sales_dashboard_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard totals of the shop and the web shop."""
    channels = {"shop": tuple(read_tables(spark, tables_dir, "order_items", "shop_orders")),
                "web": tuple(read_tables(spark, tables_dir, "web_order_items", "web_orders"))}
    return dashboard_totals(channels, read_table(spark, tables_dir, "customers"), read_table(spark, tables_dir, "products"))
