"""Assortment jobs: product classes by revenue, scraped price history and market prices, the
sales line table."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import month_label
from shoplens.functions.text import title_key
from shoplens.operators.ordering import add_position
from shoplens.plans.reports import lines_once
from shoplens.session import fresh_work_dir
from shoplens.sources.csv import is_missing
from shoplens.sources.tables import read_table

RUN_ROWS = 10_000
MOMENT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
PRICE = r"^([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]+)?\z"


# ---------------------------------------------------------------------------
# Over DataFrames
# ---------------------------------------------------------------------------

def _line_amount() -> Column:
    return (F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")).cast("decimal(22,2)")


def abc_classes(items: DataFrame, products: DataFrame, a_percent: int = 80,
                b_percent: int = 95) -> DataFrame:
    """Rank of every product with sales by revenue, and its class.

    A product is in class A while those ranked above it hold less than ``a_percent`` of all
    revenue, then in B up to ``b_percent``, then in C. The running revenue is summed within
    runs of ``RUN_ROWS`` ranks and over the totals of the runs, so no task gets all products.
    """
    sold = (lines_once(items.where("quantity IS NOT NULL AND unit_price IS NOT NULL")
                       .select("item_id", "product_id", "quantity", "unit_price"))
            .groupBy("product_id").agg(F.sum(_line_amount()).cast("decimal(22,2)").alias("revenue"))
            .where("revenue > 0").join(products.select("product_id"), "product_id"))
    ranked = add_position(sold, [F.desc("revenue"), F.asc("product_id")], "revenue_rank")
    ranked = ranked.withColumn("_run", F.floor((F.col("revenue_rank") - 1) / RUN_ROWS))
    total = ranked.agg(F.sum("revenue")).first()[0] or Decimal(1)
    runs = ranked.groupBy("_run").agg(F.sum("revenue").alias("_sum")).select("_run", F.coalesce(
        F.sum("_sum").over(Window.orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).cast("decimal(26,2)").alias("_before"))
    within = F.sum("revenue").over(Window.partitionBy("_run").orderBy("revenue_rank"))
    summed = ranked.withColumn("_within", within).join(runs, "_run").withColumn(
        "_upto", (F.col("_within") + F.col("_before")).cast("decimal(26,2)"))
    above = (F.col("_upto") - F.col("revenue")) * 100
    return summed.select(
        "product_id", "revenue", "revenue_rank",
        (F.col("_upto").cast("double") / F.lit(total).cast("double")).alias("cumulative_share"),
        F.when(above < F.lit(total * a_percent), "A").when(above < F.lit(total * b_percent), "B")
        .otherwise("C").alias("abc_class"))


def _beside(rows: DataFrame, value: str, offset: int, name: str) -> DataFrame:
    """Add ``value`` of the sku's row before (-1) or after (1) in time as ``name``.

    Rows are compared within a month; at a month's edge the value comes from a summary with
    one row per sku and month. So a sku with very many rows is spread over many tasks.
    """
    month = Window.partitionBy("sku", "_month").orderBy("valid_from")
    months = Window.partitionBy("sku").orderBy("_month")
    edge = F.max_by if offset < 0 else F.min_by
    edges = rows.groupBy("sku", "_month").agg(edge(value, "valid_from").alias("_edge")).select(
        "sku", "_month", F.lag("_edge", -offset).over(months).alias("_edge"))
    return (rows.withColumn(name, F.lag(value, -offset).over(month)).join(edges, ["sku", "_month"])
            .withColumn(name, F.coalesce(name, "_edge")).drop("_edge"))


def priced_moments(cells: DataFrame, *columns: str) -> DataFrame:
    """(sku, ``columns``, scraped_at, price) of scraped listings with a real time and a plain price."""
    valid = F.col("scraped_at").rlike(MOMENT) & F.col("scraped_at").try_cast("timestamp_ntz").isNotNull()
    price = F.when(F.col("final_price").rlike(PRICE),
                   F.regexp_replace("final_price", ",", "").try_cast("double"))
    return cells.where(valid).select("sku", *columns, "scraped_at", price.alias("price")).where("price IS NOT NULL")


def price_history(cells: DataFrame) -> DataFrame:
    """Periods of equal price per sku, from the raw text of scraped listings.

    Listings without a real time or a plain price are left out; of several prices at one
    moment the lowest counts. ``valid_to`` is null for the current price.
    """
    moments = (priced_moments(cells).groupBy("sku", F.col("scraped_at").alias("valid_from"))
               .agg(F.min("price").alias("price"))
               .withColumn("_month", F.substring("valid_from", 1, 7)))
    changes = _beside(moments, "price", -1, "_last").where("_last IS NULL OR _last != price")
    return _beside(changes, "valid_from", 1, "valid_to").select(
        "sku", "valid_from", "valid_to", "price", (F.col("price") - F.col("_last")).alias("price_change"))


def market_prices(products: DataFrame, cells: DataFrame) -> DataFrame:
    """Products beside the current prices of scraped listings with the same title and brand.

    Current are a sku's listings at its latest time with a price. Titles and brands match
    whatever their case, white space and Unicode form; missing ones match nothing. Listings
    are reduced to one row per title and brand before they meet the products.
    """
    def known(name: str) -> Column:
        return F.when(~is_missing(F.col(name)), F.col(name))

    listed = priced_moments(cells, "title", "brand").groupBy("sku", "scraped_at", "title", "brand").agg(
        F.min("price").alias("low"), F.max("price").alias("high"))
    latest = listed.groupBy("sku").agg(F.max("scraped_at").alias("scraped_at"))
    names = [title_key(known("title")).alias("_title"), title_key(known("brand")).alias("_brand")]
    market = (listed.join(latest, ["sku", "scraped_at"]).select("sku", "low", "high", *names)
              .where("_title IS NOT NULL AND _brand IS NOT NULL")
              .groupBy("_title", "_brand", "sku").agg(F.min("low").alias("low"), F.max("high").alias("high"))
              .groupBy("_title", "_brand").agg(
                  F.count(F.lit(1)).alias("market_skus"), F.min("low").alias("lowest_price"),
                  F.max("high").alias("highest_price")))
    own = products.select("product_id", "product_name", "unit_price",
                          title_key(known("product_name")).alias("_title"), names[1])
    return own.join(market, ["_title", "_brand"]).select(
        "product_id", "product_name", "unit_price", "market_skus", "lowest_price", "highest_price",
        (F.col("lowest_price") < F.col("unit_price").cast("double")).alias("market_is_cheaper"))


def sales_lines(items: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Every order line once, with its order, customer and product details and amounts.

    Lines without an order, customer or product stay, with nulls in those columns. A null
    discount counts as none.
    """
    placed = orders.select("order_id", "customer_id", "order_date", "status").join(
        customers.select("customer_id", "state"), "customer_id", "left")
    paid = F.lit(100) - F.coalesce("discount_pct", F.lit(0).cast("decimal(5,2)"))
    return (lines_once(items).join(placed, "order_id", "left")
            .join(products.select("product_id", "product_name", "category"), "product_id", "left")
            .withColumn("gross_amount", _line_amount())
            .select("item_id", "order_id", "product_id", "customer_id", "order_date",
                    month_label("order_date").alias("month"), "status", "state", "product_name",
                    "category", "quantity", "unit_price", "discount_pct", "gross_amount",
                    (F.col("gross_amount") * paid * F.lit(Decimal("0.01"))).cast("decimal(28,6)")
                    .alias("net_amount")))


def write_by_month(lines: DataFrame, path: str) -> DataFrame:
    """Write ``lines`` with one folder per month, replacing ``path``, and read them back.

    Rebalancing gives a month few files, and a large month several tasks. Lines without a
    month have a folder of their own.
    """
    lines.hint("rebalance", "month").write.mode("overwrite").partitionBy("month").parquet(path)
    return lines.sparkSession.read.schema(lines.schema).parquet(path).select(lines.columns)


# ---------------------------------------------------------------------------
# Jobs over the stored tables
# ---------------------------------------------------------------------------

def product_abc_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products in classes A (first 80% of revenue), B (up to 95%) and C."""
    return abc_classes(read_table(spark, tables_dir, "order_items"), read_table(spark, tables_dir, "products"))


def catalog_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price periods and changes of every scraped product."""
    return price_history(read_table(spark, tables_dir, "catalog_listings"))


def sales_line_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide sales table for reports, stored by month under the session's work folder."""
    tables = [read_table(spark, tables_dir, t) for t in ("order_items", "shop_orders", "customers", "products")]
    return write_by_month(sales_lines(*tables), fresh_work_dir(spark, "sales-lines") + "/sales_lines")


def market_price_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product with scraped listings of the same title and brand, and their current prices."""
    return market_prices(read_table(spark, tables_dir, "products"), read_table(spark, tables_dir, "catalog_listings"))
