"""Validation jobs over the stored shop tables.

The stored tables are not guaranteed to respect the declared keys and
references, so these jobs report what breaks them: repeated emails, bad
prices, repeated line ids and lines or orders that point at nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import clean, quality
from shoplens.plans.reports import ORDER_COLUMNS, PRODUCT_COLUMNS, lines_once
from shoplens.sources.tables import read_table


def duplicate_emails_of(customers: DataFrame) -> DataFrame:
    """Email values (exact text, nulls as one value) held by more than one customer."""
    return quality.repeated_values(customers.select("email"), "email", "email_count")


def nonpositive_prices_of(products: DataFrame) -> DataFrame:
    """Products priced at zero or less; a null price is not reported."""
    return quality.rows_matching(products, F.col("unit_price") <= 0).select(*PRODUCT_COLUMNS)


def duplicate_item_ids_of(items: DataFrame) -> DataFrame:
    """Line ids stored more than once, plus the null id if any line lacks one."""
    return quality.primary_key_violations(items.select("item_id"), "item_id", "row_count")


def orders_missing_customer_of(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders whose non-null customer id matches no customer."""
    return quality.missing_references(orders, customers, "customer_id").select(*ORDER_COLUMNS)


def items_missing_parent(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct lines whose non-null order or product does not exist, with flags."""
    lines = lines_once(items.select("item_id", "order_id", "product_id"))
    known_orders = orders.select("order_id", F.lit(True).alias("_has_order"))
    known_products = products.select("product_id", F.lit(True).alias("_has_product"))
    flagged = (
        lines.join(known_orders, "order_id", "left")
        .join(known_products, "product_id", "left")
        .select(
            "item_id", "order_id", "product_id",
            (F.col("order_id").isNotNull() & F.col("_has_order").isNull()).alias("missing_order"),
            (F.col("product_id").isNotNull() & F.col("_has_product").isNull())
            .alias("missing_product"),
        )
    )
    return flagged.where(F.col("missing_order") | F.col("missing_product"))


def quality_audit(customers: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """Six named counts, each table scanned once.

    customers: row count and repeated email values (null emails form one
    value) from one aggregate over per-email counts; products: row count and
    non-positive prices; orders: orphans (null or unknown customer) and
    delivered orders from one pass over orders joined to customer ids.
    """
    per_email = customers.groupBy("email").agg(F.count(F.lit(1)).alias("_n"))
    cust = per_email.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("customer_count"),
        F.count_if(F.col("_n") > 1).cast("long").alias("duplicate_emails"),
    )
    prod = products.agg(
        F.count(F.lit(1)).alias("product_count"),
        F.count_if(F.col("unit_price") <= 0).cast("long").alias("nonpositive_prices"),
    )
    known = customers.select("customer_id", F.lit(True).alias("_known"))
    ords = orders.select("customer_id", "status").join(known, "customer_id", "left").agg(
        F.count_if(F.col("_known").isNull()).cast("long").alias("orphan_orders"),
        F.count_if(F.col("status") == "Delivered").cast("long").alias("delivered_orders"),
    )

    def as_rows(df: DataFrame) -> DataFrame:
        return df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("check_name"), F.col(c).cast("long").alias("value"))
            for c in df.columns
        ])).alias("r")).select("r.check_name", "r.value")

    return as_rows(cust).unionByName(as_rows(prod)).unionByName(as_rows(ords))


# ---------------------------------------------------------------------------
# Jobs over the stored tables
# ---------------------------------------------------------------------------

def duplicate_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Email values held by more than one customer, with their counts."""
    return duplicate_emails_of(read_table(spark, tables_dir, "customers"))


def nonpositive_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products priced at zero or less."""
    return nonpositive_prices_of(read_table(spark, tables_dir, "products"))


def duplicate_item_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line ids that are null or stored more than once."""
    return duplicate_item_ids_of(read_table(spark, tables_dir, "order_items"))


def orders_missing_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose non-null customer id matches no customer."""
    return orders_missing_customer_of(read_table(spark, tables_dir, "shop_orders"),
                                      read_table(spark, tables_dir, "customers"))


def order_items_missing_parent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose order or product does not exist."""
    return items_missing_parent(read_table(spark, tables_dir, "order_items"),
                                read_table(spark, tables_dir, "shop_orders"),
                                read_table(spark, tables_dir, "products"))


def shop_quality_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The validation counts as one job."""
    return quality_audit(read_table(spark, tables_dir, "customers"),
                         read_table(spark, tables_dir, "products"),
                         read_table(spark, tables_dir, "shop_orders"))


def product_category_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product categories that differ only in case or spacing, with row counts."""
    return clean.text_variants(read_table(spark, tables_dir, "products"), "category")


def customer_state_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer states that differ only in case or spacing, with row counts."""
    return clean.text_variants(read_table(spark, tables_dir, "customers"), "state")


def order_status_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order statuses that differ only in case or spacing, with row counts."""
    return clean.text_variants(read_table(spark, tables_dir, "shop_orders"), "status")
