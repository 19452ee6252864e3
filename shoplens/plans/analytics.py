"""Analytics jobs: product pairs, customer identity, estimates, clean line copies."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import month_label
from shoplens.operators.basket import frequent_pairs
from shoplens.operators.graph import connected_components
from shoplens.plans.reports import lines_once
from shoplens.session import fresh_work_dir
from shoplens.sources.tables import read_table

LINE_COLUMNS = ["item_id", "order_id", "product_id", "quantity", "unit_price", "discount_pct"]


# ---------------------------------------------------------------------------
# Over DataFrames
# ---------------------------------------------------------------------------

def identity_keys(customers: DataFrame) -> DataFrame:
    """(node, key) rows: a normalized email, and first name + last name + city.

    Normalizing trims surrounding spaces and lower-cases, so case and padding
    never change which records link. Null emails and incomplete names give no
    key.
    """
    def norm(c: str):
        return F.lower(F.trim(F.col(c)))

    email_key = F.when(F.col("email").isNotNull(), F.array(F.lit("email"), norm("email")))
    name_key = F.when(
        F.col("first_name").isNotNull() & F.col("last_name").isNotNull()
        & F.col("city").isNotNull(),
        F.array(F.lit("name"), norm("first_name"), norm("last_name"), norm("city")))
    return customers.select(
        F.col("customer_id").alias("node"),
        F.explode(F.filter(F.array(email_key, name_key), lambda k: k.isNotNull())).alias("key"),
    )


def resolve_identities(customers: DataFrame) -> DataFrame:
    """customer_id, cluster_id (smallest id of the cluster), cluster_size; clusters of 2+."""
    components = connected_components(identity_keys(customers))
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return components.join(sizes.where(F.col("cluster_size") >= 2), "component").select(
        F.col("node").alias("customer_id"), F.col("component").alias("cluster_id"),
        "cluster_size")


def distinct_customers_by_month(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ordering customers per month (HyperLogLog++)."""
    return (orders.where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
            .groupBy(month_label("order_date").alias("month"))
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double")
                 .alias("approx_customers")))


def order_total_quantiles(orders: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Estimated p50, p90 and p99 of non-null order totals per exact status.

    ``percentile_approx`` keeps a bounded summary per group (rank error about
    1/accuracy), merged across tasks.
    """
    q = F.percentile_approx(F.col("total_amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (orders.where(F.col("total_amount").isNotNull()).groupBy("status")
            .agg(q.alias("_q"))
            .select("status", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def heavy_products(items: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products holding at least ``min_share`` of all units.

    Units are summed per product with a partial aggregate (its output is one
    row per product, bounded by the product list); the grand total comes
    back to the driver as one number, so the shares are exact rather than
    sketched.
    """
    valid = items.where(F.col("product_id").isNotNull() & F.col("quantity").isNotNull())
    per_product = valid.groupBy("product_id").agg(F.sum("quantity").alias("_units"))
    total = valid.agg(F.sum("quantity")).collect()[0][0] or 0
    share = Fraction(str(min_share))
    return per_product.where(
        F.col("_units") * F.lit(share.denominator) >= F.lit(total * share.numerator)
    ).select("product_id", F.col("_units").cast("double").alias("approx_units"))


def write_lines_once(items: DataFrame, path: str) -> DataFrame:
    """Write the order lines with each item_id once to ``path`` (replacing it)."""
    lines_once(items.select(*LINE_COLUMNS)).write.mode("overwrite").parquet(path)
    return items.sparkSession.read.parquet(path)


# ---------------------------------------------------------------------------
# Jobs over the stored tables
# ---------------------------------------------------------------------------

def frequently_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product pairs held by at least 2 and 0.02% of all orders."""
    return frequent_pairs(read_table(spark, tables_dir, "order_items"), min_support=0.0002)


def customer_identity_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of customer records that belong to one person."""
    return resolve_identities(read_table(spark, tables_dir, "customers"))


def approx_distinct_customers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct ordering customers per month, within a few percent."""
    return distinct_customers_by_month(read_table(spark, tables_dir, "shop_orders"))


def approx_order_total_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of order totals per status."""
    return order_total_quantiles(read_table(spark, tables_dir, "shop_orders"))


def approx_top_products_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products holding at least 1% of all units sold."""
    return heavy_products(read_table(spark, tables_dir, "order_items"), 0.01)


def order_items_deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean copy of the order lines written under the session's work folder."""
    out = fresh_work_dir(spark, "order-items-clean") + "/order_items"
    return write_lines_once(read_table(spark, tables_dir, "order_items"), out)
