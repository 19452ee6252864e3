"""One master record per person, with the person's orders moved to it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import exact_sum
from shoplens.plans.analytics import resolve_identities
from shoplens.session import fresh_work_dir
from shoplens.sources.tables import read_table

TEXTS = ("first_name", "last_name", "email", "city", "state")


def _first_known(name: str) -> Column:
    """Value of the record with the smallest id that has one."""
    return F.min_by(name, F.when(F.col(name).isNotNull(), F.col("customer_id"))).alias(name)


def merge_customers(customers: DataFrame, orders: DataFrame, path: str) -> DataFrame:
    """Write ``path``/customers and ``path``/orders; returns the master customers.

    Records that share an email, or names and city, become one record under their smallest
    id. It has the first known value of each text, the earliest join date, the premium mark
    if any record has it, and the number and total of all their orders. Orders are written
    with the master's id; those without a known customer stay as they are. Both are
    written anew, so the job can be repeated.
    """
    spark = customers.sparkSession
    # Only ids that change, written first: joins to a stored table can split a hot customer.
    resolve_identities(customers).where(F.col("customer_id") != F.col("cluster_id")).select(
        F.col("customer_id").alias("_old"), F.col("cluster_id").alias("_master")
    ).write.mode("overwrite").parquet(f"{path}/merged_ids")
    merged = spark.read.parquet(f"{path}/merged_ids")

    def under_master(rows: DataFrame) -> DataFrame:
        return rows.join(merged, F.col("customer_id") == F.col("_old"), "left").withColumn(
            "_master", F.coalesce("_master", "customer_id")).drop("_old")

    moved = under_master(orders).withColumn("customer_id", F.col("_master")).select(orders.columns)
    moved.write.mode("overwrite").parquet(f"{path}/orders")
    bought = spark.read.parquet(f"{path}/orders").groupBy(F.col("customer_id").alias("_master")).agg(
        F.count(F.lit(1)).alias("orders"), exact_sum("total_amount").alias("total_spent"))
    masters = under_master(customers).groupBy("_master").agg(
        F.count(F.lit(1)).alias("merged_records"), *map(_first_known, TEXTS),
        F.min("join_date").alias("join_date"), F.max("is_premium").alias("is_premium"))
    masters.join(bought, "_master", "left").select(
        F.col("_master").alias("customer_id"), "merged_records", *TEXTS, "join_date", "is_premium",
        F.coalesce("orders", F.lit(0)).alias("orders"), "total_spent",
    ).write.mode("overwrite").parquet(f"{path}/customers")
    return spark.read.parquet(f"{path}/customers")


def customer_master_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Master records of the stored customers, written with their orders to a new folder."""
    return merge_customers(read_table(spark, tables_dir, "customers"), read_table(spark, tables_dir, "shop_orders"),
                           fresh_work_dir(spark, "customer-master"))
