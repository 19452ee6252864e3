"""Split arriving orders into accepted orders and a quarantine with reasons.

Rules, first failing one wins: null_customer, unknown_customer, null_date,
bad_status (not exactly Delivered, Shipped, Pending or Cancelled) and
bad_total (null, zero or negative). Each micro-batch writes its accepted
rows and its quarantined rows into folders named after the micro-batch id,
replacing them, so a micro-batch replayed after a restart overwrites its own
output instead of adding a second copy: every order lands once, in one of
the two tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.streaming.common import AVAILABLE_NOW, read_parquet_stream, run_until_caught_up

VALID_STATUSES = ("Delivered", "Shipped", "Pending", "Cancelled")
ORDER_COLUMNS = ["order_id", "customer_id", "order_date", "status", "total_amount"]


def rejection_reason(known: Column) -> Column:
    """The first failing rule, null when the order passes all of them."""
    return (F.when(F.col("customer_id").isNull(), F.lit("null_customer"))
            .when(known.isNull(), F.lit("unknown_customer"))
            .when(F.col("order_date").isNull(), F.lit("null_date"))
            .when(F.col("status").isNull() | ~F.col("status").isin(*VALID_STATUSES),
                  F.lit("bad_status"))
            .when(F.col("total_amount").isNull() | (F.col("total_amount") <= 0),
                  F.lit("bad_total")))


def classify(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders with ``reason``; the customer lookup is a left join on unique ids."""
    known = customers.select("customer_id", F.lit(True).alias("_known"))
    return orders.join(known, "customer_id", "left").select(
        *ORDER_COLUMNS, rejection_reason(F.col("_known")).alias("reason"))


def start_quality_gate(spark: SparkSession, source: str, schema, customers: DataFrame,
                       accepted_path: str, quarantine_path: str, checkpoint: str,
                       trigger: dict | None = None, files_per_trigger: int | None = None) -> StreamingQuery:
    """Start routing order files landing in ``source`` to the accepted or quarantine table."""
    orders = read_parquet_stream(spark, source, schema, files_per_trigger)

    def route(batch: DataFrame, epoch: int) -> None:
        checked = batch.persist()
        (checked.where(F.col("reason").isNull()).select(*ORDER_COLUMNS)
         .write.mode("overwrite").parquet(f"{accepted_path}/epoch={epoch}"))
        (checked.where(F.col("reason").isNotNull())
         .write.mode("overwrite").parquet(f"{quarantine_path}/epoch={epoch}"))
        checked.unpersist()

    return (classify(orders, customers).writeStream.foreachBatch(route)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or AVAILABLE_NOW)).start())


def run_quality_gate(spark: SparkSession, source: str, schema, customers: DataFrame,
                     accepted_path: str, quarantine_path: str, checkpoint: str,
                     files_per_trigger: int | None = None) -> None:
    """Route every order file available in ``source`` to the accepted or quarantine table."""
    run_until_caught_up(start_quality_gate(spark, source, schema, customers, accepted_path,
                                           quarantine_path, checkpoint,
                                           files_per_trigger=files_per_trigger))


def gate_decisions(spark: SparkSession, accepted_path: str, quarantine_path: str) -> DataFrame:
    """One row per order: order_id, accepted, reason."""
    accepted = spark.read.parquet(accepted_path).select(
        "order_id", F.lit(True).alias("accepted"), F.lit(None).cast("string").alias("reason"))
    rejected = spark.read.parquet(quarantine_path).select(
        "order_id", F.lit(False).alias("accepted"), "reason")
    return accepted.unionByName(rejected)
