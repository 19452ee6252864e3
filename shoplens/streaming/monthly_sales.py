"""Monthly sales totals kept current while orders arrive.

The stream keeps one running sum per month in its state store, so an order
that arrives months late still lands in its own month; there is no
watermark because the number of months is small and every month must stay
open. Each micro-batch rewrites the (small) totals table with the complete
result, which makes a replayed micro-batch harmless, and the checkpoint
lets a stopped job resume without losing or double counting orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.functions.columns import MONEY, month_label
from shoplens.streaming.common import AVAILABLE_NOW, read_parquet_stream, run_until_caught_up


def monthly_totals(orders: DataFrame) -> DataFrame:
    """Exact total order value per yyyy-MM month (null dates as one month)."""
    return orders.groupBy(month_label("order_date").alias("month")).agg(
        F.sum("total_amount").cast(MONEY).alias("total_sales"))


def start_monthly_sales(spark: SparkSession, source: str, schema, totals_path: str,
                        checkpoint: str, trigger: dict | None = None,
                        files_per_trigger: int | None = None) -> StreamingQuery:
    """Start keeping ``totals_path`` current from order files landing in ``source``.

    ``trigger`` takes ``DataStreamWriter.trigger`` arguments, for example
    ``{"processingTime": "1 minute"}``; the default processes what is there.
    """
    orders = read_parquet_stream(spark, source, schema, files_per_trigger)

    def publish(batch: DataFrame, _epoch: int) -> None:
        batch.write.mode("overwrite").parquet(totals_path)

    return (monthly_totals(orders).writeStream.outputMode("complete")
            .foreachBatch(publish)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or AVAILABLE_NOW)).start())


def run_monthly_sales(spark: SparkSession, source: str, schema, totals_path: str,
                      checkpoint: str, files_per_trigger: int | None = None) -> DataFrame:
    """Process every order file available in ``source``; returns the totals table."""
    run_until_caught_up(start_monthly_sales(spark, source, schema, totals_path, checkpoint,
                                            files_per_trigger=files_per_trigger))
    return spark.read.parquet(totals_path)
