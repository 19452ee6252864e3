"""The five best-selling product names, kept current while order lines arrive.

Lines are joined to the fixed product list and summed per product name in
the state store (one row per name, bounded by the product list). Each
micro-batch receives the complete per-name totals, takes the top five and
rewrites the small top-five table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.streaming.common import AVAILABLE_NOW, read_parquet_stream, run_until_caught_up


def start_top_products(spark: SparkSession, source: str, schema, products: DataFrame,
                       top_path: str, checkpoint: str, k: int = 5, trigger: dict | None = None,
                       files_per_trigger: int | None = None) -> StreamingQuery:
    """Start keeping the top-k table at ``top_path`` current from landing line files."""
    lines = read_parquet_stream(spark, source, schema, files_per_trigger)
    per_name = (lines.join(products.select("product_id", "product_name"), "product_id")
                .groupBy("product_name").agg(F.sum("quantity").cast("long").alias("units_sold")))

    def publish(batch: DataFrame, _epoch: int) -> None:
        (batch.orderBy(F.col("units_sold").desc_nulls_last(), F.col("product_name").asc_nulls_last())
         .limit(k).write.mode("overwrite").parquet(top_path))

    return (per_name.writeStream.outputMode("complete").foreachBatch(publish)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or AVAILABLE_NOW)).start())


def run_top_products(spark: SparkSession, source: str, schema, products: DataFrame,
                     top_path: str, checkpoint: str, k: int = 5,
                     files_per_trigger: int | None = None) -> DataFrame:
    """Process every line file available in ``source``; returns the current top-k table."""
    run_until_caught_up(start_top_products(spark, source, schema, products, top_path,
                                           checkpoint, k, files_per_trigger=files_per_trigger))
    return spark.read.parquet(top_path)
