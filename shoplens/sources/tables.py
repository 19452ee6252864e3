"""Reading the stored shop and catalog tables.

Each table is a Parquet dataset ``<tables_dir>/<name>.parquet`` (a single
file or a folder of part files). Reading is lazy: Catalyst prunes the columns
a query uses and pushes its filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SHOP_TABLES = ("customers", "products", "shop_orders", "order_items")
CATALOG_TABLE = "catalog_listings"
BATCH_TABLE = "customer_batches"


def table_path(tables_dir: str, name: str) -> str:
    """Path of a stored table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Every row and column of one stored table."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    """Several stored tables at once."""
    return [read_table(spark, tables_dir, n) for n in names]


def write_bucketed(df: DataFrame, table: str, key: str, buckets: int, path: str) -> DataFrame:
    """Store ``df`` as a catalog table bucketed and sorted by ``key``; returns the table.

    Joins and aggregates on ``key`` against a bucketed table read it without
    a shuffle (only the other side is shuffled into the same buckets), which
    matters for a large dimension such as customers that is joined again and
    again: per micro-batch of a stream, or per incoming batch. Write it once
    and reuse it. The table is external, stored at ``path``.
    """
    (df.write.mode("overwrite").bucketBy(buckets, key).sortBy(key)
     .option("path", path).format("parquet").saveAsTable(table))
    return df.sparkSession.table(table)
