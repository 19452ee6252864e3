"""Import product lists that arrive as CSV files with differing headings.

Every file has its own headings, so Spark's CSV reader, which takes one set for all files,
would put cells under wrong names. Here each record is cut into cells and filled in by the
headings of its file; a record that doesn't fit them is reported with all its cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources.csv_records import csv_records
from shoplens.sources.shop_schema import PRODUCTS

CELL = r',("(?:[^"]++|"")*+"|[^,]*)'


def record_cells(record: str) -> Column:
    """The cells of a CSV record, without their quotes; empty ones are null."""
    def plain(cell: Column) -> Column:
        inner = F.replace(F.substring(cell, F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"'))
        return F.nullif(F.when(cell.startswith('"'), inner).otherwise(cell), F.lit(""))

    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(CELL)), plain)


def import_product_lists(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the CSV files in the folders ``batch_id=<number>`` below ``path``.

    Returns (batch_id, the columns of products as text, rejected_cells). A record fits if
    its file's headings are columns of products, none of them twice, and it has one cell for
    each. Otherwise ``rejected_cells`` holds its cells, and the other columns are null.
    """
    records = csv_records(spark, path).withColumn("cells", record_cells("record"))
    names = PRODUCTS.column_names
    headings = records.where("header").select(F.col("file").alias("_file"), F.col("cells").alias("_names"))
    known = F.forall("_names", lambda n: F.coalesce(n.isin(names), F.lit(False)))
    headings = headings.withColumn("_usable", known & (F.size("_names") == F.size(F.array_distinct("_names"))))
    rows = records.where("not header").join(headings, F.col("file") == F.col("_file"))
    fits = F.col("_usable") & (F.size("cells") == F.size("_names"))
    batch = F.regexp_extract("file", r"/batch_id=(-?[0-9]+)/", 1).cast("bigint")
    return rows.select(
        batch.alias("batch_id"),
        *[F.when(fits, F.get("cells", F.array_position("_names", n).cast("int") - 1)).alias(n) for n in names],
        F.when(~fits, F.col("cells")).alias("rejected_cells"))
