"""CSV records whose cells hold line breaks, read by many tasks.

A line break belongs to a cell if an odd number of quotes stands before it. Spark splits
the file into lines, wherever its splits end; the quotes of each split are counted first, so
every line knows how many stand before it in the whole file. Lines that are no record of
their own are then joined to records within their split. Only records that cross a split, at most one per split, meet once more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _joined(at: str, text: str):
    """The texts of a group in order, with line breaks between them."""
    pieces = F.sort_array(F.collect_list(F.struct(at, text)))
    return F.array_join(F.transform(pieces, lambda p: p[text]), "\n")


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """(file, header, record): the text of every record of the CSV file(s) at ``path``.

    ``header`` marks the first record of each file. Blank lines between records are no
    records, and a carriage return at a record's end is not part of it. Cells that hold
    quotes must be quoted and their quotes doubled, as RFC 4180 says.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"), F.col("value").alias("line"))
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"')))
    lines = lines.withColumn("quotes", quotes)
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("file", "block").agg(F.sum("quotes").alias("_sum"))  # one row per split
    splits = splits.select("file", "block", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))

    split = Window.partitionBy("file", "block")
    so_far = split.orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lines = lines.repartition("file", "block").join(F.broadcast(splits), ["file", "block"])
    after = F.col("_before") + F.sum("quotes").over(so_far)
    lines = lines.withColumn("_open", after % 2 == 1).withColumn("_inside", (after - F.col("quotes")) % 2 == 1)
    lines = lines.where(F.col("_inside") | ~F.col("line").isin("", "\r"))
    # The piece 0 of a split goes on with the last piece of the split before.
    lines = lines.withColumn("piece", F.count_if(~F.col("_inside")).over(so_far))
    columns = ["file", "block", "piece", "record"]
    several = F.col("_inside") | F.col("_open")
    whole = lines.where(~several).withColumnRenamed("line", "record").select(columns)
    pieces = lines.where(several).groupBy("file", "block", "piece").agg(
        _joined("at", "line").alias("record"), F.max_by("_open", "at").alias("_open"))

    crosses = (F.col("piece") == 0) | F.col("_open")
    in_file = Window.partitionBy("file").orderBy("block", "piece")
    crossing = pieces.where(crosses).withColumn("_n", F.count_if(F.col("piece") > 0).over(in_file))
    crossing = crossing.withColumn("_place", F.struct("block", "piece")).groupBy("file", "_n").agg(
        F.min("_place").alias("_first"), _joined("_place", "record").alias("record"))
    records = whole.unionByName(pieces.where(~crosses).select(columns)).unionByName(
        crossing.select("file", "_first.block", "_first.piece", "record").select(columns))
    return records.select("file", ((F.col("block") == 0) & (F.col("piece") == 1)).alias("header"),
                          F.regexp_replace("record", r"\r\z", "").alias("record"))
