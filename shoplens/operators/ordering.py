"""Total orders over whole tables: positions 1..n without a single-task window.

``row_number().over(Window.orderBy(...))`` moves every row into one task.
Here the rows are range-partitioned and sorted by Spark, each task numbers its
own rows, and a table with one row per partition (bounded by the partition
count, not by the data) turns those local numbers into global positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import ensure_checkpoint_dir


def add_position(df: DataFrame, order: list[Column], name: str = "position",
                 num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row under ``order``.

    ``order`` must be a total order (end it with a unique key) so positions
    are deterministic. The sorted rows are checkpointed into the session's
    checkpoint folder so that the per-partition counts and the numbered rows
    come from one materialization, and lost executors recompute from it.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_rows = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id())
    )
    sorted_rows = sorted_rows.checkpoint(eager=True)
    # monotonically_increasing_id puts the partition index in the upper 31 bits
    # and the row's index within the partition in the lower 33 bits.
    local_index = F.col("_local") - F.shiftleft(F.col("_part").cast("long"), 33)
    counts = sorted_rows.groupBy("_part").agg(F.count("*").alias("_n"))
    # One row per partition: a single-task window over it is cheap.
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna(0, subset=["_offset"])
    return (
        sorted_rows.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + local_index + 1).cast("long"))
        .drop("_part", "_local", "_offset")
    )
