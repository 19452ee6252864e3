"""Mix document sources to target weights by weighted sampling without replacement.

Every document gets an exponential key, -ln(u) / weight, with u fixed by its id and text
(Efraimidis and Spirakis, 2006). Within a source the documents with the smallest
keys come first. A source whose target is 2.4 times its size gives two complete
epochs, then its first documents by key until the running sum of sizes is nearest
to the remaining 0.4.

Everything is a DataFrame expression. The documents are cut into ranges of source and key
that hold equally many, so a source with a third of all rows is sorted by many tasks; the
running sum adds the totals of the earlier ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.ordering import add_position
from shoplens.session import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def symbol_weight(text: Column, size: Column) -> Column:
    """Quality weight from 0.1 (a symbol or more a word) to 1 (none)."""
    symbols = F.length(text) - F.length(F.translate(text, SYMBOLS, ""))
    return F.greatest(F.lit(0.1), F.lit(1.0) - F.coalesce(symbols / F.greatest(size, F.lit(1)),
                                                          F.lit(0.0)))


def source_targets(sources: DataFrame, weights: tuple[int, ...], max_epochs: int) -> DataFrame:
    """Add ``target`` to rows (source, source_size): shares of the whole by weight, none
    above ``max_epochs`` times its source; the excess goes to the others by weight."""
    order = [F.col("source").asc_nulls_last()]
    ranked = add_position(sources, order, "_place")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = ranked.withColumn("_weight", F.element_at(
        cycle, (F.pmod(F.col("_place") - 1, F.lit(len(weights))) + 1).cast("int")))
    most = F.col("source_size") * F.lit(max_epochs)
    level = 0.0
    while True:  # the level only rises, and each turn fills at least one more source
        full = most <= F.lit(level) * F.col("_weight")
        total, filled, open_weight = ranked.agg(
            F.sum("source_size"), F.sum(F.when(full, most).otherwise(0)),
            F.sum(F.when(~full, F.col("_weight")).otherwise(0.0))).first()
        if not open_weight or (total - filled) / open_weight <= level:
            break
        level = (total - filled) / open_weight
    return ranked.select("source", "source_size", F.least(
        most.cast("double"), F.lit(level) * F.col("_weight")).alias("target"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", weights: tuple[int, ...] = (1, 2, 3),
                max_epochs: int = 3, seed: int = 7) -> DataFrame:
    """How many words the mix takes from each document.

    Returns (``id_col``, size, source_size, target, epochs, taken): ``epochs`` is how
    often the whole document is in the mix and ``taken`` is epochs * size. A null text
    has size 0 and a null source is a source of its own, placed last. Rows that repeat an
    id, or have none, are separate documents; equal rows are interchangeable. An empty table
    gives no rows. Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.col(text_col)
    sized = docs.select(F.col(id_col).alias("_id"), F.col(source_col).alias("source"),
                        word_count(text).alias("size"), text.alias("_text"))
    uniform = (F.shiftrightunsigned(F.xxhash64("_id", "_text", F.lit(seed)), 11) + F.lit(0.5)) / F.lit(2.0**53)
    key = -F.log(uniform) / symbol_weight(F.col("_text"), F.col("size"))
    sized = sized.select("_id", "source", "size", F.xxhash64("_text").alias("_tie"), key.alias("_key"))
    order = ["_key", "_id", "_tie"]
    sized = sized.checkpoint().repartitionByRange("source", *order).withColumn("_range", F.spark_partition_id())
    sized = sized.checkpoint()
    per_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(per_source, weights, max_epochs)
    whole = F.floor(F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
                    .otherwise(0.0) + F.lit(1e-9))
    plan = targets.select(F.col("source").alias("_s"), "source_size", "target", whole.alias("_whole"))
    placed = sized.join(plan, F.col("source").eqNullSafe(F.col("_s")), "left")
    earlier = Window.partitionBy("source").orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1)
    ranges = sized.groupBy("source", "_range").agg(F.sum("size").alias("_sum")).select(
        F.col("source").alias("_s2"), F.col("_range").alias("_r2"),
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("source", "_range").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    running = placed.withColumn("_upto", F.sum("size").over(within)).join(
        ranges, F.col("source").eqNullSafe(F.col("_s2")) & (F.col("_range") == F.col("_r2")), "left")
    rest = F.col("target") - F.col("_whole") * F.col("source_size")
    extra = (F.col("_before") + F.col("_upto") - F.col("size") / 2 <= rest) & (rest > 0)
    epochs = (F.col("_whole") + extra.cast("int")).cast("long")
    return running.select(F.col("_id").alias(id_col), "size", "source_size", "target",
                          epochs.alias("epochs"), (epochs * F.col("size")).alias("taken"))
