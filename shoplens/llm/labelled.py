"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_col: str | Column) -> Column:
    """Whether a document is kept from training: crc32 of its id, as text, divides by 5."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, text, label) of at most ``max_rows`` labelled documents that aren't held out.

    Labels are taken in the order of a hash of their ids, so the sample is spread over the
    table and the same on every run. As its size is bounded, it is broadcast to ``docs``.
    """
    chosen = (labels.where(~held_out(id_col) & F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "id", "label").limit(max_rows))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "id")
