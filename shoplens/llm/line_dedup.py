"""Remove lines that many documents share.

Lines are exploded and normalised, and only a 128-bit hash of each goes through the
shuffle. A line found in many documents stays in the last of them and goes from the
others, whose remaining lines are put together again by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import col_of
from shoplens.session import ensure_checkpoint_dir

SPACE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
HASH = ["_h1", "_h2"]


def text_lines(text: str | Column) -> Column:
    """The lines of a text; null and empty texts have one empty line."""
    return F.split(F.coalesce(col_of(text), F.lit("")), "\n", -1)


def _hashed_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """(_id, _text, _at, _h1, _h2) of every line with ``min_chars`` characters or more."""
    key = F.btrim(F.col("_line"), F.lit(SPACE))
    lines = docs.select("_id", F.xxhash64("text").alias("_text"), F.posexplode(text_lines("text")).alias("_at", "_line"))
    lines = lines.select("_id", "_text", "_at", key.alias("_key")).where(F.length("_key") >= min_chars)
    key = F.translate("_key", UPPER, LOWER)
    return lines.select("_id", "_text", "_at", F.xxhash64(key).alias("_h1"), F.xxhash64(F.lit(1), key).alias("_h2"))


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Every document without the lines that ``min_docs`` documents or more share.

    Returns (``id_col``, n_lines, n_dropped, text); ``n_lines`` counts the lines before.
    Lines are equal if they are so without white space at both ends and with A-Z in lower
    case. Those of fewer than ``min_chars`` characters stay. The document with the largest
    id that holds a shared line keeps it, as often as it has it.

    Null and empty texts have one empty line. Rows that repeat an id count as one document
    for the number of documents that hold a line, and each row is cleaned. Null ids are one
    document, before all others. An empty table gives no rows. Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"))
    lines = _hashed_lines(docs, min_chars)
    holders = lines.select("_id", *HASH).distinct()
    shared = holders.groupBy(*HASH).agg(F.count("*").alias("_docs"), F.max("_id").alias("_last"))
    # Written out, so that Spark can split the lines equal to a very common one over many tasks.
    shared = shared.where(F.col("_docs") >= min_docs).select(*HASH, "_last").checkpoint()
    dropped = (lines.join(shared, HASH).where(~F.col("_id").eqNullSafe(F.col("_last")))
               .groupBy(F.col("_id").alias("_i"), F.col("_text").alias("_t"))
               .agg(F.collect_set("_at").alias("_dropped")))
    whole = docs.select("_id", F.xxhash64("text").alias("_text"), text_lines("text").alias("_lines"))
    found = whole.join(dropped, F.col("_id").eqNullSafe(F.col("_i")) & (F.col("_text") == F.col("_t")), "left")
    gone = F.coalesce("_dropped", F.array().cast("array<int>"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), gone)
    return found.select(F.col("_id").alias(id_col), F.size("_lines").cast("long").alias("n_lines"),
                        F.size(gone).cast("long").alias("n_dropped"),
                        F.array_join(F.transform(kept, lambda at: F.get("_lines", at)), "\n").alias("text"))
