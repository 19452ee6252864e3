"""Prepare a document corpus for language-model training, stage by stage.

Each stage takes (spark, docs, tables_dir), where docs are the documents that the stage
before kept. ``run`` writes every stage's result to the session's shared checkpoint folder
and reads it again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.decontaminate import remove_benchmark_text
from shoplens.llm.mixing import mix_sources
from shoplens.llm.pii import mask_personal_data
from shoplens.llm.simhash import near_duplicates
from shoplens.llm.toxicity import score_toxicity
from shoplens.session import fresh_work_dir
from shoplens.sources.tables import read_table


def _recount(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def _unused(docs: DataFrame, name: str) -> str:
    """``name``, with underscores in front until ``docs`` has no such column."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with a toxicity score below one half.

    Null and empty texts have a low score and stay; repeated rows are judged alike; an empty
    table gives no rows; all columns stay.
    """
    name = _unused(docs, "_toxicity")
    scored = score_toxicity(docs, read_table(spark, tables_dir, "labels"), name=name)
    return scored.where(F.col(f"{name}.score") < 0.5).drop(name)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each group of near duplicates: that with the smallest id.

    Null ids come last, and of rows with the same id the first in the table stays. Null and
    empty texts are one group. An empty table gives no rows; all columns stay. ``docs`` has to
    be a stored table: its rows are numbered by their place, which must be the same when it is
    read again.
    """
    row = _unused(docs, "_row")
    numbered = docs.withColumn(row, F.monotonically_increasing_id())
    ranked = numbered.select("text", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id",
                                              F.col(row).alias("row")).alias("place"))
    groups = near_duplicates(ranked, id_col="place")
    copies = groups.where("place.row != component_id.row").select(F.col("place.row").alias(row))
    return numbered.join(copies, row, "left_anti").select(docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without benchmark passages; those mostly made of them go.

    Null and empty texts stay; repeated rows are treated alike; an empty table gives no rows;
    all columns stay.
    """
    return _recount(remove_benchmark_text(docs, read_table(spark, tables_dir, "benchmark")))


def mask_pii(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with personal data masked.

    Every row stays, also with a null, empty or repeated text, and so do all columns.
    """
    return _recount(mask_personal_data(docs))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in the mix, with how often each is in it (epochs) and the words taken.

    Rows that repeat an id are taken equally often. Where ``docs`` has a column of the same
    name as one of the mix, that of the mix gets the prefix ``mix_``.
    """
    columns = {c: f"mix_{c}" if c in docs.columns else c
               for c in ("size", "source_size", "target", "epochs", "taken")}
    key = _unused(docs, "_id")
    taken = mix_sources(docs).groupBy(F.col("doc_id").alias(key)).agg(
        *[F.max(c).alias(name) for c, name in columns.items()])
    return docs.join(taken.where(F.col(columns["epochs"]) > 0), F.col("doc_id").eqNullSafe(F.col(key))).drop(key)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_text),
    ("personal_data", mask_pii),
    ("mixing", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    folder = fresh_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
