"""Text preparation jobs over the stored tables; each takes (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import license_scan
from shoplens.llm.decontaminate import hit_words, with_benchmark_hits
from shoplens.llm.labelled import held_out
from shoplens.llm.line_dedup import drop_shared_lines
from shoplens.llm.mixing import mix_sources
from shoplens.llm.page_text import extract_pages
from shoplens.llm.pii import BASE_KINDS, personal_spans
from shoplens.llm.quality_model import score_quality
from shoplens.llm.repetition import repetition_rules
from shoplens.llm.simhash import near_duplicates
from shoplens.llm.token_count import count_tokens
from shoplens.llm.toxicity import score_toxicity
from shoplens.sources.tables import read_table


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page and its length in characters."""
    return extract_pages(read_table(spark, tables_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near duplicates it is in."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much personal data of each kind every document holds, and where."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", personal_spans().alias("s"))
    base = F.filter("s", lambda s: s["kind"].isin(*BASE_KINDS))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("s", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return docs.select("doc_id", *map(count, BASE_KINDS), _sha256(joined(base)).alias("base_sha256"),
                       joined(F.col("s")).alias("spans"))


def document_repetition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition statistics of every document, and whether it is kept."""
    return repetition_rules(read_table(spark, tables_dir, "documents"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the training mix takes from every document."""
    return mix_sources(read_table(spark, tables_dir, "documents"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document with the model in the folder ``TOKENIZER_DIR``."""
    return count_tokens(read_table(spark, tables_dir, "documents"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; 0.3 or more predicts good text."""
    scored = score_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document with the labelled examples nearest to it."""
    scored = score_toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return scored.select("doc_id", "toxicity").select(
        "doc_id", held_out("doc_id").alias("held_out"), "toxicity.score",
        (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"), "toxicity.evidence")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are the text of a known licence."""
    return license_scan.scan_licenses(read_table(spark, tables_dir, "documents"),
                                      license_scan.known_licenses(spark))


def document_benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document come from benchmark items, and which items."""
    found = with_benchmark_hits(read_table(spark, tables_dir, "documents").select("doc_id", "text"),
                                read_table(spark, tables_dir, "benchmark"))
    hits = hit_words()
    return found.select("doc_id", "_found").select(
        "doc_id", F.col("_found.n_words").alias("n_words"), hits.alias("n_hit"),
        F.size("_found.items").cast("long").alias("n_items"),
        _sha256(F.array_join("_found.items", ",")).alias("items_sha256"), (hits > 0).alias("contaminated"))


def document_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every document, how many of them go because others share them, and what stays."""
    return drop_shared_lines(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", _sha256(F.col("text")).alias("kept_sha256"))
