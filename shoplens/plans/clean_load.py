"""Row-by-row load of the shop tables: good rows are stored, the others quarantined.

Each row is judged against the declared tables of :mod:`shoplens.sources.shop_schema`,
parents before children, so every stored reference has its parent. A rejected row is
kept whole in a quarantine with the first reason that applies.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.plans.loads import SOURCE_OF
from shoplens.plans.reports import lines_once
from shoplens.session import ensure_checkpoint_dir, fresh_work_dir
from shoplens.sources import shop_schema as S
from shoplens.sources.storage import has_data, read_appended
from shoplens.sources.tables import read_table

REFERENCE_REASONS = {"customer_id": "unknown_customer", "order_id": "unknown_order",
                     "product_id": "unknown_product"}


def _any(tests: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, [F.coalesce(t, F.lit(False)) for t in tests], F.lit(False))


def judged_rows(spark: SparkSession, rows: DataFrame, spec: S.TableSpec, root: str) -> DataFrame:
    """``rows`` with the column ``reason``: why a row can't be stored, or null.

    Of the rows that share a unique value and have no fault of their own, the one with the
    smallest id is stored. References are looked up among the stored parent rows.
    """
    missing = [F.col(c.name).isNull() for c in spec.columns if c.required]
    long = [F.length(c.name) > c.max_length for c in spec.columns if c.max_length]
    reason = F.when(_any(missing), "missing_value").when(_any(long), "too_long")
    rows = rows.withColumn("reason", reason)
    for name in spec.unique:
        # Written out before the join, so that a value held by very many rows can be split.
        first = (rows.where(F.col("reason").isNull()).groupBy(F.col(name).alias("_value"))
                 .agg(F.min(spec.primary_key).alias("_first"), F.count(F.lit(1)).alias("_n"))
                 .where("_n > 1").drop("_n").checkpoint())
        later = F.col(spec.primary_key) > F.col("_first")
        rows = rows.join(first, F.col(name) == F.col("_value"), "left").withColumn(
            "reason", F.coalesce("reason", F.when(later, f"duplicate_{name}"))).drop("_value", "_first")
    for name, (parent, parent_key) in spec.foreign_keys.items():
        parent_spec = next(s for s in S.SHOP_SCHEMA if s.name == parent)
        parents = S.read_stored(spark, root, parent_spec).select(F.col(parent_key).alias("_parent"))
        unknown = F.col(name).isNotNull() & F.col("_parent").isNull()
        rows = rows.join(parents, F.col(name) == F.col("_parent"), "left").withColumn(
            "reason", F.coalesce("reason", F.when(unknown, REFERENCE_REASONS[name]))).drop("_parent")
    return rows


def _append_new(rows: DataFrame, path: str, key: str) -> None:
    """Append the rows whose key the table at ``path`` doesn't hold yet."""
    spark = rows.sparkSession
    if has_data(spark, path):
        held = read_appended(spark, path, rows.schema).select(F.col(key).alias("_held"))
        rows = rows.join(held, F.col(key).eqNullSafe(F.col("_held")), "left_anti")
    rows.write.mode("append").parquet(path)


def load_clean_rows(spark: SparkSession, sources: dict[str, DataFrame], root: str,
                    quarantine: str) -> DataFrame:
    """Store the good rows of each source table under ``root`` and the others under
    ``quarantine``; returns (table, row_id, reason) of the quarantined rows.

    ``sources`` maps the declared table names to rows with unique ids. The load can be
    repeated after a stop at any point: rows already stored or quarantined aren't added again.
    """
    ensure_checkpoint_dir(spark)
    S.create_shop_database(spark, root)
    rejected = []
    for spec in S.SHOP_SCHEMA:
        key, path = spec.primary_key, f"{quarantine}/{spec.name}"
        judged = judged_rows(spark, sources[spec.name], spec, root).checkpoint()
        _append_new(judged.where(F.col("reason").isNotNull()), path, key)
        _append_new(S.conform(judged.where(F.col("reason").isNull()), spec), S.table_location(root, spec), key)
        rejected.append(spark.read.schema(judged.schema).parquet(path).select(
            F.lit(spec.name).alias("table_name"), F.col(key).alias("row_id"), "reason"))
    return reduce(DataFrame.unionByName, rejected)


def shop_clean_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the stored shop tables row by row; the rejected rows by source table, with reasons."""
    work = fresh_work_dir(spark, "shop-clean-load")
    sources = {name: read_table(spark, tables_dir, source) for name, source in SOURCE_OF.items()}
    sources["order_items"] = lines_once(sources["order_items"])
    rejected = load_clean_rows(spark, sources, f"{work}/shop", f"{work}/quarantine")
    source = F.when(F.col("table_name") == "orders", SOURCE_OF["orders"]).otherwise(F.col("table_name"))
    return rejected.withColumn("table_name", source)
