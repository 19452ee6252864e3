"""Data quality checks. Each returns the offending rows or keys; empty is a pass.

Keys are counted with partial aggregation, so a key held by a third of the
table is collapsed map-side; foreign-key checks are anti joins, which never
multiply rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.sources.csv import qcol


def _keyed(key: str, collation: str | None) -> Column:
    c = qcol(key)
    return F.collate(c, collation).alias(key) if collation else c


def repeated_values(df: DataFrame, key: str, count_name: str = "count",
                    collation: str | None = None) -> DataFrame:
    """Values of ``key`` held by more than one row; all nulls form one group.

    Text compares exactly by default; a ``collation`` such as
    ``'UNICODE_CI_AI'`` makes values differing only in case or accents equal
    (such keys fall back from hash to sort aggregation).
    """
    return df.groupBy(_keyed(key, collation)).agg(F.count(F.lit(1)).alias(count_name)).where(
        F.col(count_name) > 1)


def primary_key_violations(df: DataFrame, key: str, count_name: str = "row_count") -> DataFrame:
    """Key values held by more than one row, plus the null key if any row lacks one."""
    return df.groupBy(qcol(key)).agg(F.count(F.lit(1)).alias(count_name)).where(
        (F.col(count_name) > 1) | qcol(key).isNull())


def unique_violations(stored: DataFrame | None, batch: DataFrame, key: str,
                      count_name: str = "count", collation: str | None = None) -> DataFrame:
    """Non-null values repeated within the batch or already in ``stored``; nulls never clash."""
    values = batch.select(qcol(key).alias(key))
    if stored is not None:
        values = values.unionByName(stored.select(qcol(key).alias(key)))
    return repeated_values(values.where(F.col(key).isNotNull()), key, count_name, collation)


def rows_matching(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows for which ``predicate`` is true (a null predicate does not match)."""
    return df.where(predicate)


def null_in_required(df: DataFrame, id_columns: list[str], required: list[str]) -> DataFrame:
    """One row per row and required column whose value is null, naming the column."""
    flagged = F.filter(
        F.array(*[F.when(qcol(c).isNull(), F.lit(c)) for c in required]),
        lambda x: x.isNotNull(),
    )
    return df.select(*[qcol(c) for c in id_columns], F.explode(flagged).alias("column_name"))


def missing_references(child: DataFrame, parent: DataFrame, key: str,
                       parent_key: str | None = None) -> DataFrame:
    """Child rows whose non-null ``key`` matches no parent row (null passes)."""
    parent_keys = parent.select(qcol(parent_key or key).alias("_parent_key"))
    return child.where(qcol(key).isNotNull()).join(
        parent_keys, qcol(key) == F.col("_parent_key"), "left_anti")
