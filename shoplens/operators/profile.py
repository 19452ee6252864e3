"""Profiling a table: preview, shape, column profile, null counts, type selection.

Each profile is one aggregate over all columns at once (a single job), turned
into one row per column with ``inline``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.sources.csv import qcol

NUMERIC_KINDS = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)


def preview(df: DataFrame, n: int = 5, order: list[str] | None = None) -> DataFrame:
    """First ``n`` rows under a fixed order (all columns ascending, nulls first).

    Strings order by code point. ``orderBy`` followed by ``limit`` plans as a
    top-k per task plus a merge, not a full sort.
    """
    cols = order or df.columns
    return df.orderBy(*[qcol(c).asc_nulls_first() for c in cols]).limit(n)


def shape(df: DataFrame) -> DataFrame:
    """One row: row count and column count."""
    return df.select(F.lit(1).alias("_one")).agg(
        F.count(F.lit(1)).alias("row_count")).select(
        "row_count", F.lit(len(df.columns)).cast("int").alias("column_count"))


def _per_column(df: DataFrame, measure, value_name: str, with_type: bool) -> DataFrame:
    aggs = [measure(qcol(f.name), f.dataType).alias(f"_c{i}")
            for i, f in enumerate(df.schema.fields)]
    one_row = df.agg(*aggs)
    structs = []
    for i, field in enumerate(df.schema.fields):
        parts = [F.lit(i + 1).cast("int").alias("position"),
                 F.lit(field.name).alias("column_name")]
        if with_type:
            parts.append(F.lit(field.dataType.simpleString()).alias("data_type"))
        parts.append(F.col(f"_c{i}").cast("long").alias(value_name))
        structs.append(F.struct(*parts))
    return one_row.select(F.inline(F.array(*structs)))


def _null_or_nan(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def column_profile(df: DataFrame) -> DataFrame:
    """Position, name, type and non-null count of every column."""
    def measure(c, dtype):
        return F.count_if(~_null_or_nan(c, dtype))

    return _per_column(df, measure, "non_null_count", with_type=True)


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column (NaN counts as missing in float columns)."""
    def measure(c, dtype):
        return F.count_if(_null_or_nan(c, dtype))

    return _per_column(df, measure, "null_count", with_type=False).select(
        "column_name", "null_count")


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the numeric columns, in schema order (booleans are not numbers)."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_KINDS)]


def text_columns(df: DataFrame) -> list[str]:
    """Names of the string columns, in schema order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def select_by_type(df: DataFrame, kind: str) -> DataFrame:
    """Keep the numeric (``kind='number'``) or text (``kind='text'``) columns."""
    if kind == "number":
        names = numeric_columns(df)
    elif kind == "text":
        names = text_columns(df)
    else:
        raise ValueError(f"kind must be 'number' or 'text', not {kind!r}")
    return df.select(*[qcol(c) for c in names])
