"""Cleaning operators: mean and mode imputation, deduplication, derived columns.

Statistics for all columns are computed in one job each and come back to the
driver as at most one small row per column; the fill itself is a projection
with ``coalesce`` against literals, so no join or cross product is planned.
"""

from __future__ import annotations

from collections import defaultdict
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.operators.profile import numeric_columns, text_columns
from shoplens.sources.csv import qcol


def _nan_to_null(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return F.nanvl(c, F.lit(None).cast(dtype))
    return c


def _cells(df: DataFrame, values: list[Column]) -> DataFrame:
    """(k, v): every non-null value of column number k."""
    cells = F.array(*[F.struct(F.lit(i).alias("k"), v.alias("v")) for i, v in enumerate(values)])
    return df.select(F.explode(cells).alias("p")).select("p.k", "p.v").where(F.col("v").isNotNull())


def column_means(df: DataFrame, columns: list[str]) -> dict[str, float | None]:
    """Mean of each numeric column's values, to the last bit the same in any row order.

    A double is a whole number times a power of two. The whole numbers are summed exactly
    per column and power, and the few sums are added as fractions, so only the result is
    rounded. NaN counts as missing; a column without values has no mean.
    """
    if not columns:
        return {}
    types = {f.name: f.dataType for f in df.schema.fields}
    cells = _cells(df, [_nan_to_null(qcol(c), types[c]).cast("double") for c in columns])
    size = F.abs("v")
    countable = (size > 0) & (size < F.lit(float("inf")))
    power = F.when(countable, 53 - F.floor(F.log2(size))).otherwise(0).cast("int")
    half = F.shiftright("power", 1)  # the whole power may be too large for one double
    whole = F.col("v") * F.pow(F.lit(2.0), half) * F.pow(F.lit(2.0), F.col("power") - half)
    sums = cells.withColumn("power", power).groupBy("k", "power").agg(
        F.sum(F.when(countable, whole).cast("decimal(20,0)")).alias("whole"),
        F.sum(F.when(size == F.lit(float("inf")), F.col("v"))).alias("infinite"), F.count("*").alias("n"))
    total: dict[int, Fraction] = defaultdict(Fraction)
    count: dict[int, int] = defaultdict(int)
    infinite: dict[int, float] = defaultdict(float)
    for row in sums.collect():  # at most one row per column and power of two
        total[row["k"]] += int(row["whole"] or 0) / Fraction(2) ** row["power"]
        infinite[row["k"]] += row["infinite"] or 0.0
        count[row["k"]] += row["n"]
    return {c: (infinite[i] or float(total[i] / count[i])) if count[i] else None for i, c in enumerate(columns)}


def impute_mean(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Fill nulls in each numeric column with that column's mean.

    The mean is over the non-null values of all rows (copies included) and is
    not rounded; filled columns become double so an integer column can take a
    fractional mean. A column without any value stays null. NaN counts as a
    gap.
    """
    return _filled(df, column_means(df, columns or numeric_columns(df)), {})


def _filled(df: DataFrame, means: dict[str, float | None], modes: dict[str, str | None]) -> DataFrame:
    """``df`` with the gaps of the named columns filled."""
    def value(field: T.StructField) -> Column:
        c = qcol(field.name)
        if field.name in means:
            fill = F.lit(means[field.name]).cast("double")
            return F.coalesce(_nan_to_null(c, field.dataType).cast("double"), fill)
        return F.coalesce(c, F.lit(modes[field.name]).cast("string")) if field.name in modes else c

    return df.select(*[value(f).alias(f.name) for f in df.schema.fields])


START_CHARS = 32


def column_modes(df: DataFrame, columns: list[str]) -> dict[str, str | None]:
    """Most frequent non-null value of each column; ties go to the smallest.

    Values are counted by a 128-bit hash and their first characters, so long texts are not
    shuffled. The winner has the highest count and, of those, the smallest first characters;
    only if it has more characters than that, a second pass reads its text. Each count is a partial aggregate, so
    a value held by a third of all rows is collapsed before the shuffle. Strings compare by
    code point.
    """
    if not columns:
        return {}
    values = _cells(df, [qcol(c) for c in columns]).withColumns({
        "start": F.left("v", F.lit(START_CHARS)), "h1": F.xxhash64("v"), "h2": F.xxhash64(F.lit(1), "v")})
    digest = ["k", "start", "h1", "h2"]
    counted = values.groupBy(*digest).agg(F.count("*").alias("n"))
    best = counted.groupBy("k").agg(F.min(F.struct((-F.col("n")).alias("less"), "start")).alias("b")).collect()
    modes = {r["k"]: r["b"]["start"] for r in best}
    best = [r for r in best if len(modes[r["k"]]) == START_CHARS]
    if not best:
        return {c: modes.get(i) for i, c in enumerate(columns)}

    def any_of(test) -> Column:
        return reduce(lambda a, b: a | b, [(F.col("k") == r["k"]) & test(r["b"]) for r in best])

    likely = values.where(any_of(lambda b: F.col("start") == b["start"]))
    winners = likely.groupBy(*digest).agg(F.count("*").alias("n")).where(any_of(lambda b: F.col("n") == -b["less"]))
    found = likely.join(winners, digest, "left_semi").groupBy("k").agg(F.min("v").alias("mode"))
    modes |= {r["k"]: r["mode"] for r in found.collect()}
    return {c: modes.get(i) for i, c in enumerate(columns)}


def impute_mode(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Fill nulls in each text column with its most frequent value.

    Counting is exact text (case, spaces and Unicode form count) over all
    rows with copies; a tie goes to the smallest value in code-point order.
    Only columns that have a gap are counted; a column with no value stays
    null.
    """
    return _filled(df, {}, _modes_of_gaps(df, columns or text_columns(df)))


def _modes_of_gaps(df: DataFrame, columns: list[str]) -> dict[str, str | None]:
    """Modes of the columns that have a gap."""
    if not columns:
        return {}
    gaps = df.agg(*[F.count_if(qcol(c).isNull()) for c in columns]).first()
    return column_modes(df, [c for c, n in zip(columns, gaps) if n > 0])


def fill_gaps(df: DataFrame) -> DataFrame:
    """Mean filling of numeric columns and mode filling of text columns.

    Same result as ``impute_mode(impute_mean(df))``, as the two touch disjoint columns.
    """
    return _filled(df, column_means(df, numeric_columns(df)), _modes_of_gaps(df, text_columns(df)))


def drop_duplicates(df: DataFrame) -> DataFrame:
    """Each distinct row once; null equals null, text compares exactly."""
    return df.dropDuplicates()


def duplicates_removed(df: DataFrame) -> DataFrame:
    """One row: rows before, distinct rows after, and how many were removed.

    Rows are told apart by a 128-bit hash, so 16 bytes of each go through the one shuffle.
    Among 10^12 distinct rows, the odds that any two share a hash are about 1 in 10^14.
    """
    cells = [c for name in df.columns for c in (qcol(name), qcol(name).isNull())]  # a hash skips nulls
    per_row = df.groupBy(F.xxhash64(*cells), F.xxhash64(F.lit(1), *cells)).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows_before"),
        F.count(F.lit(1)).alias("rows_after"),
    ).select("rows_before", "rows_after",
             (F.col("rows_before") - F.col("rows_after")).alias("removed"))


def add_product(df: DataFrame, left: str, right: str, out: str) -> DataFrame:
    """Add ``out = left * right`` as double (no integer overflow).

    Both operands must be numeric columns; text that merely looks numeric
    (such as prices with thousands separators) is refused rather than cast.
    """
    numeric = set(numeric_columns(df))
    for name in (left, right):
        if name not in numeric:
            raise TypeError(f"column {name!r} is not numeric; parse it before multiplying")
    return df.withColumn(out, qcol(left).cast("double") * qcol(right).cast("double"))


def text_variants(df: DataFrame, column: str) -> DataFrame:
    """Spelling variants of a text column that differ only in case or spacing.

    One row per raw value whose normalized form (trimmed, inner runs of white
    space as one space, lower case) has two or more raw spellings:
    (normalized, variant, rows, is_most_common). The most common spelling of
    a group (ties to the smallest) is the natural value to map the others to.
    Values are counted per raw spelling first (partial aggregation), so the
    window below only sees one row per distinct spelling.
    """
    raw = qcol(column)
    per_value = df.where(raw.isNotNull()).groupBy(raw.alias("variant")).agg(
        F.count(F.lit(1)).alias("rows"))
    keyed = per_value.withColumn(
        "normalized", F.lower(F.trim(F.regexp_replace(F.col("variant"), r"(?U)\s+", " "))))
    group = Window.partitionBy("normalized")
    best = F.min_by(F.col("variant"), F.struct((-F.col("rows")).alias("n"), F.col("variant")))
    return (keyed.withColumn("_variants", F.count(F.lit(1)).over(group))
            .withColumn("_best", best.over(group))
            .where(F.col("_variants") >= 2)
            .select("normalized", "variant", "rows",
                    (F.col("variant") == F.col("_best")).alias("is_most_common")))
