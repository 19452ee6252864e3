"""CSV files with a header: reading with type inference, and writing.

Reading follows the usual data-frame conventions for scraped CSV files:

* a cell is missing when it is null or its whole text is one of
  :data:`MISSING_TOKENS` (case and spaces count, so ``-`` or ``Null`` are
  text);
* each column gets one type over all rows, the first that fits of bigint,
  double, boolean and string (see :func:`infer_types`).

Spark reads every cell as a string, one aggregate decides all column types at
once (one row of statistics comes back to the driver) and a projection casts.
Quoted commas, doubled quotes and line breaks stay inside their cell;
whitespace is never trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.session import ensure_checkpoint_dir
from shoplens.sources.csv_records import csv_records

# Cell texts that mean "missing" when they are the whole cell: the empty
# string and the default missing-value markers of common CSV readers.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
BOOLEAN_TEXT = ("True", "False")

# Options that keep cell text byte for byte: RFC 4180 quoting with doubled
# quotes, no trimming.
_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    "encoding": "UTF-8",
}
_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}


def qcol(name: str) -> Column:
    """Column by exact name, also when the name holds dots or spaces."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_missing(c: Column) -> Column:
    """True when a cell is null or one of the missing-value tokens."""
    return c.isNull() | c.isin(*MISSING_TOKENS)


# Kinds of cell text, as bit flags: which kinds occur in a column decides its type.
MISSING, WHOLE, PLAIN, BOOLEAN, TEXT = 1, 2, 4, 8, 16


def cell_kind(c: Column) -> Column:
    """The kind of one cell: missing, whole number, other plain number, True/False, text."""
    return (F.when(is_missing(c), F.lit(MISSING))
            .when(c.rlike(WHOLE_NUMBER) & c.try_cast("bigint").isNotNull(), F.lit(WHOLE))
            .when(c.rlike(PLAIN_NUMBER), F.lit(PLAIN))
            .when(c.isin(*BOOLEAN_TEXT), F.lit(BOOLEAN))
            .otherwise(F.lit(TEXT)))


def type_of_kinds(kinds: int) -> str:
    """First type that fits a column in which the cell kinds ``kinds`` (flags) occur."""
    if kinds & ~WHOLE == 0:
        return "bigint"
    if kinds & ~(MISSING | WHOLE | PLAIN) == 0:
        return "double"
    if kinds == BOOLEAN:
        return "boolean"
    return "string"


def infer_types(cells: DataFrame) -> dict[str, str]:
    """Choose one type per string column; one aggregate over all rows.

    bigint: no missing cell and every cell a whole number within 64 bits;
    double: every non-missing cell a plain number (sign, digits, optional
    fraction or exponent, no separators); boolean: no missing cell and every
    cell ``True`` or ``False``; otherwise string. Each cell is classified
    once and each column keeps only the set of kinds it has seen (a
    ``bit_or``), so the aggregate stays small however many columns there are.
    """
    kinds = cells.agg(*[
        F.bit_or(cell_kind(qcol(name))).alias(f"k{i}")
        for i, name in enumerate(cells.columns)
    ]).collect()[0]
    return {name: type_of_kinds(kinds[f"k{i}"] or 0) for i, name in enumerate(cells.columns)}


def apply_types(cells: DataFrame, types: dict[str, str]) -> DataFrame:
    """Null the missing cells and cast each column to its chosen type."""
    out = []
    for name in cells.columns:
        c = qcol(name)
        kind = types.get(name, "string")
        value = F.when(~is_missing(c), c)
        if kind == "bigint":
            value = value.cast("bigint")
        elif kind == "double":
            value = value.try_cast("double")
        elif kind == "boolean":
            value = value == F.lit("True")
        out.append(value.alias(name))
    return cells.select(*out)


def type_cells(cells: DataFrame) -> DataFrame:
    """Typed rows of a table of raw CSV cells (all columns string)."""
    return apply_types(cells, infer_types(cells))


def _outgrows_a_split(spark: SparkSession, path: str) -> bool:
    """True when a file at ``path`` is larger than what one task reads."""
    largest = spark.read.format("binaryFile").load(path).agg(F.max("length")).first()[0]
    return (largest or 0) > spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def read_csv_cells(spark: SparkSession, path: str, multi_line: bool = True,
                   misfits: str | None = None) -> DataFrame:
    """Every record of the CSV file(s) at ``path`` as raw string cells.

    Records may span lines, and cells with quotes must be quoted as RFC 4180 says. Where a
    file is larger than ``spark.sql.files.maxPartitionBytes``, many tasks share it, at the
    price of a shuffle. ``multi_line=False`` is for files in which no cell holds a line
    break: they are shared without one.

    Of a record with more or fewer cells than there are headings, the surplus is lost or
    the rest is null. With ``misfits``, a column of that name holds the text of each such
    record, and null for the others.
    """
    reader = spark.read.options(**_READ_OPTIONS, multiLine=True)
    names = reader.csv(path).columns  # reads the first record only
    schema = T.StructType([T.StructField(name, T.StringType()) for name in names])
    options = {}
    if misfits:
        schema, options = schema.add(misfits, T.StringType()), {"columnNameOfCorruptRecord": misfits}
    if not multi_line or not _outgrows_a_split(spark, path):
        return spark.read.schema(schema).options(**_READ_OPTIONS, **options, multiLine=multi_line).csv(path)
    columns = ", ".join(f"`{name.replace('`', '``')}` string" for name in schema.names)
    options = _READ_OPTIONS | options | {"header": "false", "multiLine": "true"}
    return csv_records(spark, path).where(~F.col("header")).select(
        F.from_csv("record", columns, options).alias("cells")).select("cells.*")


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             parse_once: bool = False, multi_line: bool = True) -> DataFrame:
    """Read CSV with a header, nulling missing-value tokens and typing columns.

    Without ``schema`` the types are inferred over all rows; with it, the
    columns are cast to the given types (no inference pass). With
    ``parse_once`` the parsed cells are checkpointed first, so a job that
    makes several passes over the result parses the text only once. ``multi_line``
    is that of ``read_csv_cells``.
    """
    cells = read_csv_cells(spark, path, multi_line)
    if parse_once:
        ensure_checkpoint_dir(spark)
        cells = cells.checkpoint(eager=True)
    if schema is None:
        return type_cells(cells)
    types = {f.name: f.dataType.simpleString() for f in schema.fields}
    out = []
    for f in schema.fields:
        c = qcol(f.name)
        value = F.when(~is_missing(c), c)
        if isinstance(f.dataType, T.BooleanType):
            value = (F.when(value.isin("True", "true", "TRUE"), F.lit(True))
                     .when(value.isin("False", "false", "FALSE"), F.lit(False)))
        elif not isinstance(f.dataType, T.StringType):
            value = value.cast(types[f.name])
        out.append(value.alias(f.name))
    return cells.select(*out)


def write_csv(df: DataFrame, path: str) -> None:
    """Write all rows and columns as CSV with a header, replacing ``path``.

    Every value is quoted, so padding, commas, quotes and line breaks come
    back unchanged; null is written as an empty unquoted cell. Booleans are
    written as ``True``/``False`` so that reading the file infers them again.
    Each task writes its own part file; there is no index column.
    """
    cols = [
        F.when(qcol(f.name), F.lit("True")).when(~qcol(f.name), F.lit("False")).alias(f.name)
        if isinstance(f.dataType, T.BooleanType) else qcol(f.name)
        for f in df.schema.fields
    ]
    df.select(*cols).write.mode("overwrite").options(**_WRITE_OPTIONS).csv(path)
