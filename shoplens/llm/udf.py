"""Per-text functions as Arrow-batched columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BATCH_ROWS = 1000


def text_column(prepare: Callable[[], Callable], schema: str, *columns: str | Column) -> Column:
    """Struct column of ``schema`` from ``prepare()(series, ...) -> rows``.

    ``prepare`` runs once per task, so tables and automata are built or fetched
    once. The function it returns gets one pandas Series per column and gives an
    iterable with one tuple per row. Null texts arrive as empty strings. The session's
    Arrow batches are set to ``BATCH_ROWS`` rows.
    """
    names = StructType.fromDDL(schema).names

    def run(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        work = prepare()
        for batch in batches:
            yield pd.DataFrame(list(work(*batch)), columns=names)

    def run_one(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        return run((batch,) for batch in batches)

    run.__annotations__ = {"batches": Iterator[tuple[pd.Series, ...]],
                           "return": Iterator[pd.DataFrame]}
    run_one.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    # Texts differ in length by orders of magnitude, so batches are held small.
    SparkSession.active().conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    # Otherwise a filter on the result would be pushed below it and run the function twice.
    wrapped = F.pandas_udf(run_one if len(columns) == 1 else run, schema).asNondeterministic()
    return wrapped(*[F.coalesce(F.col(c), F.lit("")) if isinstance(c, str) else c for c in columns])


def each(function: Callable[[str], tuple]) -> Callable:
    """Apply ``function`` to every text of a batch."""
    return lambda texts: map(function, texts)
