"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def read_parquet_stream(spark: SparkSession, path: str, schema, files_per_trigger: int | None = None
                        ) -> DataFrame:
    """Parquet files landing in ``path`` as a stream, oldest files first.

    A micro-batch takes all files that have landed, or at most ``files_per_trigger``.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


AVAILABLE_NOW = {"availableNow": True}


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an available-now query to drain its input, surfacing failures."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
