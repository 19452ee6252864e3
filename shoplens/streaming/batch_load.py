"""Customer batches loaded continuously as they arrive.

Every micro-batch runs the same whole-batch load as the batch job
(:func:`shoplens.plans.loads.load_customer_batches`): batches already in the
decision log, such as second deliveries, are skipped; the others are decided
in ascending batch_id against the customers table, which already holds the
batches accepted in earlier micro-batches. Decisions are logged before rows
are appended and the append only adds missing rows of logged, accepted
batches, so a restart at any point neither loses nor repeats a batch.

A batch may arrive in several files. As batches arrive by rising id, one is complete once a
higher one is seen; until then its rows wait in a folder beside the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.plans.loads import DECISION_SCHEMA, load_customer_batches
from shoplens.sources.storage import has_data
from shoplens.streaming.common import AVAILABLE_NOW, read_parquet_stream, run_until_caught_up


def _waiting_path(log_path: str, epoch: int | None = None) -> str:
    """Folder of the batch that was not known to be complete after micro-batch ``epoch``."""
    return f"{log_path.rstrip('/')}_waiting" + ("" if epoch is None else f"/epoch={epoch}")


def _waiting_rows(spark: SparkSession, path: str, schema) -> DataFrame:
    if not has_data(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).select(schema.names)


def load_complete_batches(arrived: DataFrame, epoch: int, customers_path: str, log_path: str,
                          base_customers: DataFrame | None = None) -> None:
    """Load the batches that are complete after micro-batch ``epoch``; the newest one waits.

    Each micro-batch has its own waiting rows, so one that is repeated after a stop starts
    from the same rows.
    """
    spark = arrived.sparkSession
    rows = _waiting_rows(spark, _waiting_path(log_path, epoch - 1), arrived.schema).unionByName(arrived)
    newest = rows.agg(F.max("batch_id")).first()[0]
    rows.where(F.col("batch_id") == newest).write.mode("overwrite").parquet(_waiting_path(log_path, epoch))
    load_customer_batches(spark, rows.where(F.col("batch_id") < newest), customers_path, log_path, base_customers)


def start_batch_load(spark: SparkSession, source: str, schema, customers_path: str,
                     log_path: str, checkpoint: str, base_customers: DataFrame | None = None,
                     trigger: dict | None = None, files_per_trigger: int | None = None) -> StreamingQuery:
    """Start loading batch files landing in ``source``.

    ``customers_path`` and ``base_customers`` are as in
    :func:`shoplens.plans.loads.load_customer_batches`. The newest batch waits until a
    higher one arrives.
    """
    batches = read_parquet_stream(spark, source, schema, files_per_trigger)

    def load(batch: DataFrame, epoch: int) -> None:
        load_complete_batches(batch, epoch, customers_path, log_path, base_customers)

    return (batches.writeStream.foreachBatch(load)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or AVAILABLE_NOW)).start())


def run_batch_load(spark: SparkSession, source: str, schema, customers_path: str,
                   log_path: str, checkpoint: str, base_customers: DataFrame | None = None,
                   files_per_trigger: int | None = None) -> DataFrame:
    """Process every batch file available in ``source``; returns the decision log.

    All that is there counts as complete, so the newest batch is loaded too.
    """
    run_until_caught_up(start_batch_load(spark, source, schema, customers_path, log_path,
                                         checkpoint, base_customers,
                                         files_per_trigger=files_per_trigger))
    waiting = _waiting_rows(spark, _waiting_path(log_path), schema)
    load_customer_batches(spark, waiting, customers_path, log_path, base_customers)
    return spark.read.schema(DECISION_SCHEMA).parquet(log_path)
