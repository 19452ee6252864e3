"""Loading jobs: checked appends into the shop database and whole-batch loads.

Both jobs leave a table unchanged for a rejected batch and are safe to rerun:
the shop load because a rerun finds every key already stored, the
batch loads because every decision is recorded in a decision log before rows
are appended, and the append step only adds rows of logged, accepted batches
that are not in the table yet. A job stopped anywhere can be started again
and converges to the same table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import batches as B
from shoplens.operators import product_batches as P
from shoplens.session import ensure_checkpoint_dir, fresh_work_dir
from shoplens.sources import shop_schema as S
from shoplens.sources.storage import has_data
from shoplens.sources.tables import BATCH_TABLE, read_table

DECISION_SCHEMA = "batch_id bigint, row_count bigint, accepted boolean"
CUSTOMER_SCHEMA = ("customer_id bigint, first_name string, last_name string, email string, "
                   "city string, state string, join_date date, is_premium boolean")
PRODUCT_SCHEMA = ("product_id bigint, product_name string, category string, brand string, "
                  "unit_price decimal(10,2), stock_qty int")


@dataclass(frozen=True)
class BatchTable:
    """A table that grows by whole batches."""

    schema: str
    key: str
    conform: Callable[[DataFrame], DataFrame]  # batch rows -> batch_id and typed columns
    decide: Callable[[DataFrame, DataFrame], DataFrame]  # batch rows, stored rows -> decisions


CUSTOMER_TABLE = BatchTable(CUSTOMER_SCHEMA, "customer_id", B.conformed_rows, B.decide_batches)
PRODUCT_TABLE = BatchTable(PRODUCT_SCHEMA, "product_id", P.conformed_rows, P.decide_batches)


# ---------------------------------------------------------------------------
# Incoming batches
# ---------------------------------------------------------------------------

def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if has_data(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def _stored_rows(spark: SparkSession, table: BatchTable, path: str, base: DataFrame | None) -> DataFrame:
    """The table's rows: the read-only base (if any) plus the rows appended so far."""
    appended = _read_or_empty(spark, path, table.schema)
    return appended if base is None else base.select(appended.columns).unionByName(appended)


def _judged_path(log_path: str) -> str:
    """Where the rows that decisions were made on are kept, beside the log."""
    return log_path.rstrip("/") + "_rows"


def sync_accepted_rows(spark: SparkSession, table: BatchTable, path: str, log_path: str,
                       base: DataFrame | None = None) -> None:
    """Append the judged rows of accepted batches that the table does not hold yet.

    Only rows that a logged decision was made on are appended, never rows of
    the batch that arrive later. Accepted rows carry keys that were new when
    decided, so "not held yet" is an anti join on the key; running this
    twice appends nothing.
    """
    log = spark.read.schema(DECISION_SCHEMA + ", load_id string").parquet(log_path)
    accepted = log.where(F.col("accepted")).select("batch_id", "load_id")
    rows = spark.read.parquet(_judged_path(log_path))
    stored = _stored_rows(spark, table, path, base)
    pending = (table.conform(rows.join(accepted, ["batch_id", "load_id"], "left_semi"))
               .join(stored.select(table.key), table.key, "left_anti")
               .select(stored.columns))
    pending = pending.checkpoint(eager=True)
    if not pending.isEmpty():
        pending.write.mode("append").parquet(path)


def load_batches(spark: SparkSession, batches: DataFrame, table: BatchTable, path: str,
                 log_path: str, base: DataFrame | None = None) -> DataFrame:
    """Decide and append batches; returns the decision log.

    The table is the rows at ``path`` plus, when given, ``base``: a read-only
    table the batches are checked against but never written to (so a stored
    table can be extended without being copied). Accepted rows are appended
    at ``path``; ``log_path`` holds one decision per batch. Batches already in
    the log (second deliveries, reruns) are skipped. Each remaining batch is
    decided whole, in ascending batch_id, against the table plus the batches
    accepted before it.
    """
    ensure_checkpoint_dir(spark)
    rows = B.distinct_rows(batches)
    if has_data(spark, log_path):
        # Finish the appends of an earlier run that stopped after logging.
        sync_accepted_rows(spark, table, path, log_path, base)
    log = _read_or_empty(spark, log_path, DECISION_SCHEMA)
    pending = rows.join(log.select("batch_id"), "batch_id", "left_anti")
    if not pending.isEmpty():
        load_id = uuid.uuid4().hex
        pending.withColumn("load_id", F.lit(load_id)).write.mode("append").parquet(_judged_path(log_path))
        pending = spark.read.parquet(_judged_path(log_path)).where(F.col("load_id") == load_id)
        decisions = table.decide(pending, _stored_rows(spark, table, path, base))
        decisions.withColumn("load_id", F.lit(load_id)).write.mode("append").parquet(log_path)
        sync_accepted_rows(spark, table, path, log_path, base)
    return _read_or_empty(spark, log_path, DECISION_SCHEMA)


def load_customer_batches(spark: SparkSession, batches: DataFrame, customers_path: str,
                          log_path: str, base_customers: DataFrame | None = None) -> DataFrame:
    """:func:`load_batches` into the customers table."""
    return load_batches(spark, batches, CUSTOMER_TABLE, customers_path, log_path, base_customers)


def product_batch_insert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert every stored product batch, given by position or by column list, into products.

    As in :func:`customer_batch_load`, appended rows go to a new folder and the
    stored products are only read.
    """
    work = fresh_work_dir(spark, "product-batch-insert")
    return load_batches(
        spark, read_table(spark, tables_dir, "product_batches"), PRODUCT_TABLE,
        f"{work}/products_added", f"{work}/decisions", base=read_table(spark, tables_dir, "products"))


def customer_batch_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every stored batch on top of the stored customers table.

    The stored table is the read-only base; appended rows and the decision
    log go to a new folder under the session's checkpoint folder, so the
    stored tables are never modified or copied.
    """
    work = fresh_work_dir(spark, "customer-batch-load")
    return load_customer_batches(
        spark, read_table(spark, tables_dir, BATCH_TABLE), f"{work}/customers_added",
        f"{work}/decisions", base_customers=read_table(spark, tables_dir, "customers"))


def customer_batch_decision_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored batch's load decision and, if rejected, the first rule it breaks.

    Decided as :func:`customer_batch_load` decides them, against the stored
    customers, without writing anything.
    """
    return B.decision_reasons(_rows(spark, tables_dir), read_table(spark, tables_dir, "customers"))


def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.distinct_rows(read_table(spark, tables_dir, BATCH_TABLE))


def customer_batch_type_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch values that do not fit the declared customer types or lengths."""
    return B.type_violations(_rows(spark, tables_dir))


def customer_batch_missing_required(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch rows with a null required value, one row per column."""
    return B.missing_required(_rows(spark, tables_dir))


def customer_batch_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch customer ids that are null, malformed, repeated or already stored."""
    return B.key_violations(_rows(spark, tables_dir), read_table(spark, tables_dir, "customers"))


def customer_batch_email_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch emails repeated in their batch or already stored."""
    return B.email_conflicts(_rows(spark, tables_dir), read_table(spark, tables_dir, "customers"))


def customer_batch_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The is_premium value each batch row gets."""
    return B.batch_defaults(_rows(spark, tables_dir))


# ---------------------------------------------------------------------------
# Shop database
# ---------------------------------------------------------------------------

SOURCE_OF = {"customers": "customers", "products": "products", "orders": "shop_orders",
             "order_items": "order_items"}


def load_shop_tables(spark: SparkSession, sources: dict[str, DataFrame], root: str,
                     snapshots: bool = False, database: str | None = None,
                     load_id: str | None = None) -> DataFrame:
    """Offer each source table as one batch, parents first; one result row per table.

    ``database`` names the tables in the session catalog. A load that stopped can be run
    again with its ``load_id``: it goes on with the first table that isn't stored yet.

    ``snapshots=True`` says the sources cannot change during the load (stored
    Parquet tables), so they are checked and appended without first being
    copied to the checkpoint folder.
    """
    S.create_shop_database(spark, root, database)
    results = [S.checked_append(spark, sources[spec.name], spec, root, not snapshots, load_id)
               for spec in S.SHOP_SCHEMA]
    return spark.createDataFrame(
        [(r["table_name"], r["rows_offered"], r["bad_rows"], r["accepted"]) for r in results],
        "table_name string, rows_offered bigint, bad_rows bigint, accepted boolean")


def shop_checked_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the stored shop tables into a new shop database with checks.

    The database has the name of its new folder, such as ``shop_0f3a9c61d2e4``.
    """
    root = fresh_work_dir(spark, "shop")
    database = root.rsplit("/", 1)[1].replace("-", "_")
    sources = {name: read_table(spark, tables_dir, src) for name, src in SOURCE_OF.items()}
    return load_shop_tables(spark, sources, root, snapshots=True, database=database)
