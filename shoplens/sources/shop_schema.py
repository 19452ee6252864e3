"""The shop database: declared tables, their constraints, and checked appends.

Registered in the session catalog, the tables have Spark's own text lengths and
defaults, which also hold for a plain ``INSERT``. Spark enforces neither required
values nor keys nor references, so batches go through :func:`checked_append`: the
batch is conformed to the declared types, every row is checked against the batch
itself and the rows already stored, and the batch is appended whole, in one step, only
when no row breaks a constraint. Check and append assume a single writer per table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.session import ensure_checkpoint_dir
from shoplens.sources.storage import append_whole, load_folder, path_exists, read_appended


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    type: str                     # Spark SQL type name, e.g. "int", "decimal(10,2)"
    max_length: int | None = None  # VARCHAR(n): at most n characters
    required: bool = False
    default: str = "NULL"         # SQL expression

    @property
    def declaration(self) -> str:
        """The column as ``CREATE TABLE`` states it."""
        kind = self.type if self.max_length is None else f"VARCHAR({self.max_length})"
        return f"`{self.name}` {kind}" + (" NOT NULL" if self.required else "") + (
            "" if self.default == "NULL" else f" DEFAULT {self.default}")


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[ColumnSpec, ...]
    primary_key: str
    unique: tuple[str, ...] = ()
    foreign_keys: dict[str, tuple[str, str]] = field(default_factory=dict)

    @property
    def schema(self) -> T.StructType:
        return T.StructType([
            T.StructField(c.name, T._parse_datatype_string(c.type), not c.required
                          and c.name != self.primary_key)
            for c in self.columns
        ])

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]


# The declared shop tables: ids are BIGINT, names VARCHAR(50), email
# VARCHAR(100) unique, prices DECIMAL(10,2), totals DECIMAL(12,2), discount
# percent DECIMAL(5,2), is_premium BOOLEAN DEFAULT FALSE.
CUSTOMERS = TableSpec(
    "customers",
    (
        ColumnSpec("customer_id", "bigint", required=True),
        ColumnSpec("first_name", "string", 50, required=True),
        ColumnSpec("last_name", "string", 50, required=True),
        ColumnSpec("email", "string", 100, required=True),
        ColumnSpec("city", "string", 50, required=True),
        ColumnSpec("state", "string", 50, required=True),
        ColumnSpec("join_date", "date", required=True),
        ColumnSpec("is_premium", "boolean", default="false"),
    ),
    primary_key="customer_id",
    unique=("email",),
)
PRODUCTS = TableSpec(
    "products",
    (
        ColumnSpec("product_id", "bigint", required=True),
        ColumnSpec("product_name", "string", 100),
        ColumnSpec("category", "string", 50),
        ColumnSpec("brand", "string", 50),
        ColumnSpec("unit_price", "decimal(10,2)"),
        ColumnSpec("stock_qty", "int"),
    ),
    primary_key="product_id",
)
ORDERS = TableSpec(
    "orders",
    (
        ColumnSpec("order_id", "bigint", required=True),
        ColumnSpec("customer_id", "bigint"),
        ColumnSpec("order_date", "date"),
        ColumnSpec("status", "string", 20),
        ColumnSpec("total_amount", "decimal(12,2)"),
    ),
    primary_key="order_id",
    foreign_keys={"customer_id": ("customers", "customer_id")},
)
ORDER_ITEMS = TableSpec(
    "order_items",
    (
        ColumnSpec("item_id", "bigint", required=True),
        ColumnSpec("order_id", "bigint"),
        ColumnSpec("product_id", "bigint"),
        ColumnSpec("quantity", "int"),
        ColumnSpec("unit_price", "decimal(10,2)"),
        ColumnSpec("discount_pct", "decimal(5,2)"),
    ),
    primary_key="item_id",
    foreign_keys={"order_id": ("orders", "order_id"), "product_id": ("products", "product_id")},
)
SHOP_SCHEMA = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)


def table_location(root: str, spec: TableSpec) -> str:
    """Folder of a declared table under the database root."""
    return f"{root.rstrip('/')}/{spec.name}"


def create_shop_database(spark: SparkSession, root: str, database: str | None = None,
                         make_current: bool = False) -> dict[str, str]:
    """Create the four empty, typed shop tables under ``root`` (skipping existing ones).

    With ``database``, the database is also created in the session catalog
    and each table is declared there over its folder, so it can be queried and
    inserted into by name (``SELECT * FROM shop.orders``). Spark then refuses texts
    that are too long and fills omitted columns with their defaults. With
    ``make_current`` it also becomes the session's current database.
    """
    locations = {}
    for spec in SHOP_SCHEMA:
        path = table_location(root, spec)
        if not path_exists(spark, path):
            spark.createDataFrame([], spec.schema).write.parquet(path)
        locations[spec.name] = path
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        for spec in SHOP_SCHEMA:
            name = f"`{database}`.`{spec.name}`"
            columns = ", ".join(c.declaration for c in spec.columns)
            location = locations[spec.name].replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
                      f"OPTIONS (recursiveFileLookup 'true') LOCATION '{location}'")
            spark.sql(f"REFRESH TABLE {name}")
        if make_current:
            spark.catalog.setCurrentDatabase(database)
    return locations


def read_stored(spark: SparkSession, root: str, spec: TableSpec) -> DataFrame:
    """The rows stored in a declared table, with its declared schema."""
    return read_appended(spark, table_location(root, spec), spec.schema)


def conform(batch: DataFrame, spec: TableSpec) -> DataFrame:
    """Batch columns cast to the declared types, defaults for omitted columns.

    A value that does not fit its type becomes null here; :func:`row_faults`
    flags it from the original value.
    """
    present = set(batch.columns)
    cols = []
    for c in spec.columns:
        if c.name in present:
            cols.append(F.col(c.name).try_cast(c.type).alias(c.name))
        else:
            cols.append(F.expr(c.default).cast(c.type).alias(c.name))
    return batch.select(*cols)


def _fits(c: ColumnSpec, value: Column) -> Column:
    """False when a non-null value does not fit the declared type or length."""
    ok = value.isNull() | value.try_cast(c.type).isNotNull()
    if c.max_length is not None:
        ok = ok & (value.isNull() | (F.length(value.cast("string")) <= c.max_length))
    return ok


def row_faults(spark: SparkSession, batch: DataFrame, spec: TableSpec, root: str) -> DataFrame:
    """The batch with a boolean ``_bad`` per row (copies are separate rows).

    A row is bad when its key is null, held by another batch row or already
    stored; a required value is null; a unique value is held by another row
    or stored; a value does not fit its type or length; or a non-null
    foreign key matches no stored parent row.
    """
    present = set(batch.columns)
    stored = read_stored(spark, root, spec)
    checks = []
    for c in spec.columns:
        if c.name not in present:
            if c.required and c.default == "NULL":
                checks.append(F.lit(True))
            continue
        checks.append(~_fits(c, F.col(c.name)))
        if c.required or c.name == spec.primary_key:
            checks.append(F.col(c.name).isNull())
    flagged = batch.withColumn("_row_bad", F.exists(F.array(*checks), lambda x: x)
                               if checks else F.lit(False))
    for key in (spec.primary_key, *spec.unique):
        key_type = next(c.type for c in spec.columns if c.name == key)
        counts = (flagged.where(F.col(key).isNotNull())
                  .groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("_n")))
        held = counts.where(F.col("_n") > 1).select("_k")
        stored_keys = stored.where(F.col(key).isNotNull()).select(
            F.col(key).cast("string").alias("_k"))
        clashing = held.select(F.col("_k").cast("string").alias("_k")).unionByName(
            stored_keys.join(counts.select(F.col("_k").cast("string").alias("_k")), "_k",
                             "left_semi")
        ).distinct().withColumn(f"_clash_{key}", F.lit(True))
        flagged = flagged.join(
            clashing, F.col(key).try_cast(key_type).cast("string") == F.col("_k"), "left"
        ).drop("_k")
    for key, (parent, parent_key) in spec.foreign_keys.items():
        parent_spec = next(s for s in SHOP_SCHEMA if s.name == parent)
        parent_keys = read_stored(spark, root, parent_spec).select(
            F.col(parent_key).cast("long").alias("_p"), F.lit(True).alias(f"_ref_{key}"))
        flagged = flagged.join(parent_keys, F.col(key).cast("long") == F.col("_p"), "left").drop(
            "_p")
    bad = F.col("_row_bad")
    for key in (spec.primary_key, *spec.unique):
        bad = bad | F.coalesce(F.col(f"_clash_{key}"), F.lit(False))
    for key in spec.foreign_keys:
        bad = bad | (F.col(key).isNotNull() & F.col(f"_ref_{key}").isNull())
    return flagged.withColumn("_bad", bad)


def checked_append(spark: SparkSession, batch: DataFrame, spec: TableSpec, root: str,
                   materialize: bool = True, load_id: str | None = None) -> dict[str, object]:
    """Append ``batch`` to the declared table only if no row breaks a constraint.

    The batch is first checkpointed, so the rows checked are exactly the rows
    appended even if its source changes meanwhile; ``materialize=False``
    skips that for sources that cannot change, such as a Parquet snapshot,
    which saves a full copy of a large batch. It is checked in one job;
    if it is clean it is conformed and appended. Readers see all of its rows
    or none, so an append stopped half way is simply run again. A rerun of a
    finished one finds every key already stored and appends nothing; with a
    ``load_id`` (letters, digits and hyphens) that names the batch, it is
    recognised and reported as accepted. Returns rows offered, bad rows and
    whether the batch was accepted. A column that the table doesn't have is
    an error, as a misspelt name would otherwise be replaced by its default.
    """
    location = table_location(root, spec)
    if load_id and path_exists(spark, load_folder(location, load_id)):
        rows = spark.read.schema(spec.schema).parquet(load_folder(location, load_id)).count()
        return {"table_name": spec.name, "rows_offered": rows, "bad_rows": 0, "accepted": True}
    unknown = sorted(set(batch.columns) - set(spec.column_names))
    if unknown:
        raise ValueError(f"{spec.name} has no columns {', '.join(unknown)}")
    if materialize:
        ensure_checkpoint_dir(spark)
        batch = batch.checkpoint(eager=True)
    flagged = row_faults(spark, batch, spec, root)
    stats = flagged.agg(F.count(F.lit(1)).alias("offered"),
                        F.count_if(F.col("_bad")).alias("bad")).collect()[0]
    accepted = stats["bad"] == 0
    if accepted and stats["offered"] > 0:
        append_whole(conform(batch, spec), location, load_id)
        spark.catalog.refreshByPath(location)
    return {"table_name": spec.name, "rows_offered": int(stats["offered"]),
            "bad_rows": int(stats["bad"]), "accepted": bool(accepted)}
