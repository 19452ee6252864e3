"""Checks and decisions for incoming product batches.

A row is a plain list of values as typed. ``given_columns`` names the columns
they fill, in that order; without it they fill all columns of the products
table in table order. Columns that aren't named become null.

A row is bad if a column name is null, unknown or repeated, if there are more
or fewer values than columns, if a text is too long or a number isn't one or
doesn't fit its type, or if its product id is null, repeated in the batch or
already stored. One bad row rejects the whole batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators.batches import SIGNED_INTEGER, resolve_batches
from shoplens.sources.shop_schema import PRODUCTS

NUMBER_TEXT = {"product_id": SIGNED_INTEGER, "stock_qty": SIGNED_INTEGER,
               "unit_price": r"^[+-]?[0-9]{1,8}(\.[0-9]{1,2})?\z"}


def _given() -> Column:
    return F.coalesce("given_columns", F.array(*[F.lit(c) for c in PRODUCTS.column_names]))


def _cell(name: str) -> Column:
    """The text that a row gives for column ``name``; null if it gives none."""
    at = F.array_position(_given(), F.lit(name)).cast("int")
    return F.when(at > 0, F.get("cells", at - 1))


def _typed(name: str) -> Column:
    """The value for column ``name`` as the table stores it; null if it doesn't fit."""
    if name not in NUMBER_TEXT:
        return _cell(name)
    kind = next(c.type for c in PRODUCTS.columns if c.name == name)
    text = F.trim(_cell(name))
    return F.when(text.rlike(NUMBER_TEXT[name]), text.try_cast(kind))


def conformed_rows(rows: DataFrame) -> DataFrame:
    """Batch rows typed as the products table declares them, plus batch_id."""
    return rows.select("batch_id", *[_typed(c).alias(c) for c in PRODUCTS.column_names])


def _row_is_bad() -> Column:
    """Whether a row breaks a rule on its own."""
    given, names = _given(), PRODUCTS.column_names
    known = F.forall(given, lambda c: F.coalesce(c.isin(*names), F.lit(False)))
    fitting = known & (F.size(F.array_distinct(given)) == F.size(given)) & (F.size(given) == F.size("cells"))
    faults = [~F.coalesce(fitting, F.lit(False)), _typed("product_id").isNull()]
    faults += [F.length(_cell(c.name)) > c.max_length for c in PRODUCTS.columns if c.max_length]
    faults += [_cell(c).isNotNull() & _typed(c).isNull() for c in NUMBER_TEXT]
    return F.exists(F.array(*faults), lambda bad: F.coalesce(bad, F.lit(False)))


def decide_batches(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Decide each batch: (batch_id, row_count, accepted).

    ``rows`` are distinct batch rows; ``stored`` is the products table. Batches
    are judged in ascending batch_id, each against the table and the batches
    accepted before it.
    """
    judged = rows.select("batch_id", _typed("product_id").alias("key"), _row_is_bad().alias("bad"))
    counts = judged.groupBy("batch_id").agg(F.count(F.lit(1)).alias("row_count"))
    repeated = judged.where("key IS NOT NULL").groupBy("batch_id", "key").count().where("count > 1")
    clashing = judged.join(stored.select(F.col("product_id").alias("key")), "key", "left_semi")
    faulty = judged.where("bad").select("batch_id").unionByName(repeated.select("batch_id")).unionByName(
        clashing.select("batch_id")).distinct()
    resolved = resolve_batches(judged.select("batch_id", "key").join(faulty, "batch_id", "left_anti"))
    return counts.join(resolved, "batch_id", "left").select(
        "batch_id", "row_count", F.coalesce("accepted", F.lit(False)).alias("accepted"))
