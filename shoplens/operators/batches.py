"""Checks and decisions for incoming customer batches.

A batch is the rows of one ``batch_id``, as typed by the sender (all text),
with ``given_columns`` naming the columns it supplied. Deliveries repeat
whole batches, so rows equal in (batch_id, row_no) are one row.

The declared customers table (see :mod:`shoplens.sources.shop_schema`) sets
the rules: the id is a 64-bit integer, names, city and state hold at most 50
characters and email at most 100, the join date is a real calendar date,
``is_premium`` defaults to false when the column is omitted, and id and
email are unique.

:func:`decide_batches` decides which batches are appended. Batches are decided
in ascending ``batch_id`` against the stored table plus every batch accepted
before, which is a sequential rule; it is evaluated here without a loop over
batches: a batch with a fault of its own or a clash with the stored table is
rejected outright, and the remaining clashes between batches (shared ids or
emails) are resolved by rounds over a (batch, key) table, where a batch is
accepted once every lower batch sharing a key with it is rejected, and
rejected as soon as one of them is accepted (:func:`resolve_batches`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators.quality import null_in_required
from shoplens.session import ensure_checkpoint_dir

ROW_KEY = ["batch_id", "row_no"]
TEXT_LIMITS = {"first_name": 50, "last_name": 50, "email": 100, "city": 50, "state": 50}
REQUIRED = ["customer_id", "first_name", "last_name", "email", "city", "state", "join_date"]
CUSTOMER_COLUMNS = ["customer_id", "first_name", "last_name", "email", "city", "state",
                    "join_date", "is_premium"]
SIGNED_INTEGER = r"^[+-]?[0-9]+\z"
DATE_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
FLAG_TEXT = ("true", "false", "1", "0")


def distinct_rows(batches: DataFrame) -> DataFrame:
    """One row per (batch_id, row_no); second deliveries are identical copies."""
    return batches.dropDuplicates(ROW_KEY)


def parsed_customer_id(c: Column | None = None) -> Column:
    """The sent id as a 64-bit integer: spaces trimmed, sign and digits; else null."""
    text = F.trim(c if c is not None else F.col("customer_id"))
    return F.when(text.rlike(SIGNED_INTEGER), text.try_cast("bigint"))


def parsed_join_date(c: Column | None = None) -> Column:
    """year-month-day with a four-digit year and a real calendar date; else null."""
    text = c if c is not None else F.col("join_date")
    return F.when(text.rlike(DATE_TEXT), F.try_to_date(text, "yyyy-M-d"))


def parsed_flag(c: Column | None = None) -> Column:
    """true/1 and false/0 ignoring case and surrounding spaces; else null."""
    text = F.lower(F.trim(c if c is not None else F.col("is_premium")))
    return F.when(text.isin("true", "1"), F.lit(True)).when(text.isin("false", "0"), F.lit(False))


def premium_value() -> Column:
    """is_premium as stored: the declared default (false) when the batch omits it."""
    return F.when(~F.array_contains(F.col("given_columns"), "is_premium"), F.lit(False)).otherwise(
        parsed_flag())


def _type_failures() -> list[tuple[str, Column]]:
    """(column, failure) pairs; each failure is true only for a non-null bad value."""
    raw = F.col
    fails = [("customer_id", raw("customer_id").isNotNull() & parsed_customer_id().isNull())]
    for name in ("first_name", "last_name", "email", "city", "state"):
        fails.append((name, raw(name).isNotNull() & (F.length(raw(name)) > TEXT_LIMITS[name])))
    fails.append(("join_date", raw("join_date").isNotNull() & parsed_join_date().isNull()))
    fails.append(("is_premium", raw("is_premium").isNotNull()
                  & ~F.lower(F.trim(raw("is_premium"))).isin(*FLAG_TEXT)))
    return [(name, F.coalesce(bad, F.lit(False))) for name, bad in fails]


def type_violations(rows: DataFrame) -> DataFrame:
    """One row per non-null value that breaks its column's declared type or length."""
    found = F.filter(F.array(*[
        F.when(bad, F.struct(F.lit(name).alias("column_name"), F.col(name).alias("value")))
        for name, bad in _type_failures()
    ]), lambda x: x.isNotNull())
    return rows.select(*ROW_KEY, F.explode(found).alias("f")).select(
        *ROW_KEY, "f.column_name", "f.value")


def missing_required(rows: DataFrame) -> DataFrame:
    """One row per batch row and required column that is null."""
    return null_in_required(rows, ROW_KEY, REQUIRED)


def key_violations(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Reasons a row's customer id cannot be a new primary key.

    'null', 'malformed', 'repeated_in_batch' (two rows of the batch give the
    same integer) and 'already_stored'. Repeats are counted per
    (batch, id) with an aggregate, so no batch is gathered into one task.
    """
    keyed = rows.select(*ROW_KEY, "customer_id", parsed_customer_id().alias("_cid"))
    repeats = (keyed.where(F.col("_cid").isNotNull()).groupBy("batch_id", "_cid")
               .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
               .select("batch_id", "_cid", F.lit(True).alias("_repeated")))
    known = stored.select(F.col("customer_id").alias("_cid")).distinct().withColumn(
        "_stored", F.lit(True))
    flagged = keyed.join(repeats, ["batch_id", "_cid"], "left").join(known, "_cid", "left")
    reasons = F.filter(F.array(
        F.when(F.col("customer_id").isNull(), F.lit("null")),
        F.when(F.col("customer_id").isNotNull() & F.col("_cid").isNull(), F.lit("malformed")),
        F.when(F.col("_repeated"), F.lit("repeated_in_batch")),
        F.when(F.col("_stored"), F.lit("already_stored")),
    ), lambda x: x.isNotNull())
    return flagged.select(*ROW_KEY, "customer_id", F.explode(reasons).alias("reason"))


def email_conflicts(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Per batch and non-null email: rows using it, and whether it is stored."""
    per_batch = rows.where(F.col("email").isNotNull()).groupBy("batch_id", "email").agg(
        F.count(F.lit(1)).alias("rows_in_batch"))
    known = stored.where(F.col("email").isNotNull()).select("email").distinct().withColumn(
        "_stored", F.lit(True))
    return per_batch.join(known, "email", "left").select(
        "batch_id", "email", "rows_in_batch",
        F.coalesce(F.col("_stored"), F.lit(False)).alias("already_stored"),
    ).where((F.col("rows_in_batch") > 1) | F.col("already_stored"))


def batch_defaults(rows: DataFrame) -> DataFrame:
    """The is_premium each row gets: false when omitted, else the sent flag."""
    return rows.select(*ROW_KEY, premium_value().alias("is_premium"))


def conformed_rows(rows: DataFrame) -> DataFrame:
    """Batch rows typed as the customers table declares them, plus batch_id."""
    return rows.select(
        "batch_id",
        parsed_customer_id().alias("customer_id"),
        "first_name", "last_name", "email", "city", "state",
        parsed_join_date().alias("join_date"),
        premium_value().alias("is_premium"),
    )


# Reasons a batch is rejected on its own, in the order they are reported.
OWN_FAULTS = ("type_violation", "missing_required", "id_repeated_in_batch",
              "email_repeated_in_batch", "id_already_stored", "email_already_stored")
CLASH_WITH_ACCEPTED = "clash_with_accepted_batch"


def own_faults(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """(batch_id, reason) for every fault a batch has on its own or against ``stored``."""
    type_bad = F.exists(F.array(*[bad for _, bad in _type_failures()]), lambda x: x)
    missing = F.exists(F.array(*[F.col(c).isNull() for c in REQUIRED]), lambda x: x)
    row_faults = rows.select(
        "batch_id",
        F.explode(F.filter(F.array(
            F.when(type_bad, F.lit("type_violation")),
            F.when(missing, F.lit("missing_required")),
        ), lambda x: x.isNotNull())).alias("reason"))
    keyed = rows.select("batch_id", parsed_customer_id().alias("_cid"), "email")
    id_repeats = (keyed.where(F.col("_cid").isNotNull()).groupBy("batch_id", "_cid").count()
                  .where(F.col("count") > 1)
                  .select("batch_id", F.lit("id_repeated_in_batch").alias("reason")))
    email_repeats = (keyed.where(F.col("email").isNotNull()).groupBy("batch_id", "email").count()
                     .where(F.col("count") > 1)
                     .select("batch_id", F.lit("email_repeated_in_batch").alias("reason")))
    stored_ids = stored.select(F.col("customer_id").alias("_cid"))
    stored_emails = stored.where(F.col("email").isNotNull()).select("email")
    id_clash = keyed.join(stored_ids, "_cid", "left_semi").select(
        "batch_id", F.lit("id_already_stored").alias("reason"))
    email_clash = keyed.join(stored_emails, "email", "left_semi").select(
        "batch_id", F.lit("email_already_stored").alias("reason"))
    return (row_faults.unionByName(id_repeats).unionByName(email_repeats)
            .unionByName(id_clash).unionByName(email_clash).distinct())


def resolve_batches(keys: DataFrame) -> DataFrame:
    """Accept/reject batches that share keys, in ascending batch_id order.

    ``keys`` holds distinct (batch_id, key) for candidate batches. Returns
    (batch_id, accepted) for every candidate. In each round the batches that
    come first on all their keys are accepted and the others on those keys
    rejected; only undecided batches go on, so there are as many rounds as the
    longest chain of clashing batches.
    """
    ensure_checkpoint_dir(keys.sparkSession)
    keys = keys.checkpoint(eager=True)
    sharing = keys.groupBy("key").agg(F.count(F.lit(1)).alias("_holders")).where(
        F.col("_holders") > 1).select("key")
    clashing = keys.join(sharing, "key", "left_semi").select("batch_id").distinct()
    live = keys.join(clashing, "batch_id", "left_semi").checkpoint(eager=True)
    decided = keys.select("batch_id").distinct().join(clashing, "batch_id", "left_anti").withColumn(
        "accepted", F.lit(True))
    while not live.isEmpty():
        first = live.groupBy("key").agg(F.min("batch_id").alias("_first"))
        won = live.join(first, "key").groupBy("batch_id").agg(
            F.bool_and(F.col("batch_id") == F.col("_first")).alias("accepted"))
        taken = live.join(won.where("accepted"), "batch_id", "left_semi").select("key").distinct()
        settled = live.join(taken, "key", "left_semi").select("batch_id").distinct().join(
            won, "batch_id").checkpoint(eager=True)
        decided = decided.unionByName(settled)
        live = live.join(settled, "batch_id", "left_anti").checkpoint(eager=True)
    return decided


def decide_batches(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Decide each batch: (batch_id, row_count, accepted).

    ``rows`` are distinct batch rows; ``stored`` is the customers table the
    batches are appended to. A batch is rejected if any row breaks a declared
    type or length, lacks a required value, repeats an id or email within the
    batch, clashes with a stored id or email, or shares an id or email with
    an earlier accepted batch.
    """
    counts = rows.groupBy("batch_id").agg(F.count(F.lit(1)).alias("row_count"))
    faulty = own_faults(rows, stored).select("batch_id").distinct()
    candidates = rows.join(faulty, "batch_id", "left_anti")
    keys = candidates.select(
        "batch_id",
        F.explode(F.filter(F.array(
            F.concat(F.lit("id:"), parsed_customer_id().cast("string")),
            F.concat(F.lit("email:"), F.col("email")),
        ), lambda x: x.isNotNull())).alias("key"),
    ).distinct()
    candidate_ids = candidates.select("batch_id").distinct()
    resolved = resolve_batches(keys.unionByName(
        candidate_ids.select("batch_id", F.concat(F.lit("batch:"), F.col("batch_id").cast("string"))
                             .alias("key"))))
    return counts.join(resolved, "batch_id", "left").select(
        "batch_id", "row_count", F.coalesce(F.col("accepted"), F.lit(False)).alias("accepted"))


def decision_reasons(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Each batch's decision with the first rule a rejected batch breaks.

    (batch_id, row_count, accepted, reason): reason is null for an accepted
    batch, the first of :data:`OWN_FAULTS` that applies, or
    'clash_with_accepted_batch' when only an earlier accepted batch stands in
    the way.
    """
    rank = F.array_position(F.array(*[F.lit(r) for r in OWN_FAULTS]), F.col("reason"))
    first = own_faults(rows, stored).groupBy("batch_id").agg(
        F.min_by("reason", rank).alias("_own"))
    return decide_batches(rows, stored).join(first, "batch_id", "left").select(
        "batch_id", "row_count", "accepted",
        F.when(~F.col("accepted"), F.coalesce(F.col("_own"), F.lit(CLASH_WITH_ACCEPTED)))
        .alias("reason"))
