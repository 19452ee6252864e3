"""Customer batch loads against the one-batch-at-a-time rule, and reruns."""

import datetime as dt
from decimal import Decimal
import re
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shoplens.operators import batches as B
from shoplens.plans import loads
from shoplens.sources import shop_schema as S


def _parse_id(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -(2 ** 63) <= v < 2 ** 63 else None


def _valid_date(text):
    if not re.fullmatch(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", text):
        return False
    y, m, d = (int(x) for x in text.split("-"))
    try:
        dt.date(y, m, d)
        return True
    except ValueError:
        return False


def _row_ok(r):
    required = ["customer_id", "first_name", "last_name", "email", "city", "state", "join_date"]
    if any(r[c] is None for c in required):
        return False
    if _parse_id(r["customer_id"]) is None:
        return False
    for c, n in B.TEXT_LIMITS.items():
        if r[c] is not None and len(r[c]) > n:
            return False
    if not _valid_date(r["join_date"]):
        return False
    if r["is_premium"] is not None and r["is_premium"].strip(" ").lower() not in B.FLAG_TEXT:
        return False
    return True


def sequential_decisions(tables_dir):
    """Decide batches one at a time in ascending id, as the load rule states."""
    rows = pq.read_table(f"{tables_dir}/customer_batches.parquet").to_pylist()
    cust = pq.read_table(f"{tables_dir}/customers.parquet").to_pylist()
    ids = {c["customer_id"] for c in cust}
    emails = {c["email"] for c in cust if c["email"] is not None}
    distinct = {}
    for r in rows:
        distinct.setdefault((r["batch_id"], r["row_no"]), r)
    by_batch = {}
    for (b, _), r in distinct.items():
        by_batch.setdefault(b, []).append(r)
    out = {}
    for b in sorted(by_batch):
        rs = by_batch[b]
        ok = all(_row_ok(r) for r in rs)
        bids = [_parse_id(r["customer_id"]) for r in rs]
        bemails = [r["email"] for r in rs if r["email"] is not None]
        ok = ok and len(set(bids)) == len(bids) and not (set(bids) & ids)
        ok = ok and len(set(bemails)) == len(bemails) and not (set(bemails) & emails)
        if ok:
            ids |= set(bids)
            emails |= set(bemails)
        out[b] = (len(rs), ok)
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_batch_load_matches_sequential_rule(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    got = {r.batch_id: (r.row_count, r.accepted)
           for r in loads.customer_batch_load(spark, tables).collect()}
    assert got == sequential_decisions(tables)


def _customers(spark, tables):
    return spark.read.parquet(f"{tables}/customers.parquet")


def test_rerun_and_resume_append_nothing_twice(spark, sf_tiny):
    work = tempfile.mkdtemp(prefix="batch-load-")
    target, log = f"{work}/customers", f"{work}/log"
    batches = spark.read.parquet(f"{sf_tiny}/customer_batches.parquet")
    _customers(spark, sf_tiny).select(*B.CUSTOMER_COLUMNS).write.parquet(target)
    first = loads.load_customer_batches(spark, batches, target, log)
    decisions = {r.batch_id: r.accepted for r in first.collect()}
    size = spark.read.parquet(target).count()
    accepted_rows = sum(r.row_count for r in first.collect() if r.accepted)
    assert size == _customers(spark, sf_tiny).count() + accepted_rows
    again = loads.load_customer_batches(spark, batches, target, log)
    assert {r.batch_id: r.accepted for r in again.collect()} == decisions
    assert spark.read.parquet(target).count() == size


def test_base_table_is_never_written(spark, sf_tiny):
    work = tempfile.mkdtemp(prefix="batch-load-")
    batches = spark.read.parquet(f"{sf_tiny}/customer_batches.parquet")
    base = _customers(spark, sf_tiny)
    out = loads.load_customer_batches(spark, batches, f"{work}/added", f"{work}/log",
                                      base_customers=base)
    accepted_rows = sum(r.row_count for r in out.collect() if r.accepted)
    assert spark.read.parquet(f"{work}/added").count() == accepted_rows
    assert base.count() == spark.read.parquet(f"{sf_tiny}/customers.parquet").count()


def test_resume_after_stop_between_log_and_append(spark, sf_tiny, monkeypatch):
    work = tempfile.mkdtemp(prefix="batch-load-")
    target, log = f"{work}/customers", f"{work}/log"
    batches = spark.read.parquet(f"{sf_tiny}/customer_batches.parquet")
    base = _customers(spark, sf_tiny)
    base.select(*B.CUSTOMER_COLUMNS).write.parquet(target)
    # Simulate a stop: decisions logged, rows not yet appended.
    with monkeypatch.context() as stopped:
        stopped.setattr(loads, "sync_accepted_rows", lambda *args: None)
        loads.load_customer_batches(spark, batches, target, log)
    assert spark.read.parquet(target).count() == base.count()
    resumed = loads.load_customer_batches(spark, batches, target, log)
    accepted_rows = sum(r.row_count for r in resumed.collect() if r.accepted)
    assert spark.read.parquet(target).count() == base.count() + accepted_rows
    stored = spark.read.parquet(target)
    assert stored.groupBy("customer_id").count().where(F.col("count") > 1).count() == 0


def test_shop_load_rejects_bad_batches_and_rerun_appends_nothing(spark):
    # Made-up customers and orders.
    root = tempfile.mkdtemp(prefix="shop-db-")
    good = spark.createDataFrame(
        [(1, "Ada", "Lane", "a@x.io", "Oslo", "North", dt.date(2024, 1, 2), True),
         (2, "Bo", "Ek", "b@x.io", "Oslo", "North", dt.date(2024, 1, 3), None)],
        "customer_id bigint, first_name string, last_name string, email string, city string, "
        "state string, join_date date, is_premium boolean")
    S.create_shop_database(spark, root)
    first = S.checked_append(spark, good, S.CUSTOMERS, root)
    assert first == {"table_name": "customers", "rows_offered": 2, "bad_rows": 0,
                     "accepted": True}
    again = S.checked_append(spark, good, S.CUSTOMERS, root)
    assert again["accepted"] is False and again["bad_rows"] == 2
    assert S.read_stored(spark, root, S.CUSTOMERS).count() == 2
    orders = spark.createDataFrame(
        [(10, 1, dt.date(2024, 2, 1), "Delivered", Decimal("5.00")), (11, 99, None, None, None)],
        "order_id bigint, customer_id bigint, order_date date, status string, "
        "total_amount decimal(12,2)")
    result = S.checked_append(spark, orders, S.ORDERS, root)
    assert result["bad_rows"] == 1 and result["accepted"] is False
    assert S.read_stored(spark, root, S.ORDERS).count() == 0


def test_omitted_default_and_explicit_null(spark):
    # Made-up customers: one batch omits is_premium, the other sends a null.
    root = tempfile.mkdtemp(prefix="shop-db-")
    S.create_shop_database(spark, root)
    omitted = spark.createDataFrame(
        [(1, "Ada", "Lane", "a@x.io", "Oslo", "North", dt.date(2024, 1, 2))],
        "customer_id bigint, first_name string, last_name string, email string, city string, "
        "state string, join_date date")
    S.checked_append(spark, omitted, S.CUSTOMERS, root)
    explicit = spark.createDataFrame(
        [(2, "Bo", "Ek", "b@x.io", "Oslo", "North", dt.date(2024, 1, 3), None)],
        "customer_id bigint, first_name string, last_name string, email string, city string, "
        "state string, join_date date, is_premium boolean")
    S.checked_append(spark, explicit, S.CUSTOMERS, root)
    got = {r.customer_id: r.is_premium for r in S.read_stored(spark, root, S.CUSTOMERS).collect()}
    assert got == {1: False, 2: None}


def test_decision_reasons_agree_with_load(spark, sf_small):
    reasons = {r.batch_id: (r.row_count, r.accepted, r.reason)
               for r in loads.customer_batch_decision_reasons(spark, sf_small).collect()}
    decisions = sequential_decisions(sf_small)
    assert {b: (n, a) for b, (n, a, _) in reasons.items()} == decisions
    for n, accepted, reason in reasons.values():
        assert (reason is None) == accepted
        assert accepted or reason in B.OWN_FAULTS + (B.CLASH_WITH_ACCEPTED,)


CUSTOMER = "customer_id bigint, first_name string, last_name string, email string, city string, state string, join_date date"


def made_up_customers(spark, n):
    return spark.createDataFrame([(i, "Ada", "Lane", f"{i}@x.io", "Oslo", "North", dt.date(2024, 1, 2))
                                  for i in range(n)], CUSTOMER)


@pytest.mark.parametrize("stop", ["write", "rename"])
def test_stopped_append_shows_nothing_and_can_be_repeated(spark, monkeypatch, stop):
    root = tempfile.mkdtemp(prefix="shop-db-")
    S.create_shop_database(spark, root)
    batch = made_up_customers(spark, 40).repartition(4)

    def stopped(rows, path, load_id=None):
        # A stop while the rows are written leaves some files, one before the rename all of them.
        written = rows.limit(10) if stop == "write" else rows
        written.write.parquet(f"{path}/_loading-stopped")
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(S, "append_whole", stopped)
        with pytest.raises(InterruptedError):
            S.checked_append(spark, batch, S.CUSTOMERS, root, load_id="day-1")
    assert S.read_stored(spark, root, S.CUSTOMERS).count() == 0
    for _ in range(2):  # the second time, the load is recognised
        result = S.checked_append(spark, batch, S.CUSTOMERS, root, load_id="day-1")
        assert result == {"table_name": "customers", "rows_offered": 40, "bad_rows": 0, "accepted": True}
        assert S.read_stored(spark, root, S.CUSTOMERS).count() == 40


def test_stopped_shop_load_goes_on_with_the_next_table(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="shop-db-")
    sources = {"customers": made_up_customers(spark, 5), "products": spark.createDataFrame([], S.PRODUCTS.schema),
               "orders": spark.createDataFrame([(1, 3, None, "Shipped", None)], S.ORDERS.schema),
               "order_items": spark.createDataFrame([(1, 1, None, 2, None, None)], S.ORDER_ITEMS.schema)}
    check = S.checked_append
    with monkeypatch.context() as patch:
        patch.setattr(S, "checked_append", lambda spark, batch, spec, *rest: check(spark, batch, spec, *rest)
                      if spec is S.CUSTOMERS else 1 / 0)
        with pytest.raises(ZeroDivisionError):
            loads.load_shop_tables(spark, sources, root, load_id="first")
    result = loads.load_shop_tables(spark, sources, root, load_id="first").collect()
    assert [tuple(r) for r in result] == [("customers", 5, 0, True), ("products", 0, 0, True),
                                          ("orders", 1, 0, True), ("order_items", 1, 0, True)]


def test_declared_lengths_and_default_hold_for_sql_inserts(spark):
    root = tempfile.mkdtemp(prefix="shop-db-")
    S.create_shop_database(spark, root, database="shop_declared")
    insert = ("INSERT INTO shop_declared.customers (customer_id, first_name, last_name, email, city, state, join_date) "
              "VALUES (1, '{}', 'Lane', 'a@x.io', 'Oslo', 'North', DATE'2024-01-02')")
    with pytest.raises(Exception, match="EXCEED_LIMIT_LENGTH"):
        spark.sql(insert.format("A" * 51))
    spark.sql(insert.format("A" * 50))
    assert S.checked_append(spark, made_up_customers(spark, 1), S.CUSTOMERS, root)["accepted"]
    stored = spark.table("shop_declared.customers").orderBy("customer_id").collect()
    assert [(r.customer_id, r.is_premium) for r in stored] == [(0, False), (1, False)]
    assert S.read_stored(spark, root, S.CUSTOMERS).count() == 2
