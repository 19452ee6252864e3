"""Streaming jobs stopped half way and resumed give the batch results, nothing twice."""

import datetime as dt
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from shoplens.operators import batches as B
from shoplens.plans import loads, reports
from shoplens.streaming.batch_load import run_batch_load
from shoplens.streaming.monthly_sales import run_monthly_sales
from shoplens.streaming.quality_gate import classify, gate_decisions, run_quality_gate
from shoplens.streaming.top_products import run_top_products

from helpers import assert_same_rows


def _land(df, folder, parts, stamp):
    """Write ``parts`` files into ``folder`` with modification times from ``stamp`` on."""
    os.makedirs(folder, exist_ok=True)
    for i, part in enumerate(parts):
        tmp = tempfile.mkdtemp(prefix="land-")
        df.where(part).coalesce(1).write.mode("overwrite").parquet(tmp)
        for name in sorted(os.listdir(tmp)):
            if name.endswith(".parquet"):
                target = os.path.join(folder, f"{stamp:04d}-{i:03d}-{name}")
                os.rename(os.path.join(tmp, name), target)
                os.utime(target, (time.time() - 1000 + stamp + i, time.time() - 1000 + stamp + i))


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="stream-")


def test_monthly_sales_resumes_without_double_counting(spark, sf_small, work):
    orders = spark.read.parquet(f"{sf_small}/shop_orders.parquet")
    src = f"{work}/in"
    first = [F.col("order_id") % 4 == k for k in (0, 1)]
    second = [F.col("order_id") % 4 == k for k in (2, 3)]
    _land(orders, src, first, 0)
    run_monthly_sales(spark, src, orders.schema, f"{work}/totals", f"{work}/ckpt")
    _land(orders, src, second, 100)
    got = run_monthly_sales(spark, src, orders.schema, f"{work}/totals", f"{work}/ckpt")
    want = reports.monthly_sales(orders)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])


def test_top_products_resumes(spark, sf_small, work):
    items = spark.read.parquet(f"{sf_small}/order_items.parquet")
    products = spark.read.parquet(f"{sf_small}/products.parquet")
    src = f"{work}/in"
    _land(items, src, [F.col("item_id") % 3 == 0], 0)
    run_top_products(spark, src, items.schema, products, f"{work}/top", f"{work}/ckpt")
    _land(items, src, [F.col("item_id") % 3 != 0], 100)
    got = run_top_products(spark, src, items.schema, products, f"{work}/top", f"{work}/ckpt")
    want = reports.top_products(items, products)
    assert [tuple(r) for r in got.orderBy(F.col("units_sold").desc(), "product_name").collect()] \
        == [tuple(r) for r in want.collect()]


def test_quality_gate_places_each_order_once(spark, sf_small, work):
    orders = spark.read.parquet(f"{sf_small}/shop_orders.parquet")
    customers = spark.read.parquet(f"{sf_small}/customers.parquet")
    src = f"{work}/in"
    _land(orders, src, [F.col("order_id") % 2 == 0], 0)
    args = (customers, f"{work}/ok", f"{work}/bad", f"{work}/ckpt")
    run_quality_gate(spark, src, orders.schema, *args)
    run_quality_gate(spark, src, orders.schema, *args)  # a rerun with nothing new
    _land(orders, src, [F.col("order_id") % 2 == 1], 100)
    run_quality_gate(spark, src, orders.schema, *args)
    got = gate_decisions(spark, f"{work}/ok", f"{work}/bad")
    assert got.count() == orders.count() == got.select("order_id").distinct().count()
    want = classify(orders, customers).select(
        "order_id", F.col("reason").isNull().alias("accepted"), "reason")
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])


def test_batch_load_stream_resumes_and_ignores_second_deliveries(spark, sf_small, work):
    batches = spark.read.parquet(f"{sf_small}/customer_batches.parquet")
    customers = spark.read.parquet(f"{sf_small}/customers.parquet")
    cut = batches.approxQuantile("batch_id", [0.5], 0.0)[0]
    src = f"{work}/in"
    _land(batches, src, [F.col("batch_id") <= cut], 0)
    args = (f"{work}/customers", f"{work}/log", f"{work}/ckpt")
    run_batch_load(spark, src, batches.schema, *args, base_customers=customers)
    # Later files: the rest, then every batch delivered a second time.
    _land(batches, src, [F.col("batch_id") > cut, F.lit(True)], 100)
    got = run_batch_load(spark, src, batches.schema, *args, base_customers=customers)
    batch_job = loads.customer_batch_load(spark, sf_small)
    assert {tuple(r) for r in got.collect()} == {tuple(r) for r in batch_job.collect()}
    stored = spark.read.parquet(f"{work}/customers")
    accepted_rows = sum(r.row_count for r in got.collect() if r.accepted)
    assert stored.count() == accepted_rows
    assert set(stored.columns) == set(B.CUSTOMER_COLUMNS)


def test_batch_in_several_files_is_judged_whole(spark, sf_tiny, work):
    # Made-up customers; the last row of batch 1 has no email, so the whole batch must go.
    schema = spark.read.parquet(f"{sf_tiny}/customer_batches.parquet").schema
    when, given = dt.datetime(2025, 1, 1), [*B.CUSTOMER_COLUMNS]

    def row(batch, no, email):
        return (batch, no, when, given, str(10 * batch + no), "Ada", "Lane", email, "Oslo", "North", "2024-01-02", "1")

    names = ["batch_id", "row_no", "submitted_at", "given_columns", *B.CUSTOMER_COLUMNS]
    rows = [row(1, 1, "a@x.io"), row(1, 2, "b@x.io"), row(1, 3, None), row(2, 1, "c@x.io"), row(2, 2, "d@x.io")]
    table = spark.createDataFrame([[dict(zip(names, r))[c] for c in schema.names] for r in rows], schema)
    _land(table, f"{work}/in", [F.expr(f"batch_id = {b} and row_no = {n}") for b, n, *_ in rows], 0)
    got = run_batch_load(spark, f"{work}/in", schema, f"{work}/customers", f"{work}/log", f"{work}/ckpt",
                         files_per_trigger=1)
    assert {tuple(r) for r in got.collect()} == {(1, 3, False), (2, 2, True)}
    assert spark.read.parquet(f"{work}/customers").count() == 2


def test_started_query_keeps_totals_current(spark, sf_small, work):
    from shoplens.streaming.monthly_sales import start_monthly_sales

    orders = spark.read.parquet(f"{sf_small}/shop_orders.parquet")
    src = f"{work}/in"
    _land(orders, src, [F.col("order_id") % 2 == 0], 0)
    query = start_monthly_sales(spark, src, orders.schema, f"{work}/totals", f"{work}/ckpt",
                                trigger={"processingTime": "1 second"})
    try:
        query.processAllAvailable()
        _land(orders, src, [F.col("order_id") % 2 == 1], 100)
        query.processAllAvailable()
    finally:
        query.stop()
    got = spark.read.parquet(f"{work}/totals")
    assert_same_rows([tuple(r) for r in got.collect()],
                     [tuple(r) for r in reports.monthly_sales(orders).collect()])
