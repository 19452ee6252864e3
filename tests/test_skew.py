"""Joins on a key that a third of all rows share are split over several tasks."""

import pytest
from pyspark.sql import functions as F

from shoplens.operators import graph
from shoplens.plans import models

SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}


@pytest.fixture
def easily_skewed(spark):
    """Thresholds under which small tables count as skewed."""
    before = {key: spark.conf.get(key, None) for key in SETTINGS}
    for key, value in SETTINGS.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _final_plan(df):
    execution = df._jdf.queryExecution()
    execution.executedPlan().executeCollect()
    return execution.executedPlan().toString()


def _hot(column):
    return F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col(column))


def test_links_of_a_hot_record(spark, easily_skewed):
    edges = spark.range(2, 100_002, numPartitions=16).select(F.col("id").alias("u"), _hot("id").alias("v"))
    assert "skew=true" in _final_plan(graph._large_star(edges))


def test_orders_of_a_bulk_buyer(spark, easily_skewed):
    day = F.lit("2025-01-01").cast("date")
    orders = spark.range(0, 100_000, numPartitions=16).select(
        F.col("id").alias("order_id"), _hot("id").alias("customer_id"), day.alias("order_date"),
        F.lit("Delivered").alias("status"), F.lit(1).cast("decimal(12,2)").alias("total_amount"))
    customers = orders.select("customer_id", F.lit(True).alias("is_premium"), day.alias("join_date")).distinct()
    items = spark.createDataFrame([], "item_id long, order_id long, product_id long, quantity int, discount_pct int")
    assert "skew=true" in _final_plan(models.order_features(customers, orders, items))
