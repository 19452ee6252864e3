"""Learning jobs: planted-signal data they must learn, and runs over the stored tables."""

import datetime as dt
import math
import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from shoplens.plans import models


def test_segments_recover_planted_groups(spark):
    # Made-up customers in three well separated groups.
    rng = random.Random(1)
    rows = []
    for cid in range(300):
        group = cid % 3
        orders = [1, 8, 30][group] + rng.randint(0, 1)
        spent = [50.0, 900.0, 9000.0][group] * (1 + rng.random() / 10)
        recency = [400, 60, 5][group] + rng.randint(0, 3)
        rows.append((cid, orders, spent, recency, group))
    df = spark.createDataFrame(rows, "customer_id long, orders long, total_spent double, "
                                     "recency_days int, group int")
    seg = models.spend_segments(df.drop("group"), k=3).join(df.select("customer_id", "group"),
                                                              "customer_id")
    purity = seg.groupBy("segment", "group").count().groupBy("segment").agg(
        F.max("count").alias("m")).agg(F.sum("m")).first()[0]
    assert purity == 300


def test_rating_model_learns_price_signal(spark):
    # Made-up listings whose rating rises with log price.
    rng = random.Random(2)
    rows = []
    for i in range(2000):
        price = math.exp(rng.uniform(1, 7))
        rating = 1 + 0.5 * math.log1p(price) + rng.gauss(0, 0.1)
        rows.append((f"SKU-{i}", "t", "b", "c", price, f"{price * 0.9:,.2f}", rating))
    typed = spark.createDataFrame(rows, "listing_id string, title string, brand string, category string, "
                                        "initial_price double, final_price string, rating double")
    out = models.rating_model(models.listing_features(typed))
    test = out.where(F.col("split") == "test")
    rmse = test.select(F.sqrt(F.avg((F.col("rating") - F.col("predicted_rating")) ** 2))).first()[0]
    spread = test.select(F.stddev("rating")).first()[0]
    assert rmse < 0.2 * spread


def test_cancellation_model_ranks_planted_signal(spark):
    # Made-up orders: big totals are cancelled far more often.
    rng = random.Random(3)
    orders, items = [], []
    for oid in range(3000):
        total = rng.choice([20, 2000])
        status = "Cancelled" if (total == 2000 and rng.random() < 0.8) or rng.random() < 0.05 \
            else "Delivered"
        orders.append((oid, oid % 50, dt.date(2024, 1 + oid % 12, 1), status, total))
        items.append((oid, oid, 1, 1, 0))
    o = spark.createDataFrame(orders, "order_id long, customer_id long, order_date date, "
                                      "status string, total_amount int").withColumn(
        "total_amount", F.col("total_amount").cast("decimal(12,2)"))
    i = spark.createDataFrame(items, "item_id long, order_id long, product_id long, "
                                     "quantity int, discount_pct int")
    c = spark.createDataFrame([(k, True) for k in range(50)], "customer_id long, is_premium boolean")
    c = c.withColumn("join_date", F.lit(dt.date(2020, 1, 1)))
    out = models.cancellation_model(models.order_features(c, o, i))
    test = out.where(F.col("split") == "test")
    hi = test.where(F.col("cancelled")).agg(F.avg("cancel_probability")).first()[0]
    lo = test.where(~F.col("cancelled")).agg(F.avg("cancel_probability")).first()[0]
    assert hi > lo + 0.3


def test_forecast_recovers_trend_and_season(spark):
    # Made-up orders: one order per month, trend plus a December peak.
    rows = []
    for t in range(36):
        d = dt.date(2021 + t // 12, t % 12 + 1, 15)
        total = 1000 + 10 * t + (500 if d.month == 12 else 0)
        rows.append((t, 1, d, "Delivered", total))
    o = spark.createDataFrame(rows, "order_id long, customer_id long, order_date date, "
                                    "status string, total_amount int").withColumn(
        "total_amount", F.col("total_amount").cast("decimal(12,2)"))
    out = {r.month: r for r in models.forecast_revenue(o, horizon=6).collect()}
    assert sum(r.is_forecast for r in out.values()) == 6
    assert out["2024-01"].forecast == pytest.approx(1000 + 10 * 36, rel=1e-3)
    assert out["2024-06"].forecast == pytest.approx(1000 + 10 * 41, rel=1e-3)


@pytest.mark.parametrize("name", ["customer_spend_clusters", "catalog_rating_model",
                                  "order_cancellation_model", "monthly_revenue_forecast"])
def test_runs_over_stored_tables(spark, sf_small, name):
    df = getattr(models, name)(spark, sf_small)
    assert df.count() > 0


def test_models_predict_the_stored_tables(spark, data_root):
    tables = f"{data_root}/sf0.1"
    rated = models.catalog_rating_model(spark, tables).where("split = 'test' AND rating IS NOT NULL")
    error, spread = rated.select(F.sqrt(F.avg((F.col("rating") - F.col("predicted_rating")) ** 2)),
                                 F.stddev("rating")).first()
    assert error < 0.8 * spread
    orders = models.order_cancellation_model(spark, tables).where("split = 'test'").withColumn(
        "label", F.col("cancelled").cast("double"))
    ranking = BinaryClassificationEvaluator(rawPredictionCol="cancel_probability", labelCol="label")
    assert ranking.evaluate(orders) > 0.75


def test_short_history_uses_trend_only(spark):
    # Made-up orders: eight months on a straight line.
    rows = [(t, 1, dt.date(2024, t + 1, 10), "Delivered", 100 + 5 * t) for t in range(8)]
    o = spark.createDataFrame(rows, "order_id long, customer_id long, order_date date, "
                                    "status string, total_amount int").withColumn(
        "total_amount", F.col("total_amount").cast("decimal(12,2)"))
    out = {r.month: r.forecast for r in models.forecast_revenue(o, horizon=2).collect()}
    assert out["2024-10"] == pytest.approx(100 + 5 * 9, rel=1e-6)


def test_rating_model_needs_rated_listings(spark):
    typed = spark.createDataFrame([("S1", "t", "b", "c", 10.0, "9", None)],
                                  "listing_id string, title string, brand string, category string, "
                                  "initial_price double, final_price string, rating double")
    with pytest.raises(ValueError):
        models.rating_model(models.listing_features(typed))
