"""Learning jobs on Spark MLlib: customer segments, two predictive models, a forecast.

Features are built with DataFrame aggregates (per customer or per order,
partial aggregation first), and the estimators are MLlib's distributed ones,
so nothing is collected to the driver except fitted model coefficients.
Train and test rows are split by a hash of the row's key, so a split is
stable across runs and partitionings.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import month_label
from shoplens.plans.reports import lines_once
from shoplens.session import ensure_checkpoint_dir
from shoplens.sources.tables import read_table

SEED = 7


def holdout_split(key: Column, test_share: int = 20) -> Column:
    """'test' for about ``test_share`` percent of keys, else 'train' (stable hash)."""
    return F.when(F.pmod(F.xxhash64(key), F.lit(100)) < test_share, F.lit("test")).otherwise(
        F.lit("train"))


# ---------------------------------------------------------------------------
# Customer segments
# ---------------------------------------------------------------------------

def customer_features(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per ordering customer: orders, spend and days since their last order.

    Recency is measured from the latest order date in the table.
    """
    per_customer = (orders.where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("orders"),
                         F.sum("total_amount").cast("double").alias("total_spent"),
                         F.max("order_date").alias("_last")))
    latest = orders.agg(F.max("order_date")).collect()[0][0]
    return (per_customer.join(customers.select("customer_id"), "customer_id", "left_semi")
            .select("customer_id", "orders",
                    F.coalesce(F.col("total_spent"), F.lit(0.0)).alias("total_spent"),
                    F.datediff(F.lit(latest), F.col("_last")).alias("recency_days")))


def spend_segments(features: DataFrame, k: int = 4) -> DataFrame:
    """K-means segments over log-scaled order count, spend and recency."""
    prepared = features.select(
        "*",
        F.log1p(F.col("orders").cast("double")).alias("_f_orders"),
        F.log1p(F.greatest(F.col("total_spent"), F.lit(0.0))).alias("_f_spent"),
        F.log1p(F.greatest(F.coalesce(F.col("recency_days"), F.lit(0)), F.lit(0))
                .cast("double")).alias("_f_recency"),
    )
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["_f_orders", "_f_spent", "_f_recency"], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(featuresCol="_features", predictionCol="segment", k=k, seed=SEED),
    ])
    model = pipeline.fit(prepared)
    return model.transform(prepared).select(
        "customer_id", "orders", "total_spent", "recency_days",
        F.col("segment").cast("int").alias("segment"))


# ---------------------------------------------------------------------------
# Listing rating model
# ---------------------------------------------------------------------------

def _level(name: str) -> Column:
    """A text column as a category level: trimmed, lower case, '(none)' when empty."""
    text = F.lower(F.trim(F.col(name)))
    return F.when(F.length(text) > 0, text).otherwise(F.lit("(none)"))


def listing_features(listings: DataFrame) -> DataFrame:
    """Listings with price, discount, brand and category features."""
    final, price = F.col("final_price").cast("double"), F.col("initial_price").cast("double")
    return listings.where(price > 0).select(
        "listing_id",
        F.col("rating"),
        F.log1p(price).alias("_log_price"),
        F.coalesce(F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.lit(1.0) - final / price)),
                   F.lit(0.0)).alias("_discount"),
        _level("brand").alias("_brand"),
        _level("category").alias("_category"),
        holdout_split(F.col("listing_id")).alias("split"),
    )


def rating_model(features: DataFrame) -> DataFrame:
    """Linear model of rating; predictions for every listing, train and test."""
    pipeline = Pipeline(stages=[
        FeatureHasher(inputCols=["_brand", "_category"], outputCol="_names", numFeatures=1024),
        VectorAssembler(inputCols=["_log_price", "_discount", "_names"],
                        outputCol="_features"),
        LinearRegression(featuresCol="_features", labelCol="rating",
                         predictionCol="predicted_rating", regParam=0.05),
    ])
    train = features.where((F.col("split") == "train") & F.col("rating").isNotNull())
    if train.isEmpty():
        raise ValueError("no rated listings with a price to learn from")
    model = pipeline.fit(train)
    return model.transform(features).select(
        "listing_id", "split", "rating", F.col("predicted_rating").cast("double"))


# ---------------------------------------------------------------------------
# Order cancellation model
# ---------------------------------------------------------------------------

def order_features(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per order: customer, date, total and line features, and the cancelled label.

    Customer history is a per-customer aggregate, checkpointed before it is joined
    back so that Spark can split a bulk buyer's orders; lines are aggregated per
    order after removing copies.
    """
    status = F.lower(F.trim(F.col("status")))
    per_line = (lines_once(items.select("item_id", "order_id", "product_id", "quantity",
                                        "discount_pct"))
                .where(F.col("order_id").isNotNull())
                .groupBy("order_id")
                .agg(F.count(F.lit(1)).alias("lines"),
                     F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"),
                     F.countDistinct("product_id").alias("products"),
                     F.coalesce(F.avg("discount_pct"), F.lit(0)).cast("double")
                     .alias("avg_discount")))
    ensure_checkpoint_dir(orders.sparkSession)
    buyers = (orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
              .agg(F.count(F.lit(1)).alias("customer_orders"))
              .join(customers.select("customer_id", "is_premium", "join_date"), "customer_id", "left")
              .checkpoint())
    base = (orders.where(F.col("status").isNotNull())
            .join(buyers, "customer_id", "left")
            .join(per_line, "order_id", "left"))
    return base.select(
        "order_id",
        status.isin("cancelled", "canceled").cast("double").alias("cancelled"),
        F.log1p(F.greatest(F.coalesce(F.col("total_amount").cast("double"), F.lit(0.0)),
                           F.lit(0.0))).alias("_log_total"),
        F.col("total_amount").isNull().cast("double").alias("_no_total"),
        F.coalesce(F.month("order_date"), F.lit(0)).cast("double").alias("_month"),
        F.coalesce(F.dayofweek("order_date"), F.lit(0)).cast("double").alias("_weekday"),
        F.coalesce(F.month("order_date") >= 11, F.lit(False)).cast("double").alias("_holidays"),
        F.coalesce(F.datediff("order_date", "join_date") < 365, F.lit(False)).cast("double").alias("_new_customer"),
        F.log1p(F.coalesce(F.col("customer_orders"), F.lit(0)).cast("double"))
        .alias("_customer_orders"),
        F.when(F.col("is_premium"), 1.0).when(~F.col("is_premium"), 0.0).otherwise(0.5)
        .alias("_premium"),
        F.coalesce(F.col("lines"), F.lit(0)).cast("double").alias("_lines"),
        F.log1p(F.greatest(F.coalesce(F.col("units"), F.lit(0)), F.lit(0)).cast("double"))
        .alias("_units"),
        F.coalesce(F.col("products"), F.lit(0)).cast("double").alias("_products"),
        F.coalesce(F.col("avg_discount"), F.lit(0.0)).alias("_discount"),
        holdout_split(F.col("order_id")).alias("split"),
    )


CANCEL_FEATURES = ["_log_total", "_no_total", "_month", "_weekday", "_holidays", "_new_customer",
                   "_customer_orders", "_premium", "_lines", "_units", "_products", "_discount"]


def cancellation_model(features: DataFrame) -> DataFrame:
    """Logistic regression of cancellation; a probability for every order."""
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=CANCEL_FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="_features", labelCol="cancelled", regParam=0.01,
                           maxIter=50),
    ])
    train = features.where(F.col("split") == "train")
    if train.isEmpty():
        raise ValueError("no orders with a status to learn from")
    model = pipeline.fit(train)
    return model.transform(features).select(
        "order_id", "split", F.col("cancelled").cast("boolean").alias("cancelled"),
        vector_to_array("probability")[1].alias("cancel_probability"))


# ---------------------------------------------------------------------------
# Monthly revenue forecast
# ---------------------------------------------------------------------------

def monthly_history(orders: DataFrame) -> DataFrame:
    """Total sales per month with a month index counted from the first month."""
    monthly = (orders.where(F.col("order_date").isNotNull())
               .groupBy(F.trunc("order_date", "month").alias("_start"))
               .agg(F.sum("total_amount").cast("double").alias("total_sales")))
    first = monthly.agg(F.min("_start")).collect()[0][0]
    return monthly.select(
        "_start", "total_sales",
        F.months_between("_start", F.lit(first)).cast("int").alias("_t"))


def trend_and_season(history: list[tuple[int, int, float]]) -> tuple[float, float, list[float]]:
    """Least-squares level, slope and month-of-year terms of (index, month, sales) rows."""
    if not history:
        raise ValueError("no months with sales to learn from")
    index, month, sales = map(np.array, zip(*history))
    terms = np.column_stack([np.ones(len(index)), index, month[:, None] == np.arange(1, 13)])
    penalty = np.column_stack([np.zeros((12, 2)), np.eye(12) * 1e-4])
    fit = np.linalg.lstsq(np.vstack([terms, penalty]), np.append(sales, np.zeros(12)), rcond=None)[0]
    return float(fit[0]), float(fit[1]), fit[2:].tolist()


def forecast_revenue(orders: DataFrame, horizon: int = 6) -> DataFrame:
    """Trend plus month-of-year model of monthly sales, extended ``horizon`` months.

    Returns every history month with its fitted value and the next
    ``horizon`` months with a forecast and a null actual. A slight ridge penalty on the
    month-of-year terms leaves to the trend what both could explain, so one
    model serves histories of any length.
    """
    history = monthly_history(orders)
    last = history.agg(F.max("_start").alias("_last"), F.max("_t").alias("_tl"))
    future = last.select(F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_h"), "_last",
                         "_tl").select(
        F.add_months("_last", F.col("_h")).alias("_start"),
        F.lit(None).cast("double").alias("total_sales"),
        (F.col("_tl") + F.col("_h")).alias("_t"), F.lit(True).alias("is_forecast"))
    frame = history.withColumn("is_forecast", F.lit(False)).unionByName(future)
    known = history.where(F.col("total_sales").isNotNull()).select(
        "_t", F.month("_start").alias("_month"), "total_sales").orderBy("_t").collect()
    level, slope, season = trend_and_season([tuple(r) for r in known])
    monthly = F.element_at(F.array(*[F.lit(v) for v in season]), F.month("_start"))
    return frame.select(
        month_label("_start").alias("month"), "total_sales",
        (F.lit(level) + F.lit(slope) * F.col("_t") + monthly).alias("forecast"), "is_forecast")


# ---------------------------------------------------------------------------
# Jobs over the stored tables
# ---------------------------------------------------------------------------

def customer_spend_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordering customers in four segments by order count, spend and recency."""
    features = customer_features(read_table(spark, tables_dir, "customers"),
                                 read_table(spark, tables_dir, "shop_orders"))
    return spend_segments(features, k=4)


def catalog_rating_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted rating of every listing with a price from price, discount, brand, category."""
    return rating_model(listing_features(read_table(spark, tables_dir, "rated_listings")))


def order_cancellation_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancellation probability of every web shop order with a status."""
    features = order_features(read_table(spark, tables_dir, "customers"),
                              read_table(spark, tables_dir, "web_orders"),
                              read_table(spark, tables_dir, "web_order_items"))
    return cancellation_model(features)


def monthly_revenue_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sales history with fitted values and a six-month forecast."""
    return forecast_revenue(read_table(spark, tables_dir, "shop_orders"), horizon=6)
