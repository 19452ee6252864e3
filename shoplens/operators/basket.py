"""Product pairs bought together (market-basket support counting).

Pair counting follows the a-priori rule: a pair can only reach the support
threshold if each of its products does, so products below the threshold are
dropped before any pair is formed. Pairs are then formed per basket by a
self-join on the order id with ``product_a < product_b`` and counted with a
partial aggregate. Adaptive execution splits a basket partition that is far
larger than the others (skew join).
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def baskets(items: DataFrame, basket: str = "order_id", item: str = "product_id") -> DataFrame:
    """Distinct (basket, item) pairs with both ids present."""
    return (items.where(F.col(basket).isNotNull() & F.col(item).isNotNull())
            .select(F.col(basket).alias("basket"), F.col(item).alias("item")).distinct())


def frequent_pairs(items: DataFrame, min_support: float = 0.0002, min_count: int = 2,
                   basket: str = "order_id", item: str = "product_id") -> DataFrame:
    """Pairs of different items held together by at least max(min_count, min_support*n) baskets.

    Returns (product_a, product_b, orders_together, support) with
    product_a < product_b and support = orders_together / n, where n is the
    number of baskets.
    """
    pairs_in = baskets(items, basket, item)
    n = pairs_in.select("basket").distinct().count()
    if n == 0:
        return items.sparkSession.createDataFrame(
            [], "product_a bigint, product_b bigint, orders_together bigint, support double")
    threshold = max(min_count, math.ceil(Fraction(str(min_support)) * n))
    frequent = (pairs_in.groupBy("item").agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") >= threshold).select("item"))
    kept = pairs_in.join(frequent, "item", "left_semi")
    a = kept.select("basket", F.col("item").alias("product_a"))
    b = kept.select("basket", F.col("item").alias("product_b"))
    together = (a.join(b, "basket").where(F.col("product_a") < F.col("product_b"))
                .groupBy("product_a", "product_b")
                .agg(F.count(F.lit(1)).alias("orders_together"))
                .where(F.col("orders_together") >= threshold))
    return together.select(
        F.col("product_a").cast("long"), F.col("product_b").cast("long"),
        "orders_together", (F.col("orders_together") / F.lit(float(n))).alias("support"))
