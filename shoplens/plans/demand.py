"""Demand forecast per product for stock planning.

Single products sell too rarely to show a season of their own. So trend and season are
fitted to the units of the whole shop, and each product gets the share of them that it had
in the last two years.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.plans.models import trend_and_season
from shoplens.plans.reports import lines_once
from shoplens.session import ensure_checkpoint_dir
from shoplens.sources.tables import read_table


def monthly_units(products: DataFrame, items: DataFrame, orders: DataFrame) -> DataFrame:
    """(product_id, month, units) of the products in ``products``; month is its first day.

    Each line counts once; lines without a dated order are left out.
    """
    lines = lines_once(items.where("order_id IS NOT NULL AND product_id IS NOT NULL")
                       .select("item_id", "order_id", "product_id", "quantity"))
    dated = orders.where("order_date IS NOT NULL").select(
        "order_id", F.trunc("order_date", "month").alias("month"))
    sold = lines.join(dated, "order_id").groupBy("product_id", "month").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"))
    return sold.join(products.select("product_id"), "product_id", "left_semi")


def _month_number(month: dt.date) -> int:
    return 12 * month.year + month.month - 1


def expected_share(history: list[tuple[int, int]], last: int, ahead: int, recent: int) -> float:
    """Units of the shop in month ``last + ahead`` for each unit sold in the ``recent`` months
    up to ``last``, from (month, units) rows; later rows are ignored."""
    known = [(month, month % 12 + 1, float(units)) for month, units in history if month <= last]
    sold = sum(units for month, _, units in known if month > last - recent)
    if sold <= 0:
        return 0.0
    level, slope, season = trend_and_season(known)
    month = last + ahead
    return max(0.0, level + slope * month + season[month % 12]) / sold


def forecast_demand(products: DataFrame, items: DataFrame, orders: DataFrame, horizon: int = 3,
                    recent: int = 24) -> DataFrame:
    """(product_id, month, actual_units, forecast_units) for every row of ``products``.

    Covers the last ``horizon`` months with sales, forecast from the months before them as
    a test, and the ``horizon`` months after, forecast from all. Products without sales in
    the ``recent`` months before get 0. Without any sales there are no rows.
    """
    ensure_checkpoint_dir(products.sparkSession)
    units = monthly_units(products, items, orders).checkpoint()
    history = [(_month_number(r["month"]), r["units"]) for r in  # one row per month
               units.groupBy("month").agg(F.sum("units").alias("units")).orderBy("month").collect()]
    if not history:
        return products.select("product_id", F.lit("").alias("month"), F.lit(0).cast("long").alias("actual_units"),
                               F.lit(0.0).alias("forecast_units")).limit(0)
    last = history[-1][0]
    number = 12 * F.year("month") + F.month("month") - 1

    def sold(first: int, end: int) -> Column:
        return F.coalesce(F.sum(F.when((number >= first) & (number < end), F.col("units"))), F.lit(0))

    known_until = {-horizon: last - horizon, 0: last}
    totals = units.groupBy("product_id").agg(
        *[sold(end + 1 - recent, end + 1).alias(f"before{-shift}") for shift, end in known_until.items()],
        *[sold(last - back, last - back + 1).alias(f"actual{back}") for back in range(horizon)])
    rows = []
    for shift, end in known_until.items():
        for ahead in range(1, horizon + 1):
            month = end + ahead
            share = expected_share(history, end, ahead, recent)
            rows.append(F.struct(
                F.lit(f"{month // 12:04d}-{month % 12 + 1:02d}").alias("month"),
                (F.coalesce(f"actual{last - month}", F.lit(0)) if month <= last else F.lit(None))
                .cast("long").alias("actual_units"),
                (F.greatest(F.coalesce(f"before{-shift}", F.lit(0)), F.lit(0)) * F.lit(share))
                .cast("double").alias("forecast_units")))
    return products.select("product_id").join(totals, "product_id", "left").select(
        "product_id", F.explode(F.array(*rows)).alias("r")).select("product_id", "r.*")


def product_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit sales of every product: three months of forecast after a test on the last three."""
    return forecast_demand(*[read_table(spark, tables_dir, t) for t in ("products", "order_items", "shop_orders")])
