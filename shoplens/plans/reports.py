"""Sales reports over the shop tables.

Every function takes DataFrames with the shop schema and returns a lazy
DataFrame. Conventions that hold throughout:

* Text compares exactly: 'Delivered', 'delivered' and 'Delivered ' differ,
  and a null key forms its own group.
* Money stays decimal; sums are exact ``decimal(22,2)`` and averages are
  rounded once, halves away from zero.
* Revenue always comes from ``shop_orders.total_amount``, never from lines.
* Big tables are aggregated per key before they are joined to a dimension,
  so a hot key (a bulk-buying customer, a best-selling product) is collapsed
  by map-side partial aggregation instead of landing in one task.
* Order lines loaded twice share an ``item_id``; reports that count a line
  once go through :func:`lines_once`.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import (
    MONEY,
    exact_mean_rounded,
    exact_sum,
    full_name,
    month_label,
    rounded_ratio,
)
from shoplens.operators.ordering import add_position

ORDER_COLUMNS = ["order_id", "customer_id", "order_date", "status", "total_amount"]
PRODUCT_COLUMNS = ["product_id", "product_name", "category", "brand", "unit_price", "stock_qty"]


def _date(value: str | _dt.date) -> Column:
    return F.lit(value if isinstance(value, _dt.date) else _dt.date.fromisoformat(value))


def lines_once(items: DataFrame) -> DataFrame:
    """Order lines with each ``item_id`` kept once (copies are identical).

    Because copies are identical, filters on any line column may be applied
    before this step, which keeps filtered-out lines out of the shuffle.
    """
    return items.dropDuplicates(["item_id"])


# ---------------------------------------------------------------------------
# Filters and scans
# ---------------------------------------------------------------------------

def orders_with_status(orders: DataFrame, status: str = "Delivered",
                       collation: str | None = None) -> DataFrame:
    """Orders whose status equals ``status``; null never matches.

    Exact by default (the comparison pushes down into the Parquet scan); with
    a ``collation`` such as ``'UNICODE_CI'`` case variants match too.
    """
    if collation:
        return orders.where(F.collate(F.col("status"), collation) == F.lit(status))
    return orders.where(F.col("status") == F.lit(status))


def count_with_status(orders: DataFrame, status: str = "Delivered",
                      name: str = "delivered_orders") -> DataFrame:
    """One row: the number of orders with exactly this status (0 when none)."""
    return orders_with_status(orders.select("status"), status).agg(F.count(F.lit(1)).alias(name))


def revenue_with_status(orders: DataFrame, status: str = "Delivered",
                        name: str = "delivered_revenue") -> DataFrame:
    """One row: exact sum of ``total_amount`` over orders with this status."""
    return orders_with_status(orders.select("status", "total_amount"), status).agg(
        exact_sum("total_amount").alias(name))


def products_in_category_above(products: DataFrame, category: str = "Electronics",
                               price: float | str = 2000) -> DataFrame:
    """Name, category and price of one category's products priced above ``price``."""
    return products.where(
        (F.col("category") == F.lit(category))
        & (F.col("unit_price") > F.lit(price).cast("decimal(12,2)"))
    ).select("product_name", "category", "unit_price")


def customers_in_state_joined_between(customers: DataFrame, state: str = "Northmere",
                                      start: str = "2024-01-01",
                                      end: str = "2024-12-31") -> DataFrame:
    """Names, state and join date of one state's customers joined in [start, end]."""
    return customers.where(
        (F.col("state") == F.lit(state)) & F.col("join_date").between(_date(start), _date(end))
    ).select("first_name", "last_name", "state", "join_date")


def orders_between_excluding(orders: DataFrame, start: str = "2024-08-10",
                             end: str = "2024-08-25",
                             excluded_status: str = "Cancelled") -> DataFrame:
    """Orders dated in [start, end] whose status is non-null and not ``excluded_status``."""
    return orders.where(
        F.col("order_date").between(_date(start), _date(end))
        & (F.col("status") != F.lit(excluded_status))
    ).select(*ORDER_COLUMNS)


# ---------------------------------------------------------------------------
# Grouped aggregates
# ---------------------------------------------------------------------------

def avg_price_by_category(products: DataFrame) -> DataFrame:
    """Mean price per exact category (null categories as one group), rounded once."""
    return products.groupBy("category").agg(exact_mean_rounded("unit_price").alias("avg_price"))


def categories_avg_price_above(products: DataFrame, threshold: float | str = 2000) -> DataFrame:
    """Categories whose unrounded mean price is strictly above ``threshold``.

    The comparison uses the exact mean (sum over count), the output shows it
    rounded to two places.
    """
    grouped = products.groupBy("category").agg(
        F.sum("unit_price").alias("_sum"),
        F.count("unit_price").cast("decimal(20,0)").alias("_n"),
    )
    return grouped.where(
        (F.col("_n") > 0) & (F.col("_sum") > F.lit(str(threshold)).cast("decimal(24,6)") * F.col("_n"))
    ).select("category", rounded_ratio(F.col("_sum"), F.col("_n")).alias("avg_price"))


def price_range_by_category(products: DataFrame) -> DataFrame:
    """Highest and lowest non-null price per exact category."""
    return products.groupBy("category").agg(
        F.max("unit_price").alias("highest_price"),
        F.min("unit_price").alias("lowest_price"),
    )


def revenue_by_status(orders: DataFrame) -> DataFrame:
    """Orders and revenue per exact status, highest revenue first."""
    return (
        orders.groupBy("status")
        .agg(F.count(F.lit(1)).alias("total_orders"), exact_sum("total_amount").alias("revenue"))
        .orderBy(F.col("revenue").desc_nulls_last(), F.col("status").asc_nulls_first())
    )


def monthly_sales(orders: DataFrame) -> DataFrame:
    """Total order value per yyyy-MM month, every status, oldest first."""
    return (
        orders.groupBy(month_label("order_date").alias("month"))
        .agg(exact_sum("total_amount").alias("total_sales"))
        .orderBy(F.col("month").asc_nulls_first())
    )


def average_order_value_by_month(orders: DataFrame) -> DataFrame:
    """Orders with a total and their mean total per month; undated orders are left out."""
    return (
        orders.where(F.col("order_date").isNotNull() & F.col("total_amount").isNotNull())
        .groupBy(month_label("order_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            exact_mean_rounded("total_amount").alias("avg_order_value"),
        )
    )


def new_customers_by_month(customers: DataFrame) -> DataFrame:
    """Customers per join month; null join dates form one row."""
    return customers.groupBy(month_label("join_date").alias("month")).agg(
        F.count(F.lit(1)).alias("new_customers"))


# ---------------------------------------------------------------------------
# Ordering and top-k
# ---------------------------------------------------------------------------

def orders_by_total(orders: DataFrame) -> DataFrame:
    """Every order with its position under total descending (nulls last), then id."""
    ranked = add_position(
        orders.select(*ORDER_COLUMNS),
        [F.col("total_amount").desc_nulls_last(), F.col("order_id").asc_nulls_last()],
    )
    return ranked.select("position", *ORDER_COLUMNS)


def _spend_per_customer(orders: DataFrame) -> DataFrame:
    """One row per non-null customer id: order count, exact spend, date range."""
    return (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            exact_sum("total_amount").alias("spend"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )


def top_customers(customers: DataFrame, orders: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` customers with the largest total order value, any status.

    Orders are summed per customer before the join, so the join sees one row
    per ordering customer; ``orderBy`` + ``limit`` plans as a top-k without a
    full sort.
    """
    spend = orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        exact_sum("total_amount").alias("total_spending"))
    named = customers.select(
        "customer_id", full_name("first_name", "last_name").alias("customer_name"))
    return (
        spend.join(named, "customer_id")
        .select("customer_id", "customer_name", "total_spending")
        .orderBy(F.col("total_spending").desc_nulls_last(), F.col("customer_id").asc())
        .limit(k)
    )


def units_by_product_name(items: DataFrame, products: DataFrame) -> DataFrame:
    """Units sold per exact product name over every line (copies too)."""
    per_product = items.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.sum("quantity").alias("_units"))
    return (
        per_product.join(products.select("product_id", "product_name"), "product_id")
        .groupBy("product_name")
        .agg(F.sum("_units").cast("long").alias("units_sold"))
    )


def top_products(items: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` product names with most units, ties by name, null name last."""
    return (
        units_by_product_name(items, products)
        .orderBy(F.col("units_sold").desc_nulls_last(), F.col("product_name").asc_nulls_last())
        .limit(k)
    )


# ---------------------------------------------------------------------------
# Joins
# ---------------------------------------------------------------------------

def orders_with_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders that have a matching customer, with the customer's names."""
    return orders.select("order_id", "customer_id", "order_date", "total_amount").join(
        customers.select("customer_id", "first_name", "last_name"), "customer_id"
    ).select("order_id", "order_date", "first_name", "last_name", "total_amount")


def customers_with_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Every customer with each order; customers without orders once, with nulls.

    Written as an inner join plus the customers without any order, rather
    than a left outer join: a bulk buyer's orders sit on the non-preserved
    side of a left join, which adaptive execution cannot split, while the
    inner join's skewed side can be split, and the anti join only needs the
    distinct customer ids of the orders.
    """
    people = customers.select("customer_id", "first_name", "last_name")
    matched = orders.select("customer_id", "order_id", "status").join(people, "customer_id")
    ordering = orders.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    without = people.join(ordering, "customer_id", "left_anti").select(
        "customer_id", "first_name", "last_name",
        F.lit(None).cast("long").alias("order_id"), F.lit(None).cast("string").alias("status"))
    return matched.select("customer_id", "first_name", "last_name", "order_id", "status"
                          ).unionByName(without)


def order_line_details(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Each line whose order and product exist, with the product's name.

    The line price is the line's own, not the product's.
    """
    lines = items.select("order_id", "product_id", "quantity", "unit_price", "discount_pct")
    return (
        lines.join(orders.select("order_id"), "order_id", "left_semi")
        .join(products.select("product_id", "product_name"), "product_id")
        .select("order_id", "product_name", "quantity", "unit_price", "discount_pct")
    )


def orphan_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders whose customer id is null or matches no customer."""
    return orders.join(customers.select("customer_id"), "customer_id", "left_anti").select(
        *ORDER_COLUMNS)


# ---------------------------------------------------------------------------
# Scalar reports
# ---------------------------------------------------------------------------

def customer_full_names(customers: DataFrame) -> DataFrame:
    """Each customer's first name, one space and last name."""
    return customers.select(
        "customer_id", full_name("first_name", "last_name").alias("customer_name"))


def order_month_labels(orders: DataFrame) -> DataFrame:
    """The yyyy-MM label of each order's date."""
    return orders.select("order_id", month_label("order_date").alias("month"))


# ---------------------------------------------------------------------------
# Customer analytics
# ---------------------------------------------------------------------------

def customer_order_summary(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per customer: orders (0 if none), spend and first and last order date."""
    per_customer = _spend_per_customer(orders)
    return customers.select("customer_id").join(per_customer, "customer_id", "left").select(
        "customer_id",
        F.coalesce(F.col("orders"), F.lit(0)).cast("long").alias("orders"),
        F.col("spend").alias("total_spent"),
        "first_order_date",
        "last_order_date",
    )


def repeat_customer_revenue(orders: DataFrame) -> DataFrame:
    """One-time against repeat customers: counts, orders, revenue and revenue per customer."""
    per_customer = _spend_per_customer(orders).withColumn(
        "customer_type", F.when(F.col("orders") >= 2, "repeat").otherwise("one_time"))
    grouped = per_customer.groupBy("customer_type").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("orders").cast("long").alias("orders"),
        exact_sum("spend").alias("revenue"),
    )
    return grouped.withColumn(
        "revenue_per_customer",
        rounded_ratio(F.col("revenue"), F.col("customers").cast("decimal(20,0)")),
    )


def _revenue_by_customer_attribute(customers: DataFrame, orders: DataFrame,
                                   attribute: str) -> DataFrame:
    per_customer = _spend_per_customer(orders)
    return (
        per_customer.join(customers.select("customer_id", attribute), "customer_id")
        .groupBy(attribute)
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.sum("orders").cast("long").alias("orders"),
            exact_sum("spend").alias("revenue"),
        )
    )


def revenue_by_state(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Ordering customers, orders and revenue per exact customer state."""
    return _revenue_by_customer_attribute(customers, orders, "state")


def premium_customer_revenue(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Ordering customers, orders and revenue per premium flag (null as its own group)."""
    return _revenue_by_customer_attribute(customers, orders, "is_premium")


def join_month_cohorts(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Active customers per (join-month cohort, order month).

    Orders are reduced to distinct (customer, month) pairs before the join, so
    a customer with many orders in a month is counted once and shuffled once.
    """
    cohort = customers.where(F.col("join_date").isNotNull()).select(
        "customer_id", month_label("join_date").alias("cohort_month"))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        orders.where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
        .select("customer_id", month_label("order_date").alias("order_month"))
        .distinct()
        .join(cohort, "customer_id")
        .groupBy("cohort_month", "order_month")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "order_month", "cohort_size", "active_customers")


# ---------------------------------------------------------------------------
# Line-level reports
# ---------------------------------------------------------------------------

def _line_value(q: str = "quantity", p: str = "unit_price") -> Column:
    return F.col(q).cast("decimal(10,0)") * F.col(p)


def order_total_mismatches(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders whose stored total differs from the sum of quantity x price of their lines.

    ``line_sum`` is null when any line has a null quantity or price; a null
    total against a value differs, null against null does not.
    """
    per_order = (
        lines_once(items.select("item_id", "order_id", "quantity", "unit_price")
                   .where(F.col("order_id").isNotNull()))
        .groupBy("order_id")
        .agg(
            F.sum(_line_value()).alias("_sum"),
            F.count_if(F.col("quantity").isNull() | F.col("unit_price").isNull()).alias("_gaps"),
        )
        .select(
            "order_id",
            F.when(F.col("_gaps") == 0, F.col("_sum")).cast(MONEY).alias("line_sum"),
        )
    )
    joined = orders.select("order_id", "total_amount").join(per_order, "order_id")
    return joined.where(~F.col("total_amount").eqNullSafe(F.col("line_sum"))).select(
        "order_id",
        "total_amount",
        "line_sum",
        (F.col("total_amount") - F.col("line_sum")).cast(MONEY).alias("difference"),
    )


def category_monthly_revenue(items: DataFrame, orders: DataFrame,
                             products: DataFrame) -> DataFrame:
    """Units and gross line revenue per (order month, product category).

    Lines are reduced per (order, product) before meeting the orders table,
    and the product dimension is joined last on the already-reduced rows.
    """
    per_order_product = (
        lines_once(items.select("item_id", "order_id", "product_id", "quantity", "unit_price")
                   .where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull()))
        .groupBy("order_id", "product_id")
        .agg(
            F.sum("quantity").alias("_units"),
            F.sum(_line_value()).alias("_gross"),
        )
    )
    dated = orders.where(F.col("order_date").isNotNull()).select(
        "order_id", month_label("order_date").alias("month"))
    per_month_product = (
        per_order_product.join(dated, "order_id")
        .groupBy("month", "product_id")
        .agg(F.sum("_units").alias("_units"), F.sum("_gross").alias("_gross"))
    )
    return (
        per_month_product.join(products.select("product_id", "category"), "product_id")
        .groupBy("month", "category")
        .agg(
            F.sum("_units").cast("long").alias("units"),
            exact_sum("_gross").alias("gross_revenue"),
        )
    )


def product_units_vs_stock(products: DataFrame, items: DataFrame) -> DataFrame:
    """Units sold per product (lines once) against its stock."""
    units = (
        lines_once(items.select("item_id", "product_id", "quantity")
                   .where(F.col("product_id").isNotNull()))
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("_units"))
    )
    return products.select("product_id", "product_name", "stock_qty").join(
        units, "product_id", "left"
    ).select(
        "product_id",
        "product_name",
        "stock_qty",
        F.coalesce(F.col("_units"), F.lit(0)).cast("long").alias("units_sold"),
        (F.coalesce(F.col("_units"), F.lit(0)) > F.col("stock_qty")).alias("sold_exceeds_stock"),
    )


def line_discount_by_category(items: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, discounted lines and mean discount per category (lines once)."""
    discounted = F.col("discount_pct") > 0
    per_product = (
        lines_once(items.select("item_id", "product_id", "discount_pct")
                   .where(F.col("product_id").isNotNull()))
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("_lines"),
            F.count_if(discounted).alias("_discounted"),
            F.sum(F.when(discounted, F.col("discount_pct"))).alias("_disc_sum"),
        )
    )
    grouped = per_product.join(products.select("product_id", "category"), "product_id").groupBy(
        "category").agg(
        F.sum("_lines").cast("long").alias("lines"),
        F.sum("_discounted").cast("long").alias("discounted_lines"),
        F.sum("_disc_sum").alias("_disc_sum"),
    )
    return grouped.select(
        "category",
        "lines",
        "discounted_lines",
        rounded_ratio(F.col("_disc_sum"), F.col("discounted_lines").cast("decimal(20,0)"))
        .alias("avg_discount_pct"),
    )


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table with its row count, copies included."""
    parts = [
        df.select(F.lit(1).alias("_one")).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
