"""Named shop reports as jobs over a folder of stored tables.

Each function takes ``(spark, tables_dir)``, reads the Parquet tables it
needs from ``tables_dir`` and returns the report as a lazy DataFrame. The
parameters the reports were written for (the 'Delivered' status, the
'Electronics' category, the date ranges) are the defaults of the underlying
functions in :mod:`shoplens.plans.reports`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.plans import reports as R
from shoplens.sources.tables import read_table


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def delivered_order_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of orders whose status is exactly 'Delivered'."""
    return R.count_with_status(_t(spark, tables_dir, "shop_orders"))


def delivered_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact sum of stored order totals over delivered orders."""
    return R.revenue_with_status(_t(spark, tables_dir, "shop_orders"))


def avg_price_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean product price per exact category, rounded to two places."""
    return R.avg_price_by_category(_t(spark, tables_dir, "products"))


def orders_revenue_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order count and revenue per exact status, highest revenue first."""
    return R.revenue_by_status(_t(spark, tables_dir, "shop_orders"))


def price_range_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest and lowest product price per exact category."""
    return R.price_range_by_category(_t(spark, tables_dir, "products"))


def categories_avg_price_above(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories whose mean price exceeds 2000, with the rounded mean."""
    return R.categories_avg_price_above(_t(spark, tables_dir, "products"), 2000)


def monthly_sales_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total order value per calendar month, oldest first."""
    return R.monthly_sales(_t(spark, tables_dir, "shop_orders"))


def orders_sorted_by_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order with its position by total, largest first."""
    return R.orders_by_total(_t(spark, tables_dir, "shop_orders"))


def top_customers_by_spending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five customers with the largest total order value, any status."""
    return R.top_customers(_t(spark, tables_dir, "customers"),
                           _t(spark, tables_dir, "shop_orders"), k=5)


def top_products_by_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best-selling product names by units, namesakes merged."""
    return R.top_products(_t(spark, tables_dir, "order_items"),
                          _t(spark, tables_dir, "products"), k=5)


def delivered_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All orders whose status is exactly 'Delivered'."""
    return R.orders_with_status(_t(spark, tables_dir, "shop_orders"), "Delivered")


def category_products_above_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Electronics products priced above 2000."""
    return R.products_in_category_above(_t(spark, tables_dir, "products"), "Electronics", 2000)


def state_customers_joined_in_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Northmere customers who joined during 2024."""
    return R.customers_in_state_joined_between(
        _t(spark, tables_dir, "customers"), "Northmere", "2024-01-01", "2024-12-31")


def orders_in_range_not_cancelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders dated 2024-08-10..2024-08-25 whose status is not 'Cancelled'."""
    return R.orders_between_excluding(
        _t(spark, tables_dir, "shop_orders"), "2024-08-10", "2024-08-25", "Cancelled")


def orders_with_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders that have a customer, with the customer's names."""
    return R.orders_with_customers(_t(spark, tables_dir, "shop_orders"),
                                   _t(spark, tables_dir, "customers"))


def customers_with_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer with each order; customers without orders once."""
    return R.customers_with_orders(_t(spark, tables_dir, "customers"),
                                   _t(spark, tables_dir, "shop_orders"))


def order_line_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line of an existing order and product, with the product name."""
    return R.order_line_details(_t(spark, tables_dir, "shop_orders"),
                                _t(spark, tables_dir, "order_items"),
                                _t(spark, tables_dir, "products"))


def orphan_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders with a null or unknown customer id."""
    return R.orphan_orders(_t(spark, tables_dir, "shop_orders"),
                           _t(spark, tables_dir, "customers"))


def customer_full_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First name, a space and last name of each customer."""
    return R.customer_full_names(_t(spark, tables_dir, "customers"))


def order_month_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """yyyy-MM label of each order's date."""
    return R.order_month_labels(_t(spark, tables_dir, "shop_orders"))


def order_total_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose stored total differs from their lines' sum."""
    return R.order_total_mismatches(_t(spark, tables_dir, "shop_orders"),
                                    _t(spark, tables_dir, "order_items"))


def repeat_customer_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-time against repeat customers: counts, orders and revenue."""
    return R.repeat_customer_revenue(_t(spark, tables_dir, "shop_orders"))


def customer_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: orders, spend, first and last order date."""
    return R.customer_order_summary(_t(spark, tables_dir, "customers"),
                                    _t(spark, tables_dir, "shop_orders"))


def revenue_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordering customers, orders and revenue per customer state."""
    return R.revenue_by_state(_t(spark, tables_dir, "customers"),
                              _t(spark, tables_dir, "shop_orders"))


def premium_customer_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordering customers, orders and revenue per premium flag."""
    return R.premium_customer_revenue(_t(spark, tables_dir, "customers"),
                                      _t(spark, tables_dir, "shop_orders"))


def average_order_value_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean order total per calendar month."""
    return R.average_order_value_by_month(_t(spark, tables_dir, "shop_orders"))


def new_customers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers who joined in each calendar month."""
    return R.new_customers_by_month(_t(spark, tables_dir, "customers"))


def join_month_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active customers per join-month cohort and order month."""
    return R.join_month_cohorts(_t(spark, tables_dir, "customers"),
                                _t(spark, tables_dir, "shop_orders"))


def category_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and gross line revenue per category and month."""
    return R.category_monthly_revenue(_t(spark, tables_dir, "order_items"),
                                      _t(spark, tables_dir, "shop_orders"),
                                      _t(spark, tables_dir, "products"))


def product_units_vs_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units sold per product against its stock."""
    return R.product_units_vs_stock(_t(spark, tables_dir, "products"),
                                    _t(spark, tables_dir, "order_items"))


def line_discount_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share and mean size of line discounts per category."""
    return R.line_discount_by_category(_t(spark, tables_dir, "order_items"),
                                       _t(spark, tables_dir, "products"))


def shop_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of each of the four shop tables."""
    return R.row_counts({n: _t(spark, tables_dir, n)
                         for n in ("customers", "products", "shop_orders", "order_items")})


def orders_table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row and column of the orders table."""
    return _t(spark, tables_dir, "shop_orders").select(*R.ORDER_COLUMNS)
