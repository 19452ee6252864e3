"""Physical plans: filters reach the scan, top-k avoids a full sort, no Python in tasks."""

import contextlib
import io

import pytest

from shoplens.plans import analytics, catalog, checks, loads, reports, shop_queries


def plan_text(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


JOBS = (
    [(shop_queries, n) for n in (
        "delivered_order_count", "delivered_revenue", "avg_price_by_category",
        "orders_revenue_by_status", "monthly_sales_trend", "top_customers_by_spending",
        "top_products_by_units", "delivered_orders", "category_products_above_price",
        "state_customers_joined_in_year", "orders_in_range_not_cancelled",
        "orders_with_customers", "customers_with_orders", "order_line_details",
        "orphan_orders", "order_total_mismatches", "category_monthly_revenue",
        "revenue_by_state", "join_month_cohorts", "line_discount_by_category")]
    + [(checks, n) for n in ("duplicate_emails", "shop_quality_audit",
                             "order_items_missing_parent", "customer_state_variants")]
    + [(catalog, n) for n in ("catalog_null_counts", "catalog_near_duplicate_titles",
                              "catalog_duplicates_removed")]
    + [(loads, n) for n in ("customer_batch_type_violations", "customer_batch_key_violations")]
    + [(analytics, n) for n in ("approx_order_total_quantiles", "approx_distinct_customers_by_month")]
)


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_no_python_in_tasks(spark, sf_tiny, module, name):
    plan = plan_text(getattr(module, name)(spark, sf_tiny))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                   "MapInPandas", "PythonUDF"):
        assert marker not in plan


@pytest.mark.parametrize("name", ["delivered_orders", "category_products_above_price",
                                  "state_customers_joined_in_year",
                                  "orders_in_range_not_cancelled"])
def test_filters_reach_the_scan(spark, sf_tiny, name):
    plan = plan_text(getattr(shop_queries, name)(spark, sf_tiny))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert pushed and any("EqualTo" in line or "GreaterThan" in line for line in pushed)


def test_only_needed_columns_are_read(spark, sf_tiny):
    plan = plan_text(shop_queries.delivered_revenue(spark, sf_tiny))
    read = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read == [line for line in read if "customer_id" not in line and "order_date" not in line]


@pytest.mark.parametrize("name", ["top_customers_by_spending", "top_products_by_units"])
def test_top_k_without_full_sort(spark, sf_tiny, name):
    plan = plan_text(getattr(shop_queries, name)(spark, sf_tiny))
    assert "TakeOrderedAndProject" in plan


def test_aggregates_are_partial_before_the_shuffle(spark, sf_tiny):
    plan = plan_text(reports.top_customers(
        spark.read.parquet(f"{sf_tiny}/customers.parquet"),
        spark.read.parquet(f"{sf_tiny}/shop_orders.parquet")))
    assert "partial_sum" in plan


def test_bucketed_customers_are_joined_without_their_shuffle(spark, sf_tiny, tmp_path):
    from shoplens.sources.tables import write_bucketed
    from shoplens.streaming.quality_gate import classify

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        customers = write_bucketed(spark.read.parquet(f"{sf_tiny}/customers.parquet"),
                                   "customers_by_id", "customer_id", 8, str(tmp_path / "c"))
        orders = spark.read.parquet(f"{sf_tiny}/shop_orders.parquet")
        plan = plan_text(classify(orders, customers), mode="simple")
        assert "SortMergeJoin" in plan and "Bucketed: true" in plan
        assert plan.count("Exchange hashpartitioning") == 1
        assert classify(orders, customers).count() == orders.count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.sql("DROP TABLE IF EXISTS customers_by_id")
