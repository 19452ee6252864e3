"""Operators on small hand-built tables (made up for the tests)."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from shoplens.operators import profile, quality
from shoplens.operators.ordering import add_position
from shoplens.plans import reports
from shoplens.sources import shop_schema as S


def test_unique_ignores_nulls_and_can_ignore_case(spark):
    stored = spark.createDataFrame([("a@x.io",), (None,)], "email string")
    batch = spark.createDataFrame([("A@x.io",), ("b@x.io",), ("b@x.io",), (None,), (None,)],
                                  "email string")
    exact = {r.email for r in quality.unique_violations(stored, batch, "email").collect()}
    assert exact == {"b@x.io"}
    loose = {r.email.lower() for r in
             quality.unique_violations(stored, batch, "email", collation="UNICODE_CI_AI").collect()}
    assert loose == {"a@x.io", "b@x.io"}


def test_repeated_values_counts_nulls_as_one_group(spark):
    df = spark.createDataFrame([(None,), (None,), ("x",)], "email string")
    assert [(r.email, r["count"]) for r in quality.repeated_values(df, "email").collect()] == [
        (None, 2)]


def test_required_and_references(spark):
    df = spark.createDataFrame([(1, None, "b"), (2, "a", None), (3, "a", "b")],
                               "id int, x string, y string")
    got = {(r.id, r.column_name) for r in quality.null_in_required(df, ["id"], ["x", "y"]).collect()}
    assert got == {(1, "x"), (2, "y")}
    parent = spark.createDataFrame([(1,)], "k int")
    child = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    assert [r.k for r in quality.missing_references(child, parent, "k").collect()] == [2]


def test_status_collation(spark):
    orders = spark.createDataFrame([(1, "Delivered"), (2, "delivered"), (3, None)],
                                   "order_id int, status string")
    assert reports.orders_with_status(orders).count() == 1
    assert reports.orders_with_status(orders, collation="UNICODE_CI").count() == 2


def test_positions_survive_ties_and_nulls(spark):
    df = spark.createDataFrame([(i, None if i % 5 == 0 else i % 3) for i in range(100)],
                               "id long, v int").repartition(7)
    out = add_position(df, [F.col("v").desc_nulls_last(), F.col("id").asc()], num_partitions=4)
    rows = out.orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, 101))
    expected = sorted(df.collect(), key=lambda r: (r.v is None, -(r.v or 0), r.id))
    assert [r.id for r in rows] == [r.id for r in expected]


def test_preview_orders_all_columns_nulls_first(spark):
    df = spark.createDataFrame([("b", 1), (None, 2), ("a", 3), ("a", None)], "s string, n int")
    got = [tuple(r) for r in profile.preview(df, 3).collect()]
    assert got == [(None, 2), ("a", None), ("a", 3)]


def test_shop_database_is_registered(spark):
    root = tempfile.mkdtemp(prefix="shop-db-")
    S.create_shop_database(spark, root, database="shop_test")
    batch = spark.createDataFrame(
        [(7, "Ada", "Lane", "a@x.io", "Oslo", "North", dt.date(2024, 1, 2))],
        "customer_id bigint, first_name string, last_name string, email string, city string, "
        "state string, join_date date")
    assert S.checked_append(spark, batch, S.CUSTOMERS, root)["accepted"]
    spark.sql("REFRESH TABLE shop_test.customers")
    row = spark.sql("SELECT customer_id, is_premium FROM shop_test.customers").first()
    assert (row.customer_id, row.is_premium) == (7, False)
    assert dict(spark.table("shop_test.orders").dtypes)["total_amount"] == "decimal(12,2)"
    S.create_shop_database(spark, root, database="shop_test", make_current=True)
    try:
        assert spark.catalog.currentDatabase() == "shop_test"
        assert spark.sql("SELECT count(*) FROM products").first()[0] == 0
    finally:
        spark.catalog.setCurrentDatabase("default")


def test_product_refuses_text_operands(spark):
    import pytest

    from shoplens.operators.clean import add_product

    df = spark.createDataFrame([("1,234.50", 2.0)], "price string, n double")
    with pytest.raises(TypeError):
        add_product(df, "price", "n", "total")
