"""Rules of loads, prices and forecasts on small rows made up for the tests."""

import datetime as dt
import glob
import os

import pytest

from shoplens.operators.batches import parsed_customer_id
from shoplens.plans.catalog import price_text_patterns, without_separators
from shoplens.plans.loads import CUSTOMER_SCHEMA, load_customer_batches
from shoplens.plans.models import forecast_revenue
from shoplens.sources.csv import infer_types
from pyspark.sql import functions as F

BATCH = ("batch_id long, row_no int, submitted_at timestamp, given_columns array<string>, customer_id string, "
         "first_name string, last_name string, email string, city string, state string, join_date string, "
         "is_premium string")


def row(no, customer, first="Ann"):
    return (1, no, dt.datetime(2024, 1, 1), ["customer_id"], str(customer), first, "Lee", f"c{customer}@x.org",
            "Town", "CA", "2024-01-02", "true")


def test_only_judged_rows_are_appended(spark, tmp_path):
    customers, log = str(tmp_path / "customers"), str(tmp_path / "log")
    for rows in ([row(1, 10), row(2, 11)], [row(1, 10), row(3, 12, "x" * 80)], [row(2, 11, "Changed")]):
        load_customer_batches(spark, spark.createDataFrame(rows, BATCH), customers, log)
        for marker in glob.glob(f"{tmp_path}/*/_SUCCESS"):  # stores without markers work alike
            os.remove(marker)
        stored = spark.read.schema(CUSTOMER_SCHEMA).parquet(customers)
        assert sorted((r.customer_id, r.first_name) for r in stored.collect()) == [(10, "Ann"), (11, "Ann")]
        assert spark.read.parquet(log).count() == 1


def test_a_line_break_is_no_part_of_a_number(spark):
    cells = spark.createDataFrame([("1\n", "2")], "a string, b string")
    assert infer_types(cells) == {"a": "string", "b": "bigint"}
    assert cells.select(parsed_customer_id(F.col("a"))).first()[0] is None


def test_commas_count_as_separators_before_three_digits_only(spark):
    texts = ["1,234.50", "12,50", "1,234,567", "1234,567", "7"]
    table = spark.createDataFrame([(t,) for t in texts], "final_price string")
    assert [r[0] for r in table.select(without_separators(F.col("final_price"))).collect()] == [
        "1234.50", "12,50", "1234567", "1234,567", "7"]
    assert {r.pattern: r.parses_without_separators for r in price_text_patterns(table).collect()}["99,99"] is False


@pytest.mark.parametrize("months", [8, 23, 24, 36])
def test_forecast_for_any_history(spark, months):
    rows = [(dt.date(2021 + m // 12, m % 12 + 1, 5), None if m == 3 else 100.0 + 10 * m) for m in range(months)]
    orders = spark.createDataFrame(rows, "order_date date, total_amount double")
    out = sorted(forecast_revenue(orders, 2).collect(), key=lambda r: r.month)
    assert [r.is_forecast for r in out] == [False] * months + [True] * 2
    assert out[-1].forecast == pytest.approx(100 + 10 * (months + 1), rel=0.35)
