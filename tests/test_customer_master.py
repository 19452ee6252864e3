"""Master customers and their moved orders."""

import datetime as dt
from decimal import Decimal

from shoplens.plans.customer_master import merge_customers


def test_records_of_one_person_become_one(spark, tmp_path):
    day = dt.date
    customers = spark.createDataFrame([
        (5, None, "Roe", "J@mail.example", None, "North", day(2021, 1, 1), None),
        (3, "Jo", None, " j@mail.example", "Ash", None, day(2022, 1, 1), False),
        (9, "jo", "Roe", "other@mail.example", "ash", "South", None, True),
        (7, "JO", "roe ", "j@MAIL.example", "Ash", None, None, None),
        (8, "Ann", "Lee", None, "Ash", None, None, None)],
        "customer_id long, first_name string, last_name string, email string, city string, state string, "
        "join_date date, is_premium boolean")
    orders = spark.createDataFrame(
        [(1, 9, Decimal(10)), (2, 5, None), (3, 3, Decimal(5)), (4, 77, Decimal(1)), (5, None, Decimal(1))],
        "order_id long, customer_id long, total_amount decimal(12,2)")
    for _ in range(2):  # repeating the job replaces its tables
        out = merge_customers(customers, orders, str(tmp_path)).orderBy("customer_id").collect()
        assert [tuple(r) for r in out] == [
            (3, 4, "Jo", "Roe", " j@mail.example", "Ash", "North", day(2021, 1, 1), True, 3, Decimal("15.00")),
            (8, 1, "Ann", "Lee", None, "Ash", None, None, None, 0, None)]
        moved = spark.read.parquet(str(tmp_path / "orders")).orderBy("order_id").collect()
        assert [r.customer_id for r in moved] == [3, 3, 3, 77, None]
