"""Row-by-row load of the shop tables with a quarantine."""

import pytest

from shoplens.plans import clean_load
from shoplens.plans.loads import SOURCE_OF
from shoplens.plans.oracle_sql import load_sql
from shoplens.plans.reports import lines_once
from shoplens.sources import shop_schema as S
from shoplens.sources.tables import read_table

from helpers import assert_same_rows, duck_connection


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rejected_rows_match_sql(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    expected = duck_connection(tables).execute(load_sql("shop_clean_load")).fetchall()
    assert len({reason for _, _, reason in expected}) >= 5
    assert_same_rows([tuple(r) for r in clean_load.shop_clean_load(spark, tables).collect()], expected)


def test_every_row_is_stored_or_quarantined_once(spark, sf_tiny, tmp_path):
    sources = {name: read_table(spark, sf_tiny, source) for name, source in SOURCE_OF.items()}
    sources["order_items"] = lines_once(sources["order_items"])
    root, quarantine = str(tmp_path / "shop"), str(tmp_path / "quarantine")
    for _ in range(2):  # the second load adds nothing
        rejected = clean_load.load_clean_rows(spark, sources, root, quarantine)
        counts = {r["table_name"]: r["count"] for r in rejected.groupBy("table_name").count().collect()}
        for spec in S.SHOP_SCHEMA:
            stored = S.read_stored(spark, root, spec)
            assert stored.count() + counts.get(spec.name, 0) == sources[spec.name].count()
    kept = spark.read.parquet(f"{quarantine}/orders")
    assert set(sources["orders"].columns) < set(kept.columns)


def test_checked_append_refuses_unknown_columns(spark, tmp_path):
    S.create_shop_database(spark, str(tmp_path))
    misspelt = spark.createDataFrame([(1, "Lamp", 3)], "product_id long, product_name string, stock_qt int")
    with pytest.raises(ValueError, match="stock_qt"):
        S.checked_append(spark, misspelt, S.PRODUCTS, str(tmp_path))
    assert S.read_stored(spark, str(tmp_path), S.PRODUCTS).count() == 0
