"""Validation jobs and incoming-batch checks against plain SQL."""

import pytest

from shoplens.plans import checks, loads
from shoplens.plans.oracle_sql import load_sql, sql_names

from helpers import assert_same_rows, duck_connection

MODULES = (checks, loads)
CHECK_QUERIES = [(m, n) for n in sql_names() for m in MODULES if hasattr(m, n)]


@pytest.fixture(scope="module")
def duck(sf_small):
    return duck_connection(sf_small)


@pytest.mark.parametrize("module,name", CHECK_QUERIES, ids=[n for _, n in CHECK_QUERIES])
def test_check_matches_sql(spark, sf_small, duck, module, name):
    df = getattr(module, name)(spark, sf_small)
    expected = duck.execute(load_sql(name)).fetchall()
    assert_same_rows([tuple(r) for r in df.collect()], expected, df.columns)


@pytest.mark.parametrize("module,name", CHECK_QUERIES, ids=[n for _, n in CHECK_QUERIES])
def test_check_matches_sql_on_odd_rows(spark, data_root, module, name):
    odd = f"{data_root}/odd"
    df = getattr(module, name)(spark, odd)
    expected = duck_connection(odd).execute(load_sql(name)).fetchall()
    assert_same_rows([tuple(r) for r in df.collect()], expected, df.columns)


def test_text_variants_on_made_up_values(spark):
    from shoplens.operators.clean import text_variants

    df = spark.createDataFrame([("Home",), ("home",), ("Home",), (" Home ",), ("Garden",),
                                (None,), ("Big  Box",), ("big box",)], "c string")
    got = {(r.normalized, r.variant, r.rows, r.is_most_common)
           for r in text_variants(df, "c").collect()}
    assert got == {("home", "Home", 2, True), ("home", "home", 1, False),
                   ("home", " Home ", 1, False), ("big box", "Big  Box", 1, True),
                   ("big box", "big box", 1, False)}
