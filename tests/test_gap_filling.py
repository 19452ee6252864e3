"""Means and modes that don't depend on how rows are dealt out."""

import random
from collections import Counter
from fractions import Fraction

import pytest

from shoplens.operators.clean import column_means, column_modes, duplicates_removed, impute_mean


def exact_mean(values):
    kept = [Fraction(v) for v in values if v is not None and v == v]
    return float(sum(kept) / len(kept)) if kept else None


@pytest.mark.parametrize("scale", [1, 300, 1070])
def test_means_are_exact_in_any_order(spark, scale):
    rng = random.Random(scale)
    values = [rng.choice([-1, 1]) * rng.random() * 2.0 ** rng.randint(-scale, min(scale, 1020)) for _ in range(3000)]
    values += [0.0, -0.0, 5e-324, float("nan"), None, 0.1, 1023.9999999999999, 2.0**40]
    rows = [(v, i, None) for i, v in enumerate(values)]
    table = spark.createDataFrame(rows, "x double, n long, none double")
    for parts in (1, 3, 13):
        assert column_means(table.repartition(parts), ["x", "n", "none"]) == {
            "x": exact_mean(values), "n": exact_mean(range(len(rows))), "none": None}


def test_infinite_values(spark):
    table = spark.createDataFrame([(1.0, 1.0), (float("inf"), float("-inf")), (None, 2.0)], "a double, b double")
    assert column_means(table, ["a", "b"]) == {"a": float("inf"), "b": float("-inf")}
    assert [r.a for r in impute_mean(table).collect()] == [1.0, float("inf"), float("inf")]


def test_modes_equal_a_plain_count(spark):
    rng = random.Random(5)
    long = "the same first characters, and quite many, "  # more than are kept beside the hash
    pools = [[long + c for c in "badc"], ["", " ", "é", "z", "ez"], [str(i) for i in range(500)]]
    rows = [tuple(rng.choice([None, *pool]) for pool in pools) for _ in range(300)] + [(None, None, None)]
    table = spark.createDataFrame(rows, "a string, b string, c string")
    expected = {}
    for i, name in enumerate("abc"):
        counts = Counter(r[i] for r in rows if r[i] is not None)
        expected[name] = min(counts, key=lambda v: (-counts[v], v))
    assert column_modes(table.repartition(3), ["a", "b", "c"]) == expected
    assert column_modes(table.where("false"), ["a"]) == {"a": None}


def test_duplicates_tell_nulls_from_each_other(spark):
    rows = [("x", None), (None, "x"), (None, None), ("x", None), ("", None), (None, "")]
    table = spark.createDataFrame(rows, "a string, b string")
    assert tuple(duplicates_removed(table).first()) == (6, 5, 1)
