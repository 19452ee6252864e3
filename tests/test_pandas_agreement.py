"""The cleaning operators agree with pandas on generated tables.

pandas is the usual single-machine tool for this cleaning; on small generated
frames (made up by Hypothesis) the Spark operators must give the same means,
modes, fills and copy counts.
"""

import math

import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shoplens.operators import clean

texts = st.one_of(st.none(), st.sampled_from(["a", "b", "B", " a", "ü", "zz"]))
numbers = st.one_of(st.none(), st.integers(-5, 5).map(float), st.sampled_from([0.5, 2.25]))
frames = st.lists(st.tuples(texts, texts, numbers, numbers), min_size=1, max_size=25)

SCHEMA = "s1 string, s2 string, x1 double, x2 double"
SETTINGS = settings(max_examples=25, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _pdf(rows):
    return pd.DataFrame(rows, columns=["s1", "s2", "x1", "x2"]).astype(
        {"s1": object, "s2": object, "x1": float, "x2": float})


def _same(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if isinstance(a, float):
        return b is not None and abs(a - b) <= 1e-9 * max(1.0, abs(a))
    return a == b


@SETTINGS
@given(frames)
def test_mean_fill_matches_pandas(spark, rows):
    got = clean.impute_mean(spark.createDataFrame(rows, SCHEMA)).collect()
    pdf = _pdf(rows)
    nums = pdf[["x1", "x2"]]
    want = nums.fillna(nums.mean())
    for g, (_, w) in zip(got, want.iterrows()):
        assert _same(w["x1"], g.x1) and _same(w["x2"], g.x2)


@SETTINGS
@given(frames)
def test_mode_fill_matches_pandas(spark, rows):
    got = clean.impute_mode(spark.createDataFrame(rows, SCHEMA)).collect()
    pdf = _pdf(rows)
    for col in ("s1", "s2"):
        modes = pdf[col].dropna()
        if modes.empty:
            expected = pdf[col]
        else:
            expected = pdf[col].fillna(sorted(modes.mode().tolist())[0])
        assert [getattr(g, col) for g in got] == [None if v is None else v for v in expected]


@SETTINGS
@given(frames)
def test_duplicates_removed_matches_pandas(spark, rows):
    row = clean.duplicates_removed(spark.createDataFrame(rows, SCHEMA)).first()
    pdf = _pdf(rows)
    after = len(pdf.drop_duplicates())
    assert (row.rows_before, row.rows_after, row.removed) == (len(pdf), after, len(pdf) - after)


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_fill_does_not_depend_on_partitioning(spark, parts):
    rows = [("a", None, 1.0, None), ("b", "x", None, 2.0), ("a", "x", 3.0, None),
            (None, "y", 2.0, 4.0)] * 5
    df = spark.createDataFrame(rows, SCHEMA).repartition(parts)
    filled = clean.impute_mode(clean.impute_mean(df))
    assert sorted(map(tuple, filled.collect())) == sorted(
        map(tuple, clean.impute_mode(clean.impute_mean(
            spark.createDataFrame(rows, SCHEMA).coalesce(1))).collect()))


@SETTINGS
@given(frames)
def test_combined_fill_equals_mean_then_mode(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    assert [tuple(r) for r in clean.fill_gaps(df).collect()] == [
        tuple(r) for r in clean.impute_mode(clean.impute_mean(df)).collect()]


@SETTINGS
@given(frames)
def test_filling_keeps_rows_and_present_values(spark, rows):
    filled = clean.fill_gaps(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(filled) == len(rows)
    for before, after in zip(rows, filled):
        for b, a in zip(before, after):
            if b is not None:
                assert a == b
