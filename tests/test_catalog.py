"""Catalog typing, profiling and cleaning against plain SQL and hand-built rows."""

import unicodedata

import pytest
from pyspark.sql import functions as F

from shoplens.functions.text import title_key

from shoplens.operators import clean, profile
from shoplens.plans import catalog
from shoplens.plans.oracle_sql import load_sql, sql_names
from shoplens.sources.csv import read_csv, type_cells

from helpers import assert_same_rows, duck_connection

CATALOG_QUERIES = [n for n in sql_names() if hasattr(catalog, n)]


@pytest.fixture(scope="module")
def duck(sf_small):
    return duck_connection(sf_small)


@pytest.mark.parametrize("name", CATALOG_QUERIES)
def test_catalog_query_matches_sql(spark, sf_small, duck, name):
    df = getattr(catalog, name)(spark, sf_small)
    expected = duck.execute(load_sql(name)).fetchall()
    assert_same_rows([tuple(r) for r in df.collect()], expected, df.columns)


# A small made-up catalog: a copy, gaps, a quoted title, tokens and a '-'.
CELLS = [
    ("mug", "acme", "4.5", "10", "100", "90"),
    ("mug", "acme", "4.5", "10", "100", "90"),
    ("lamp", "zen", "4.0", "20", "200", "150"),
    ("lamp", "zen", "", "20", "200", "150"),
    ('rug, "large"', "NA", "3.0", None, "400", "300"),
    (None, "bolt", "4.0", "3", "N/A", "50"),
]
HEADER = ["title", "brand", "rating", "ratings_count", "initial_price", "final_price"]


@pytest.fixture()
def small(spark):
    return type_cells(spark.createDataFrame(CELLS, HEADER))


def test_types_follow_first_fit(small):
    types = dict(small.dtypes)
    assert types == {"title": "string", "brand": "string", "rating": "double",
                     "ratings_count": "double", "initial_price": "double",
                     "final_price": "bigint"}


def test_null_counts(small):
    got = {r.column_name: r.null_count for r in profile.null_counts(small).collect()}
    assert got == {"title": 1, "brand": 1, "rating": 1, "ratings_count": 1,
                   "initial_price": 1, "final_price": 0}


def test_mean_fill_is_not_truncated(small):
    row = clean.impute_mean(small).where(F.col("title") == 'rug, "large"').first()
    assert row.ratings_count == pytest.approx(12.6)
    filled = clean.impute_mean(small).where(F.col("title").isNull()).first()
    assert filled.initial_price == pytest.approx(200.0)


def test_mode_fill_breaks_ties_by_smallest(small):
    filled = clean.impute_mode(small)
    assert filled.where(F.col("brand") == "bolt").first().title == "lamp"
    assert filled.where(F.col("brand").isNull()).count() == 0
    assert filled.where(F.col("title") == "lamp").count() == 3
    assert filled.where(F.col("brand") == "acme").count() == 3


def test_filling_then_dedup_removes_made_copies(small):
    filled = catalog.fill_gaps(small)
    row = clean.duplicates_removed(filled).first()
    assert (row.rows_before, row.rows_after, row.removed) == (6, 4, 2)
    cleaned = catalog.clean_catalog(small)
    assert sorted(r.total_amount for r in cleaned.collect()) == [600.0, 1000.0, 4000.0, 5040.0]


def test_dedup_is_idempotent(small):
    once = clean.drop_duplicates(small)
    assert clean.drop_duplicates(once).count() == once.count() == 5


def test_title_key_ignores_case_space_and_form(spark):
    rows = [("Ｍug  Set",), ("mug set",), (" MUG\nSET ",), ("Lamp",), ("lamp",), ("Rug",)]
    df = spark.createDataFrame(rows, ["title"])
    got = {r.title_key: (r.variants, r.listings)
           for r in catalog.near_duplicate_titles(df).collect()}
    assert got == {"mug set": (3, 3), "lamp": (2, 2)}


def test_roundtrip_of_awkward_text(spark, tmp_path):
    # Made-up cells with padding, quotes, commas, line breaks and non-Latin text.
    rows = [("  padded  ", 1.5), ('say "hi", twice', -0.25), ("line\nbreak\r\nhere", 1e-12),
            ("日本語 ünïcode", None), (None, 3.0)]
    df = spark.createDataFrame(rows, "t string, x double")
    back = catalog.csv_roundtrip(spark, df, str(tmp_path / "out.csv"))
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def _python_title_key(text):
    return " ".join(unicodedata.normalize("NFKC", text).lower().split())


def test_title_key_matches_python_rule_on_stored_titles(spark, sf_small):
    titles = [r.title for r in catalog.typed_catalog(spark, sf_small)
              .select("title").distinct().collect() if r.title is not None]
    df = spark.createDataFrame([(t,) for t in titles], "title string")
    got = {r.title: r.k for r in df.select("title", title_key("title").alias("k")).collect()}
    assert all(got[t] == _python_title_key(t) for t in titles)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_near_duplicate_titles_match_brute_force(spark, data_root, folder):
    from collections import Counter, defaultdict

    tables = f"{data_root}/{folder}"
    titles = [r.title for r in catalog.typed_catalog(spark, tables).select("title").collect()
              if r.title is not None]
    rows = Counter()
    variants = defaultdict(set)
    for t in titles:
        k = _python_title_key(t)
        rows[k] += 1
        variants[k].add(t)
    expected = {k: (len(v), rows[k]) for k, v in variants.items() if len(v) >= 2}
    got = {r.title_key: (r.variants, r.listings)
           for r in catalog.catalog_near_duplicate_titles(spark, tables).collect()}
    assert got == expected


def _write_text(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_read_csv_edge_cases(spark, tmp_path):
    # Made-up file: quoted newline and comma, padding, NaN token, dotted header, all-null column.
    path = tmp_path / "edge.csv"
    _write_text(path, 'title,price.usd,empty,flag,n\n'
                      '"two\nlines, here",1.5,,True,1\n'
                      '  padded  ,NaN,NA,False,2\n'
                      'plain,-2e3,,True,3\n')
    df = read_csv(spark, str(path))
    assert dict(df.dtypes) == {"title": "string", "price.usd": "double", "empty": "double",
                               "flag": "boolean", "n": "bigint"}
    rows = sorted(df.collect(), key=lambda r: r["n"])
    assert rows[0]["title"] == "two\nlines, here"
    assert rows[1]["title"] == "  padded  " and rows[1]["price.usd"] is None
    assert rows[2]["price.usd"] == -2000.0
    assert all(r["empty"] is None for r in rows)
    nulls = {r.column_name: r.null_count for r in profile.null_counts(df).collect()}
    assert nulls == {"title": 0, "price.usd": 1, "empty": 3, "flag": 0, "n": 0}


def test_read_csv_header_only(spark, tmp_path):
    path = tmp_path / "header.csv"
    _write_text(path, "a,b\n")
    df = read_csv(spark, str(path))
    assert df.columns == ["a", "b"] and df.count() == 0


def test_export_job_from_file_to_file(spark, tmp_path):
    # Made-up catalog file; the export replaces earlier output and reruns give the same rows.
    src = tmp_path / "in.csv"
    _write_text(src, "title,brand,rating,ratings_count,initial_price,final_price\n"
                     "mug,acme,4.5,10,100,90\nmug,acme,4.5,10,100,90\n"
                     "lamp,zen,4.0,20,200,150\nlamp,zen,,20,200,150\n"
                     '"rug, ""large""",NA,3.0,,400,300\n,bolt,4.0,3,N/A,50\n')
    out = str(tmp_path / "out.csv")
    first = sorted(tuple(r) for r in catalog.export_clean_catalog(spark, str(src), out).collect())
    again = sorted(tuple(r) for r in catalog.export_clean_catalog(spark, str(src), out).collect())
    assert first == again and len(first) == 4
    assert sorted(r[-1] for r in first) == [600.0, 1000.0, 4000.0, 5040.0]


def test_roundtrip_keeps_booleans_and_their_inferred_type(spark, tmp_path):
    df = spark.createDataFrame([(True, 1), (False, 2)], "flag boolean, n bigint")
    back = catalog.csv_roundtrip(spark, df, str(tmp_path / "b.csv"))
    assert sorted(map(tuple, back.collect())) == [(False, 2), (True, 1)]
    inferred = read_csv(spark, str(tmp_path / "b.csv"))
    assert dict(inferred.dtypes) == {"flag": "boolean", "n": "bigint"}


def test_parse_once_reads_the_same_rows(spark, tmp_path):
    path = tmp_path / "p.csv"
    _write_text(path, 'a,b\n"x\ny",1\nNA,2\n')
    once = read_csv(spark, str(path), parse_once=True)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(
        map(tuple, read_csv(spark, str(path)).collect()), key=str)
