"""Reading one large CSV file with several tasks."""

import csv
import random

import pytest

from shoplens.sources.csv import read_csv, read_csv_cells
from shoplens.sources.csv_records import csv_records


@pytest.fixture()
def small_splits(spark):
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes",
             "spark.sql.adaptive.coalescePartitions.enabled")
    before = [spark.conf.get(name) for name in names]

    def split(size):
        for name, value in zip(names, (size, 1, "false")):
            spark.conf.set(name, value)

    yield split
    for name, value in zip(names, before):
        spark.conf.set(name, value)


@pytest.mark.parametrize("multi_line", [True, False])
def test_single_line_records_are_split(spark, tmp_path, small_splits, multi_line):
    path = str(tmp_path / "items.csv")
    with open(path, "w") as f:
        f.write("id,name\n" + "".join(f'{i},"item, {i}"\n' for i in range(2000)))
    small_splits(4096)
    assert spark.read.text(path).rdd.getNumPartitions() > 1
    assert read_csv_cells(spark, path, multi_line=multi_line).rdd.getNumPartitions() > 1
    rows = sorted(tuple(r) for r in read_csv(spark, path, multi_line=multi_line).collect())
    assert rows == [(i, f"item, {i}") for i in range(2000)]


@pytest.mark.parametrize("size", [64, 300, 5000])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_cells_with_line_breaks_and_quotes(spark, tmp_path, small_splits, size, line_end):
    # Made-up cells; the long ones reach over several splits.
    rng = random.Random(size)
    pieces = ["a", "é", ",", '"', "\n", "\r\n", "\n\n", " "]
    rows = [["x" + "".join(rng.choices(pieces, k=rng.choice([0, 2, 9, 150]))) for _ in range(3)] for _ in range(90)]
    for part in (0, 1):
        with open(tmp_path / f"{part}.csv", "w", newline="", encoding="utf-8") as f:
            csv.writer(f, lineterminator=line_end).writerows([["a", "b.c", "two\nlines"], *rows[part::2]])
    small_splits(size)
    cells = read_csv_cells(spark, str(tmp_path))
    assert cells.columns == ["a", "b.c", "two\nlines"]
    assert sorted(list(r) for r in cells.collect()) == sorted(rows)
    assert csv_records(spark, str(tmp_path)).where("header").count() == 2


def test_records_may_span_lines_by_default(spark, tmp_path):
    path = tmp_path / "notes.csv"
    path.write_text('id,note\n1,"two\nlines"\n')
    assert [tuple(r) for r in read_csv(spark, str(path)).collect()] == [(1, "two\nlines")]


@pytest.mark.parametrize("multi_line", [True, False])
def test_records_that_do_not_fit_the_headings_are_reported(spark, tmp_path, multi_line):
    path = tmp_path / "misfits.csv"
    path.write_text('id,note\n1,"x, y"\n2,y,lost\n3\n\n4,\n')
    rows = read_csv_cells(spark, str(path), multi_line=multi_line, misfits="misfit").collect()
    assert sorted((r.id, r.misfit) for r in rows) == [("1", None), ("2", "2,y,lost"), ("3", "3"), ("4", None)]
