"""Product batches, inserted whole or not at all."""

import re
from collections import defaultdict

from shoplens.plans import loads

COLUMNS = ["product_id", "product_name", "category", "brand", "unit_price", "stock_qty"]


def _row_id(given, cells):
    """The product id of a sound row, else None."""
    given = COLUMNS if given is None else given
    if cells is None or len(given) != len(cells) or len(set(given)) < len(given) or not set(given) <= set(COLUMNS):
        return None
    row = dict(zip(given, cells))
    for name, longest in (("product_name", 100), ("category", 50), ("brand", 50)):
        if len(row.get(name) or "") > longest:
            return None
    price = row.get("unit_price")
    if price is not None and not re.fullmatch(r"[+-]?[0-9]{1,8}(\.[0-9]{1,2})?", price.strip(" ")):
        return None
    for name, bits in (("product_id", 63), ("stock_qty", 31)):
        text = row.get(name)
        if text is not None and not (re.fullmatch("[+-]?[0-9]+", text.strip(" ")) and -2**bits <= int(text) < 2**bits):
            return None
    return None if row.get("product_id") is None else int(row["product_id"])


def _one_batch_at_a_time(rows, stored):
    batches, taken, out = defaultdict(dict), set(stored), {}
    for r in rows:
        batches[r.batch_id][r.row_no] = _row_id(r.given_columns, r.cells)
    for batch, ids in sorted(batches.items()):
        found = set(ids.values())
        ok = None not in found and len(found) == len(ids) and not found & taken
        taken |= found if ok else set()
        out[batch] = (len(ids), ok)
    return out


def test_stored_batches_match_a_loop(spark, data_root):
    for folder in ("sf0.1", "odd"):
        tables = f"{data_root}/{folder}"
        rows = spark.read.parquet(f"{tables}/product_batches.parquet").collect()
        stored = [r[0] for r in spark.read.parquet(f"{tables}/products.parquet").select("product_id").collect()]
        out = loads.product_batch_insert(spark, tables).collect()
        assert {r.batch_id: (r.row_count, r.accepted) for r in out} == _one_batch_at_a_time(rows, stored)
        assert {r.accepted for r in out} == {True, False}


def test_cells_are_matched_and_batches_appended_once(spark, tmp_path):
    named = ["stock_qty", "product_id"]
    rows = [(1, 1, None, ["7", "Lamp", "Home", None, " 12.5 ", "+3"]), (1, 2, named, ["4", "8"]),
            (2, 1, named, ["4", "7"]), (3, 1, ["product_id", "colour"], ["9", "red"]), (4, 1, named, ["4"]),
            (5, 1, named, ["1\n", "10"]), (6, 1, named, ["1", "11"]), (6, 2, named, ["1", "011"]), (7, 1, named, ["1", "12"])]
    batches = spark.createDataFrame(rows, "batch_id long, row_no int, given_columns array<string>, cells array<string>")
    path, log = str(tmp_path / "products"), str(tmp_path / "log")
    for _ in range(2):
        out = loads.load_batches(spark, batches, loads.PRODUCT_TABLE, path, log)
        assert sorted(r.batch_id for r in out.collect() if r.accepted) == [1, 7]
        stored = spark.read.parquet(path).orderBy("product_id").collect()
        assert [r.product_id for r in stored] == [7, 8, 12]
    assert (stored[0].product_name, float(stored[0].unit_price), stored[0].stock_qty) == ("Lamp", 12.5, 3)
    assert stored[1].product_name is None
