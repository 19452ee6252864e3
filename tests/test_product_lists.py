"""Product lists with headings of their own."""

from shoplens.plans.product_lists import import_product_lists


def test_cells_follow_the_headings_of_their_file(spark, tmp_path):
    # Made-up lists; the second has an unknown heading, the third a cell too many.
    lists = {1: 'stock_qty,product_id,product_name\n5,7,"mug, ""big""\nblue"\n,8,\n',
             2: "product_id,colour\n1,red\n", 3: "product_id\n1,\n2\n"}
    for batch, text in lists.items():
        folder = tmp_path / f"batch_id={batch}"
        folder.mkdir()
        (folder / "list.csv").write_text(text)
    rows = import_product_lists(spark, str(tmp_path)).collect()
    got = {(r.batch_id, r.product_id, r.product_name, r.stock_qty, r.rejected_cells and tuple(r.rejected_cells))
           for r in rows}
    assert got == {(1, "7", 'mug, "big"\nblue', "5", None), (1, "8", None, None, None),
                   (2, None, None, None, ("1", "red")), (3, None, None, None, ("1", None)), (3, "2", None, None, None)}
