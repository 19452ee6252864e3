"""Pairs, identities and estimates against brute-force computations."""

import itertools
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from shoplens.plans import analytics


def _rows(tables, name):
    return pq.read_table(f"{tables}/{name}.parquet").to_pylist()


def test_pairs_match_brute_force(spark, sf_small):
    items = _rows(sf_small, "order_items")
    baskets = defaultdict(set)
    for r in items:
        if r["order_id"] is not None and r["product_id"] is not None:
            baskets[r["order_id"]].add(r["product_id"])
    n = len(baskets)
    counts = Counter()
    for products in baskets.values():
        for a, b in itertools.combinations(sorted(products), 2):
            counts[(a, b)] += 1
    expected = {k: v for k, v in counts.items() if v >= 2 and v >= 0.0002 * n}
    got = {(r.product_a, r.product_b): (r.orders_together, r.support)
           for r in analytics.frequently_bought_together(spark, sf_small).collect()}
    assert set(got) == set(expected)
    for k, (c, s) in got.items():
        assert c == expected[k] and s == pytest.approx(c / n)


def _brute_clusters(customers):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    owner = {}
    for c in customers:
        parent.setdefault(c["customer_id"], c["customer_id"])
    for c in customers:
        keys = []
        if c["email"] is not None:
            keys.append(("e", c["email"].strip(" ").lower()))
        if all(c[k] is not None for k in ("first_name", "last_name", "city")):
            keys.append(("n",) + tuple(c[k].strip(" ").lower()
                                       for k in ("first_name", "last_name", "city")))
        for k in keys:
            if k in owner:
                union(owner[k], c["customer_id"])
            else:
                owner[k] = c["customer_id"]
    groups = defaultdict(list)
    for cid in parent:
        groups[find(cid)].append(cid)
    return {cid: (min(g), len(g)) for g in groups.values() if len(g) > 1 for cid in g}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_identity_clusters_match_union_find(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    got = {r.customer_id: (r.cluster_id, r.cluster_size)
           for r in analytics.customer_identity_resolution(spark, tables).collect()}
    assert got == _brute_clusters(_rows(tables, "customers"))


def test_distinct_customers_within_five_percent(spark, sf_small):
    exact = defaultdict(set)
    for r in _rows(sf_small, "shop_orders"):
        if r["order_date"] is not None and r["customer_id"] is not None:
            exact[r["order_date"].strftime("%Y-%m")].add(r["customer_id"])
    got = {r.month: r.approx_customers
           for r in analytics.approx_distinct_customers_by_month(spark, sf_small).collect()}
    assert set(got) == set(exact)
    for m, ids in exact.items():
        assert abs(got[m] - len(ids)) <= 0.05 * len(ids)


def test_quantiles_within_two_percent(spark, sf_small):
    groups = defaultdict(list)
    for r in _rows(sf_small, "shop_orders"):
        if r["total_amount"] is not None:
            groups[r["status"]].append(float(r["total_amount"]))
    got = {r.status: (r.p50, r.p90, r.p99)
           for r in analytics.approx_order_total_quantiles(spark, sf_small).collect()}
    assert set(got) == set(groups)
    for status, values in groups.items():
        values.sort()
        for q, est in zip((0.5, 0.9, 0.99), got[status]):
            rank = next(i for i in range(len(values)) if i + 1 >= q * len(values))
            exact = values[rank]
            assert abs(est - exact) <= 0.02 * abs(exact) + 1e-9


def test_heavy_products_cover_one_percent(spark, sf_small):
    units = Counter()
    for r in _rows(sf_small, "order_items"):
        if r["product_id"] is not None and r["quantity"] is not None:
            units[r["product_id"]] += r["quantity"]
    total = sum(units.values())
    got = {r.product_id: r.approx_units
           for r in analytics.approx_top_products_units(spark, sf_small).collect()}
    for p, u in units.items():
        if u >= 0.01 * total:
            assert got[p] == pytest.approx(u, rel=0.01)
        if u < 0.005 * total:
            assert p not in got


def test_deduplicated_lines(spark, sf_small):
    df = analytics.order_items_deduplicated(spark, sf_small)
    items = _rows(sf_small, "order_items")
    assert df.count() == len({r["item_id"] for r in items})
    assert df.select("item_id").distinct().count() == df.count()


@pytest.mark.parametrize("name", ["frequently_bought_together", "order_items_deduplicated"])
def test_matches_sql(spark, sf_small, name):
    from helpers import assert_same_rows, duck_connection
    from shoplens.plans.oracle_sql import load_sql

    df = getattr(analytics, name)(spark, sf_small)
    expected = duck_connection(sf_small).execute(load_sql(name)).fetchall()
    assert_same_rows([tuple(r) for r in df.collect()], expected, df.columns)


def test_components_of_a_long_chain_and_a_hot_key(spark):
    from shoplens.operators.graph import connected_components

    # Made-up links: a chain 1-2-...-300 through alternating keys, and a key shared by
    # many records; the two groups are joined through record 1000.
    edges = [(i, f"k{i // 2}") for i in range(1, 301)] + [(i, f"k{(i + 1) // 2}")
                                                          for i in range(1, 301)]
    edges += [(1000 + j, "hot") for j in range(500)] + [(300, "hot"), (5000, "alone")]
    df = spark.createDataFrame(edges, "node long, key string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert set(got.values()) == {1, 5000}
    assert got[1499] == 1 and got[150] == 1 and got[5000] == 5000
