"""Connected components of records linked through shared keys.

Records and keys come as (node, key) rows; two records are linked when they
share a key, and links are transitive. No pair of records within a key group
is ever formed: each key is first turned into a star, linking every record
that holds it to the smallest such record (one aggregate per key, collapsed
map-side even when a key is held by a third of all records). The record graph
is then contracted with the alternating large-star / small-star operations
(Kiveris et al., "Connected Components in MapReduce and Beyond", 2014), which
settle in O(log n) rounds regardless of the graph's diameter. Each round's
edges are checkpointed, which bounds the lineage and lets lost executors
recompute from the last round.

The smallest neighbours are checkpointed before they are joined back to the links:
Spark splits a hot node's links over many tasks only if neither side of the join is
still being aggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import ensure_checkpoint_dir


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node of its neighbourhood."""
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"),
                                                           F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")).checkpoint()
    return (both.join(smallest, "u").where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
            .where(F.col("u") != F.col("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and all its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m")).checkpoint()
    to_neighbours = edges.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    to_self = smallest.select("u", F.col("m").alias("v"))
    return (to_neighbours.unionByName(to_self)
            .where(F.col("u") != F.col("v")).distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    """Every node points at one node, and no pointed-at node points anywhere."""
    targets = edges.select(F.col("v").alias("u")).distinct()
    chained = edges.join(targets, "u", "left_semi").limit(1).count()
    forked = (edges.groupBy("u").agg(F.count(F.lit(1)).alias("_n"))
              .where(F.col("_n") > 1).limit(1).count())
    return chained == 0 and forked == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node in ``edges``; component = smallest node id."""
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    pairs = edges.select("node", "key").distinct().checkpoint(eager=True)
    key_min = pairs.groupBy("key").agg(F.min("node").alias("_root")).checkpoint()
    links = (pairs.join(key_min, "key").where(F.col("node") != F.col("_root"))
             .select(F.col("node").alias("u"), F.col("_root").alias("v")).distinct()
             .checkpoint(eager=True))
    while not _is_star_forest(links):
        links = _small_star(_large_star(links)).checkpoint(eager=True)
    nodes = pairs.select("node").distinct()
    return nodes.join(links.select(F.col("u").alias("node"), F.col("v").alias("_c")),
                      "node", "left").select(
        "node", F.coalesce(F.col("_c"), F.col("node")).alias("component"))
