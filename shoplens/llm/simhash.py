"""Near-duplicate documents by SimHash and pivot distance tables.

A fingerprint bit is set when more than half of the text's shingle hashes have it.
Two fingerprints are linked when they differ in at most ``max_bits`` bits.

Pairs are only sought among fingerprints that agree in whole bands of bits: with
six bands and at most four differing bits, at least two bands agree. Inside such a
block a table holds each fingerprint's Hamming distance to reference fingerprints
(pivots). By the triangle inequality linked fingerprints differ by at most
``max_bits`` in every coordinate, so a pair with a larger difference is discarded
and only the survivors are compared bit by bit. A task returns a spanning forest of
the links, never all pairs.

A block of more than ``BLOCK_ROWS`` fingerprints isn't compared pairwise. Two
fingerprints differ in at most 2r bits exactly if some value is within r bits of
both, so each fingerprint is filed under all values within r bits of it and shared
values link them. This costs the same for every fingerprint however large the block.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.udf import each, text_column
from shoplens.operators.graph import connected_components
from shoplens.session import ensure_checkpoint_dir

BANDS = ((0, 11), (11, 22), (22, 33), (33, 44), (44, 54), (54, 64))
BLOCK_ROWS = 4096
PIVOTS = np.array([xxhash.xxh64_intdigest(str(i), 1) for i in range(16)], np.uint64)


def fingerprint(text: str, shingle: int = 4) -> int:
    """64-bit SimHash of the word shingles; 0 for a text without words.

    A-Z are lower-cased and words are split at ASCII white space; a text with fewer
    words than ``shingle`` is one shingle.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(
        starts[:n].tolist(), ends[-n:].tolist())), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        part = hashes[at:at + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > n).tobytes(), "big")


def block_links(values: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """A spanning forest of the links among distinct fingerprints, as index pairs."""
    n = len(values)
    table = np.bitwise_count(values[:, None] ^ PIVOTS[None, :]).astype(np.int8)
    order = np.argsort(table[:, 0], kind="stable")
    first = table[order, 0]
    reach = np.searchsorted(first, first + max_bits, side="right")
    parent = list(range(n))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    links = []
    for at in range(n - 1):
        near = order[at + 1:reach[at]]
        for k in range(1, len(PIVOTS), 5):
            if len(near) < 8:
                break
            gap = np.abs(table[near, k:k + 5] - table[order[at], k:k + 5]).max(axis=1)
            near = near[gap <= max_bits]
        near = near[np.bitwise_count(values[near] ^ values[order[at]]) <= max_bits]
        for other in near.tolist():
            a, b = root(int(order[at])), root(other)
            if a != b:
                parent[a] = b
                links.append((int(order[at]), other))
    return links


def _blocks(max_bits: int):
    """Links of many blocks, each an array of distinct fingerprints."""
    def one(block: np.ndarray) -> tuple[list[dict]]:
        if len(block) == 2:
            a, b = map(int, block)
            links = [(0, 1)] if ((a ^ b) & (2**64 - 1)).bit_count() <= max_bits else []
        else:
            links = block_links(np.asarray(block, np.int64).view(np.uint64), max_bits)
        return ([{"node": int(block[i]), "key": int(block[j])} for i, j in links],)
    return lambda blocks: map(one, blocks)


def _near_values(radius: int) -> list[int]:
    masks = [0]
    for bits in range(1, radius + 1):
        masks += [sum(1 << b for b in chosen) for chosen in combinations(range(64), bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def fingerprint_links(prints: DataFrame, max_bits: int = 4, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Rows (node, key) in which all fingerprints ``fp`` within ``max_bits`` bits share keys.

    A key is the fingerprint that others link to; it holds its own key too.
    """
    if max_bits > 4 or max_bits % 2:
        raise ValueError("max_bits must be 0, 2 or 4: six bands find at most four differing bits")
    keys = []
    for a, b in combinations(range(len(BANDS)), 2):
        mask = sum(((1 << hi) - (1 << lo)) for lo, hi in (BANDS[a], BANDS[b]))
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.struct(F.lit(a * len(BANDS) + b).cast("byte").alias("band"),
                             F.col("fp").bitwiseAND(F.lit(signed)).alias("bits")))
    filed = prints.select("fp", F.explode(F.array(*keys)).alias("k")).select("fp", "k.*")
    sizes = filed.groupBy("band", "bits").count().where("count > 1")
    small = filed.join(sizes.where(F.col("count") <= block_rows), ["band", "bits"], "left_semi")
    blocks = small.groupBy("band", "bits").agg(F.collect_list("fp").alias("fps"))
    pairs = blocks.select(text_column(lambda: _blocks(max_bits),
                                      "links array<struct<node:long,key:long>>", F.col("fps")).alias("r"))
    pairs = pairs.select(F.explode("r.links").alias("l")).select("l.node", "l.key")
    large = filed.join(sizes.where(F.col("count") > block_rows), ["band", "bits"], "left_semi")
    masks = F.array(*[F.lit(m).cast("long") for m in _near_values(max_bits // 2)])
    around = large.select("fp").distinct().select("fp", F.explode(masks).alias("m")).select(
        "fp", F.col("fp").bitwiseXOR(F.col("m")).alias("middle"))
    shared = around.groupBy("middle").agg(F.min("fp").alias("key"), F.collect_set("fp").alias("all"))
    stars = shared.where(F.size("all") > 1).select(F.explode("all").alias("node"), "key")
    links = pairs.unionByName(stars)
    return links.unionByName(links.select(F.col("key").alias("node"), "key")).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """(``id_col``, fingerprint, component_id) for every row.

    ``component_id`` is the smallest id among the documents reachable over links. Null
    and empty texts have fingerprint zero and link like any other. Rows with a null id
    take part and get the smallest other id of their component, or null. Repeated rows
    stay repeated; an empty table gives no rows; other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)

    def signed(text: str) -> tuple[int]:
        value = fingerprint(text, shingle)
        return (value - (1 << 64) if value >> 63 else value,)

    marked = docs.select(F.col(id_col).alias("_id"),
                         text_column(lambda: each(signed), "fp long", text_col).alias("r"))
    marked = marked.select("_id", "r.fp").checkpoint()
    distinct = marked.groupBy("fp").agg(F.min("_id").alias("least"))
    components = connected_components(fingerprint_links(distinct.select("fp"), max_bits))
    grouped = distinct.join(components.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "component", F.coalesce("component", "fp"))
    smallest = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    classes = grouped.select("fp", "component").join(smallest, "component").select("fp", "component_id")
    return marked.join(classes, "fp").select(
        F.col("_id").alias(id_col), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
        "component_id")
