"""Near-duplicate documents by SimHash fingerprints, searched in BK-trees.

Fingerprints that differ in at most three of 64 bits agree in at least two of five
blocks. So each pair of blocks deals the distinct fingerprints into small shards in
which any such partner must lie. A shard is searched through a BK-tree: children hang
from their parent by their Hamming distance to it, and a search with radius r follows
only the edges within r of the distance to the node at hand.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.llm.common import saved, small_components
from lendscope.llm.graph import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
#: Bits of the blocks that the fingerprints are cut into; two of them form a shard's key.
BLOCKS = (13, 13, 13, 13, 12)
#: Rows of one task's shards, and searches that run at a time, which bound its memory.
ROWS_PER_GROUP, SEARCHES = 50_000, 2048


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles of a text: a bit is set when over half of them have it."""
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(words, len(tokens))
    last = ends[width - 1:].tolist()
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts.tolist(), last, strict=False)],
                      dtype=">u8")
    total = np.zeros(64, dtype=np.int64)
    for k in range(0, len(hashes), 1 << 16):
        total += np.unpackbits(hashes[k:k + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * total > len(hashes)).tobytes(), "big")


class Trees:
    """One BK-tree for each shard, kept as arrays sorted by parent and edge length."""

    def __init__(self, values: np.ndarray, shard: np.ndarray):
        n = len(values)
        self.values = values
        edge = np.full(n, -1, dtype=np.int64)
        parent = np.full(n, -1, dtype=np.int64)
        open_nodes, group = np.arange(n), np.unique(shard, return_inverse=True)[1].astype(np.int64)
        self.root = None
        while len(open_nodes):
            order = np.argsort(group, kind="stable")
            open_nodes, group = open_nodes[order], group[order]
            first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
            top = np.repeat(open_nodes[first], np.diff(np.r_[first, len(group)]))
            if self.root is None:
                self.root = np.empty(n, dtype=np.int64)
                self.root[open_nodes] = top
            below = open_nodes != top
            open_nodes, top = open_nodes[below], top[below]
            edge[open_nodes] = np.bitwise_count(values[open_nodes] ^ values[top])
            parent[open_nodes] = top
            group = top * 65 + edge[open_nodes]
        # A node's parent ends as the last top it met, one level above it.
        self.children = np.argsort(parent * 65 + edge, kind="stable")
        self.keys = (parent * 65 + edge)[self.children]

    def links(self, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of nodes of a shard within `radius`, as links that keep what is connected."""
        left, right = [], []
        for k in range(0, len(self.values), SEARCHES):
            query = np.arange(k, min(k + SEARCHES, len(self.values)))
            node = self.root[query]
            while len(query):
                distance = np.bitwise_count(self.values[query] ^ self.values[node]).astype(np.int64)
                hit = (distance <= radius) & (node < query)
                left.append(node[hit])
                right.append(query[hit])
                low = np.searchsorted(self.keys, node * 65 + np.maximum(distance - radius, 0), side="left")
                high = np.searchsorted(self.keys, node * 65 + np.minimum(distance + radius, 64), side="right")
                count = high - low
                query = np.repeat(query, count)
                offset = np.arange(len(query)) - np.repeat(np.cumsum(count) - count, count)
                node = self.children[np.repeat(low, count) + offset]
            if sum(map(len, left)) > 4 * len(self.values):
                left, right = _thinned(len(self.values), left, right)
        left, right = _thinned(len(self.values), left, right)
        return left[0], right[0]


def _thinned(n: int, left: list[np.ndarray], right: list[np.ndarray]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """The same components with one link for each node at most."""
    component = small_components(n, np.concatenate(left), np.concatenate(right))
    linked = np.flatnonzero(component != np.arange(n))
    return [component[linked]], [linked]


def _shard_links(radius: int):
    def links(rows: pd.DataFrame) -> pd.DataFrame:
        ids = rows["first_id"].to_numpy()
        a, b = Trees(rows["fingerprint"].to_numpy().view(np.uint64), rows["shard"].to_numpy()).links(radius)
        return pd.DataFrame({"a": ids[a], "b": ids[b]})

    return links


def _shard_keys(value: Column) -> Column:
    """For each pair of blocks, a number made of the pair and of their bits."""
    starts = [sum(BLOCKS[:k]) for k in range(len(BLOCKS))]
    block = [F.shiftrightunsigned(value, s).bitwiseAND(F.lit((1 << b) - 1)) for s, b in zip(starts, BLOCKS, strict=True)]
    return F.array(*[F.shiftleft(F.lit(k).cast("long"), 32).bitwiseOR(F.shiftleft(block[i], 13)).bitwiseOR(block[j])
                     for k, (i, j) in enumerate(combinations(range(len(BLOCKS)), 2))])


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = MAX_BITS) -> DataFrame:
    """Fingerprint and group of every document: doc_id, fingerprint (long), component_id.

    `component_id` is the smallest doc_id that can be reached through fingerprints at
    most `radius` (up to 3) bits apart. Null, empty and blank texts have fingerprint 0
    and are linked like any other. Rows without a doc_id join a group but never name
    it. Further columns are ignored; an empty table gives no rows.
    """
    if not 0 <= radius <= 3:
        raise ValueError("shards hold all partners up to 3 bits apart only")
    prints = saved(docs.select("doc_id", "text").mapInArrow(
        _fingerprints_of(words), "doc_id long, fingerprint long"), "fingerprints")
    distinct = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    named = distinct.where("first_id IS NOT NULL")
    groups = max(1, distinct.count() * 10 // ROWS_PER_GROUP, int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    sharded = (named.withColumn("shard", F.explode(_shard_keys(F.col("fingerprint"))))
               .withColumn("task_group", F.pmod(F.xxhash64("shard"), F.lit(groups))))
    links = sharded.groupBy("task_group").applyInPandas(_shard_links(radius), "a long, b long")
    components = connected_components(links)
    named = distinct.join(components, F.col("first_id") == F.col("node"), "left").select(
        F.col("fingerprint").alias("known"), F.coalesce("component_id", "first_id").alias("component_id"))
    return prints.join(named, F.col("fingerprint") == F.col("known")).select("doc_id", "fingerprint", "component_id")


def _fingerprints_of(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), words) for t in batch.column("text")], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(values.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    return run


def fingerprint_report(docs: DataFrame) -> DataFrame:
    """`near_duplicates` with fingerprints as 16 lowercase hexadecimal digits."""
    return near_duplicates(docs).withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def first_of_each_group(docs: DataFrame) -> DataFrame:
    """The rows of `docs`, with all their columns, that name their group of near duplicates.

    Null, empty and blank texts are near duplicates of each other. Rows without a doc_id
    stay, and so does every row of a doc_id that is repeated and names its group. An empty
    table stays empty.
    """
    repeats = near_duplicates(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.alias("docs").join(repeats.alias("repeats"), F.col("docs.doc_id") == F.col("repeats.doc_id"), "left_anti")
