"""Connected components of a link table, found by Spark in alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.llm.common import saved


def _hooked(pairs: DataFrame) -> DataFrame:
    """For pairs (node, other): node, other and the smallest node that `node` sees."""
    lowest = pairs.groupBy("node").agg(F.min("other").alias("lowest"))
    return pairs.join(lowest, "node").withColumn("lowest", F.least("node", "lowest"))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from every linked id: columns node, component_id.

    `links` has long columns `a` and `b`. Each round hooks the larger neighbours of
    every node to its smallest neighbour, then the smaller ones, until every node
    hangs directly from the smallest of its component. A star's centre may have
    any number of neighbours: its minimum is pre-aggregated and the join that
    hands it back can split a large key. Ids without links aren't returned.
    """
    edges = saved(links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                  .where("high != low").distinct(), "links")
    state = _state(edges)
    while True:
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
            edges.select(F.col("low").alias("node"), F.col("high").alias("other")))
        large = (_hooked(both).where("other > node AND other != lowest")
                 .select(F.col("other").alias("node"), F.col("lowest").alias("other"))).distinct()
        kept = _hooked(large)
        small = (kept.select(F.col("other").alias("high"), F.col("lowest").alias("low"))
                 .union(kept.select(F.col("node").alias("high"), F.col("lowest").alias("low")))
                 .where("high != low").distinct())
        edges = saved(small, "links")
        now = _state(edges)
        if now == state:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component_id"))
        state = now
