"""Cut a corpus into shards of near-equal bytes, keeping equal texts together.

Texts are put in order of a hash, and equal texts form one atomic unit. A binary
search finds the smallest shard capacity for which a greedy pass over the ordered
unit sizes needs no more shards than asked for; the corpus is cut where that pass cut.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.llm.common import rank_in_groups, saved, text_or_empty


def greedy_cuts(ends: np.ndarray, shards: int, capacity: int) -> list[int] | None:
    """First unit of each next shard when every shard is filled up to `capacity`.

    `ends` holds the running totals of the unit sizes. None when the units don't fit.
    """
    cuts, start, filled = [], 0, 0
    for _ in range(shards):
        start = int(np.searchsorted(ends, filled + capacity, side="right"))
        if start == len(ends):
            return cuts
        cuts.append(start)
        filled = int(ends[start - 1]) if start else 0
    return None


def minimax_cuts(sizes: np.ndarray, shards: int) -> list[int]:
    """Cuts of the contiguous partition whose largest shard is as small as possible."""
    if not len(sizes):
        return []
    ends = np.cumsum(sizes.astype(np.int64))
    low, high = max(int(sizes.max()), -(-int(ends[-1]) // shards)), int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        if greedy_cuts(ends, shards, middle) is None:
            low = middle + 1
        else:
            high = middle
    return greedy_cuts(ends, shards, low)


def shard_rows(rows: DataFrame, size: str, unit: Column, shards: int = 8,
               max_units: int = 1 << 16) -> DataFrame:
    """Add `shard` (from 0) and `slot` (from 0 without gaps in each shard) to `rows`.

    `unit` is a hash of what has to stay together. Hashes fold into at most
    `max_units` ordered units, so the driver gets a table of that size at most,
    whatever the corpus holds; a unit is then 1/65536 of the corpus on average.
    `rows` shouldn't hold columns named `shard`, `slot` or `unit`.
    """
    placed = rows.withColumn("unit", F.pmod(unit, F.lit(max_units)).cast("int"))
    units = placed.groupBy("unit").agg(F.sum(size).alias("total")).toPandas().sort_values("unit")
    firsts = units["unit"].to_numpy()[minimax_cuts(units["total"].to_numpy(), shards)] if len(units) else []
    shard = sum((F.when(F.col("unit") >= int(u), 1).otherwise(0) for u in firsts), F.lit(0))
    return rank_in_groups(placed.withColumn("shard", shard.cast("int")).drop("unit"), ["shard"], "slot")


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Place every document: doc_id, size, text_crc32, law, shard, slot, grown_shard.

    `size` is the UTF-8 bytes of the text plus 1. A null text counts as the empty
    text and stays with the empty texts. Rows that repeat, and rows without a
    doc_id, are placed like others; further columns are ignored; an empty table
    gives no rows. `grown_shard` is null: adding a shard moves the cuts.
    """
    text = text_or_empty()
    sized = saved(docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                              F.crc32(F.encode(text, "utf-8")).alias("text_crc32"),
                              F.xxhash64(text).alias("text_hash")), "document-sizes")
    placed = shard_rows(sized, "size", F.col("text_hash"), shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"),
                         "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
