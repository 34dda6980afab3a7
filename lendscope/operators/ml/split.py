"""Exact, repeatable hold-out splits without a global sort.

Each row gets a key from a seeded hash of (seed, repetition, id). Exactly
floor(frac * n) rows with the smallest (key, id) are training rows. To find the
cut without ranking all rows in one partition, rows are counted per key bucket
(top 16 bits, at most 65,536 small rows a repetition reach the driver), the bucket
holding the cut is located, and only that bucket's rows are ordered to find the exact
cut. The cuts of all repetitions are found in the same two passes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 16


def split_key(id_col: str, seed: int, rep: int):
    """Non-negative 63-bit key from a seeded hash of (seed, rep, id)."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(int(rep)), F.col(id_col).cast("bigint"))
    return F.shiftrightunsigned(h, 1)


def _training_flags(df: DataFrame, id_col: str, frac: float, seed: int, reps: Sequence[int]) -> list[Column]:
    """Per repetition, whether a row of `df` is a training row."""
    keys = df.select(F.col(id_col).cast("bigint").alias("id"),
                     F.posexplode(F.array(*[split_key(id_col, seed, r) for r in reps])).alias("draw", "key"))
    keys = keys.withColumn("bucket", F.shiftright("key", 63 - BUCKET_BITS))
    counts = defaultdict(list)
    for r in keys.groupBy("draw", "bucket").count().orderBy("draw", "bucket").collect():
        counts[r["draw"]].append((r["bucket"], r["count"]))
    wanted = []  # per repetition: the bucket of its last training row, and that row's place there
    for draw, buckets in counts.items():
        place = int(frac * sum(n for _, n in buckets))
        for bucket, n in buckets:
            if 0 < place <= n:
                wanted.append((draw, bucket, place))
            place -= n
    in_order = Window.partitionBy("draw").orderBy("key", "id")
    places = F.broadcast(df.sparkSession.createDataFrame(wanted, "draw int, bucket long, place long"))
    last = {r["draw"]: (r["key"], r["id"]) for r in
            keys.join(places, ["draw", "bucket"]).withColumn("at", F.row_number().over(in_order))
            .where("at = place").select("draw", "key", "id").collect()}
    flags = []
    for draw, rep in enumerate(reps):
        key, row_id = last.get(draw, (-1, 0))
        own = split_key(id_col, seed, rep)
        flags.append((own < key) | ((own == key) & (F.col(id_col).cast("bigint") <= row_id)))
    return flags


def holdout_split(df: DataFrame, id_col: str = "loan_id", frac: float = 0.9,
                  seed: int = 42, rep: int = 0) -> DataFrame:
    """Add `is_train`: exactly floor(frac * n) rows true, drawn without strata.

    Requires a unique id. The same (seed, rep) gives the same split on the same
    rows; another rep draws anew.
    """
    return df.withColumn("is_train", _training_flags(df, id_col, frac, seed, [rep])[0])


def repeated_splits(df: DataFrame, reps: int, id_col: str = "loan_id", frac: float = 0.9, seed: int = 42) -> DataFrame:
    """Add `trains_in`: for each of `reps` repetitions, the row's `is_train` of that hold-out split."""
    return df.withColumn("trains_in", F.array(*_training_flags(df, id_col, frac, seed, range(reps))))
