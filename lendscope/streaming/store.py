"""Stored tables that streaming and restartable jobs write into.

A stored table is a folder of versions `v=<n>.<attempt>`; a version counts only
once its `_SUCCESS` marker exists. A micro-batch with id n writes version n, built
from the newest committed version before n, so replaying a batch after a failure
writes another attempt of the same version from the same input: batches are
applied exactly once, and nothing already written is overwritten or deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.sources.stages import committed, write_attempt


def _versions(spark: SparkSession, root: str) -> dict[int, str]:
    return {int(k): p for k, p in committed(spark, root, "v=").items()}


def latest_version(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    vs = [v for v in _versions(spark, root) if before is None or v < before]
    return max(vs) if vs else None


def read_latest(spark: SparkSession, root: str, schema: str | None = None,
                before: int | None = None) -> DataFrame | None:
    """The newest complete version (optionally the newest before `before`)."""
    v = latest_version(spark, root, before)
    if v is None:
        return spark.createDataFrame([], schema) if schema else None
    return spark.read.parquet(_versions(spark, root)[v])


def write_version(df: DataFrame, root: str, version: int) -> None:
    write_attempt(df, root, f"v={version:012d}")


def replace_version(batch: DataFrame, root: str, version: int) -> None:
    """Complete-mode sink: the batch is the whole result."""
    write_version(batch, root, version)


def upsert_version(batch: DataFrame, root: str, version: int, keys: list[str],
                   newer: str | None = None) -> None:
    """Merge `batch` into the stored table by `keys`, writing version `version`.

    With `newer`, a batch row replaces the stored row only when its `newer`
    column is larger; otherwise batch rows always replace stored rows.
    """
    spark = batch.sparkSession
    prev = read_latest(spark, root, before=version)
    if prev is None:
        merged = batch
        if newer:
            merged = _keep_newest(batch, keys, newer)
    elif newer:
        merged = _keep_newest(prev.unionByName(batch), keys, newer)
    else:
        merged = prev.join(batch.select(*keys), keys, "left_anti").unionByName(batch)
    write_version(merged, root, version)


def _keep_newest(df: DataFrame, keys: list[str], newer: str) -> DataFrame:
    others = [c for c in df.columns if c not in keys]
    best = F.max(F.struct(F.col(newer), *[F.col(c) for c in others if c != newer]))
    return df.groupBy(*keys).agg(best.alias("_b")).select(
        *keys, *[F.col(f"_b.{c}").alias(c) for c in others])
