"""Saved stages: write an intermediate table once, reuse it on later runs.

Stages live under the shared checkpoint folder, never on a machine-local path.
Every write goes to a new attempt folder `<key>.<time>-<id>` and is never
overwritten or deleted; an attempt counts only once its `_SUCCESS` marker exists,
and readers take the newest committed attempt of each key. A run that stopped
half-way therefore leaves an uncommitted folder that is simply ignored, and a
refresh adds a newer attempt instead of removing the old one.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def stage_saved(spark: SparkSession, path: str) -> bool:
    """True when a complete stage is stored at `path`."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under `path` (empty when it is absent)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def attempt_name(key: str) -> str:
    """A fresh, time-ordered attempt folder name for `key`."""
    return f"{key}.{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def committed(spark: SparkSession, root: str, prefix: str = "",
              since_ns: int = 0) -> dict[str, str]:
    """Key -> path of the newest committed attempt of each `<prefix><key>.<stamp>` folder.

    With `since_ns`, attempts written before that time (ns since the epoch) are
    ignored.
    """
    best: dict[str, tuple[str, str]] = {}
    for name in list_children(spark, root):
        if not name.startswith(prefix) or "." not in name[len(prefix):]:
            continue
        key, stamp = name[len(prefix):].rsplit(".", 1)
        if since_ns and int(stamp.split("-")[0]) < since_ns:
            continue
        path = f"{root}/{name}"
        if (key not in best or stamp > best[key][0]) and stage_saved(spark, path):
            best[key] = (stamp, path)
    return {k: v[1] for k, v in best.items()}


def write_attempt(df: DataFrame, root: str, key: str,
                  partition_by: list[str] | None = None) -> str:
    """Write `df` to a new attempt folder of `key` under `root`; return its path."""
    path = f"{root}/{attempt_name(key)}"
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def write_stage(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write a new committed version of the stage at `path`."""
    return write_attempt(df, path, "v", partition_by)


def latest_stage(spark: SparkSession, path: str, since_ns: int = 0) -> str | None:
    """Path of the newest committed version of the stage at `path`, if any."""
    return committed(spark, path, since_ns=since_ns).get("v")


def materialize_stage(spark: SparkSession, path: str, build: Callable[[], DataFrame],
                      refresh: bool = False,
                      partition_by: list[str] | None = None) -> DataFrame:
    """Load the stage saved at `path`, or build, save and load it.

    `refresh=True` writes a newer version even when one is saved. The session
    setting `lendscope.stages.reuse=false` (for timing runs) ignores versions
    saved before this Spark application started, so each stage is computed once
    per run. Reading back from the written files also cuts the lineage, so later
    jobs restart from the stage.
    """
    reuse = spark.conf.get("lendscope.stages.reuse", "true").lower() != "false"
    since = 0 if reuse else spark.sparkContext.startTime * 1_000_000
    latest = None if refresh else latest_stage(spark, path, since)
    if latest is None:
        latest = write_stage(build(), path, partition_by)
    return spark.read.parquet(latest)


def write_report(spark: SparkSession, name: str, rows: list[tuple], schema: str) -> str:
    """Save a small report table under `<checkpoint>/lendscope-reports/<name>`.

    Reports record what a job noticed (rows used, convergence, depth reached) next
    to its saved stages, so they outlive the driver's log.
    """
    from lendscope.session import checkpoint_root

    path = f"{checkpoint_root(spark)}/lendscope-reports/{attempt_name(name)}"
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("errorifexists").json(path)
    return path
