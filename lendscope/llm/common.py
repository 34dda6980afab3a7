"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from lendscope.session import checkpoint_root
from lendscope.sources.stages import write_attempt

#: Words are runs of anything but a space and the control characters 9 to 13.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to the shared checkpoint folder and read it back.

    Later steps then restart from the written table when an executor is lost, and
    a table that several steps read is computed once. Each call writes a new folder.
    """
    spark = df.sparkSession
    path = write_attempt(df, f"{checkpoint_root(spark)}/lendscope-corpus", name)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def session_setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Change a session setting for the tables saved meanwhile."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def small_batches(spark: SparkSession, rows: int = 1000) -> AbstractContextManager[None]:
    """Hand Python workers fewer rows at a time in the tables saved meanwhile, as whole texts are long."""
    return session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", rows)


@contextmanager
def little_disk(spark: SparkSession) -> Iterator[None]:
    """Save tables in a denser format meanwhile, and delete the shuffle files of each once it's written."""
    with (session_setting(spark, "spark.sql.parquet.compression.codec", "zstd"),
          session_setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", True)):
        yield


def text_or_empty(name: str = "text") -> Column:
    """The text column, with null read as the empty text."""
    return F.coalesce(F.col(name), F.lit(""))


def rank_in_groups(df: DataFrame, group: Sequence[str], name: str, lanes: int = 256) -> DataFrame:
    """Number the rows of each group from 0 without gaps, however large a group is.

    A group is dealt over `lanes` by a hash of its rows, rows are numbered inside a
    lane and moved up by the sizes of the lanes before. So no task needs a whole
    group, and the shuffle that numbers the rows also serves the join with the sizes.
    """
    lane, size, before = f"{name}_lane", f"{name}_size", f"{name}_before"
    keys = [*group, lane]
    dealt = df.withColumn(lane, F.pmod(F.xxhash64(*df.columns), F.lit(lanes)).cast("int"))
    sizes = dealt.groupBy(*keys).agg(F.count(F.lit(1)).alias(size))
    earlier = Window.partitionBy(*group).orderBy(lane).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*keys, F.coalesce(F.sum(size).over(earlier), F.lit(0)).alias(before))
    inside = Window.partitionBy(*keys).orderBy(*[c for c in df.columns if c not in group])
    return (dealt.withColumn(name, F.row_number().over(inside) - 1)
            .join(starts, keys)
            .withColumn(name, (F.col(name) + F.col(before)).cast("long"))
            .drop(lane, before))


def small_components(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For nodes 0 to n-1 and links left-right, the smallest node that each can reach."""
    label = np.arange(n)
    while len(left):
        a, b = label[left], label[right]
        open_links = a != b
        left, right = left[open_links], right[open_links]
        low, high = np.minimum(a, b)[open_links], np.maximum(a, b)[open_links]
        np.minimum.at(label, high, low)
        while True:
            shorter = label[label]
            if np.array_equal(shorter, label):
                break
            label = shorter
    return label
