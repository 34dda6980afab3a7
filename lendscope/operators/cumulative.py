"""Running sums over ordered values, spread over tasks however large a group is."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.session import ensure_checkpoint_dir


def sums_below(rows: DataFrame, group: str, value: str, counts: list[str]) -> DataFrame:
    """Add to each row the sums of `counts` over the smaller values of its group, and over the whole group.

    Rows are unique in (group, value), so equal values have to be added up before. They are
    dealt to tasks in ranges; the running sums of a range start at the totals of the ranges
    before it. Only these totals, one for each range and group in it, are broadcast. The ranges
    are checkpointed, as a second run could draw their borders elsewhere.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    ranged = rows.repartitionByRange(group, value).withColumn("range", F.spark_partition_id()).checkpoint()
    before = Window.unboundedPreceding, -1
    ranges = Window.partitionBy(group).orderBy("range").rowsBetween(*before)
    starts = ranged.groupBy(group, "range").agg(*[F.sum(c).alias(c) for c in counts]).select(
        group, "range", *[F.coalesce(F.sum(c).over(ranges), F.lit(0)).alias(f"{c}_start") for c in counts],
        *[F.sum(c).over(Window.partitionBy(group)).alias(f"{c}_total") for c in counts])
    inside = Window.partitionBy(group, "range").orderBy(value).rowsBetween(*before)
    return ranged.join(F.broadcast(starts), [group, "range"]).select(
        *rows.columns, *[f"{c}_total" for c in counts],
        *[(F.col(f"{c}_start") + F.coalesce(F.sum(c).over(inside), F.lit(0))).alias(f"{c}_below") for c in counts])
