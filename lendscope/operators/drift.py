"""How far two groups of loans differ in each predictor."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.config import CATEGORICAL_PREDICTORS, NUMERIC_PREDICTORS
from lendscope.functions.numbers import stable_round
from lendscope.operators.cumulative import sums_below

GROUPS = ("finished", "open")


def _value_counts(loans: dict[str, DataFrame], columns: tuple[str, ...], kind: str) -> DataFrame:
    """Loans of each group per (predictor, value), nulls left out."""
    def long(group: str) -> DataFrame:
        cells = F.array(*[F.struct(F.lit(c).alias("predictor"), F.col(c).cast(kind).alias("value")) for c in columns])
        return loans[group].select(F.inline(cells)).where("value IS NOT NULL").withColumn("group", F.lit(group))

    return reduce(DataFrame.unionByName, map(long, GROUPS)).groupBy("predictor", "value").agg(
        *[F.count_if(F.col("group") == g).alias(g) for g in GROUPS])


def predictor_distances(finished: DataFrame, open_loans: DataFrame) -> DataFrame:
    """Per predictor: loans of either group that have it, and the distance between the two distributions.

    For numbers it is the largest gap between the two cumulative shares (Kolmogorov-Smirnov),
    for categories half the summed differences of the level shares (total variation). It is
    0 for equal distributions, 1 for groups with nothing in common, and null if a group has
    no value at all.
    """
    loans = dict(zip(GROUPS, (finished, open_loans), strict=True))
    up_to = [(F.col(f"{g}_below") + F.col(g)) / F.nullif(f"{g}_total", F.lit(0)) for g in GROUPS]
    numbers = sums_below(_value_counts(loans, NUMERIC_PREDICTORS, "double"), "predictor", "value", list(GROUPS))
    numbers = numbers.groupBy("predictor").agg(*[F.sum(g).alias(g) for g in GROUPS],
                                               F.max(F.abs(up_to[0] - up_to[1])).alias("distance"))
    levels = _value_counts(loans, CATEGORICAL_PREDICTORS, "string")
    totals = levels.groupBy("predictor").agg(*[F.sum(g).alias(f"{g}_total") for g in GROUPS])
    share = [F.col(g) / F.nullif(f"{g}_total", F.lit(0)) for g in GROUPS]
    levels = levels.join(F.broadcast(totals), "predictor").groupBy("predictor").agg(
        *[F.sum(g).alias(g) for g in GROUPS], stable_round(F.sum(F.abs(share[0] - share[1])) / 2).alias("distance"))
    names = finished.sparkSession.range(1).select(
        F.explode(F.array(*map(F.lit, CATEGORICAL_PREDICTORS + NUMERIC_PREDICTORS))).alias("predictor"))
    return names.join(numbers.unionByName(levels), "predictor", "left").fillna(0, list(GROUPS)).select(
        "predictor", *GROUPS, "distance")
