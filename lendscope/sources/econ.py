"""State economic series as published, with revisions.

A (series_id, date) can be published more than once; its current value is the one
with the latest `realtime_start`, NULL when that publication had no value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.config import INDICATORS, STATES


def current_observations(observations: DataFrame) -> DataFrame:
    """One row per (series_id, date): latest value, its publication date, revisions.

    A single partial-then-final aggregation; the struct max picks the latest
    publication's value even when that value is NULL.
    """
    latest = F.max(F.struct(F.col("realtime_start"), F.col("value")))
    return (observations.groupBy("series_id", "date")
            .agg(latest.alias("_l"), (F.count(F.lit(1)) - 1).alias("revisions"))
            .select("series_id", "date", F.col("_l.value").alias("value"),
                    F.col("_l.realtime_start").alias("realtime_start"), "revisions"))


def series_catalogue(spark: SparkSession, states=STATES) -> DataFrame:
    """The indicator series of each state: (series_id, state, indicator)."""
    rows = [(pattern.format(st=st), st, name)
            for st in states for name, pattern, _ in INDICATORS]
    return spark.createDataFrame(rows, "series_id string, state string, indicator string")


def state_series(spark: SparkSession, observations: DataFrame, states=STATES) -> DataFrame:
    """Current values of the state indicator series: (state, indicator, date, value).

    The catalogue has 3 rows per state, a fixed bound, so it is broadcast and the
    observations are never shuffled for the join; the pre-filter on series ids is
    pushed into the scan.
    """
    cat = series_catalogue(spark, states)
    ids = [pattern.format(st=st) for st in states for _, pattern, _ in INDICATORS]
    obs = observations.where(F.col("series_id").isin(ids))
    cur = current_observations(obs)
    return (cur.join(F.broadcast(cat), "series_id")
            .select("state", "indicator", "date", "value"))
