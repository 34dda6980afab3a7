"""Lagged state economic indicators aligned into a monthly panel.

Lags count observations of each series at its own frequency, so `L2` is two
months, two quarters or two years back; they are taken before the series are
aligned, so history from before the panel starts feeds the first rows. After
alignment, house-price and income columns are carried forward, each on its own;
unemployment is never filled.

The series are small and fixed in size (a few hundred rows per state), so the
per-(state, indicator) windows run on modest partitions; the loan table never
passes through these windows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.config import INDICATORS, PANEL_START, PANEL_STOP, STATES
from lendscope.sources.econ import state_series

LAG = 2


def series_lags(series: DataFrame, lag: int = LAG) -> DataFrame:
    """Add L2, D1_L2 and D3_L2 per (state, indicator), ordered by date.

    L2 = x[t-2]; D1_L2 = x[t-2] - x[t-3]; D3_L2 = x[t-2] - x[t-5].
    """
    w = Window.partitionBy("state", "indicator").orderBy("date")
    x_l = F.lag("value", lag).over(w)
    return series.select(
        "state", "indicator", "date", "value",
        x_l.alias("L2"),
        (x_l - F.lag("value", lag + 1).over(w)).alias("D1_L2"),
        (x_l - F.lag("value", lag + 3).over(w)).alias("D3_L2"),
    )


def month_spine(spark: SparkSession, states=STATES, start: dt.date = PANEL_START,
                stop: dt.date = PANEL_STOP) -> DataFrame:
    """Month starts from start to stop (inclusive) for every state."""
    if start > stop:
        raise ValueError("start must not be after stop")
    months = F.sequence(F.lit(start), F.lit(stop), F.expr("INTERVAL 1 MONTH"))
    return (spark.range(1)
            .select(F.explode(F.array(*[F.lit(s) for s in states])).alias("state"))
            .select("state", F.explode(months).alias("date")))


def day_spine(spark: SparkSession, start: dt.date, stop: dt.date) -> DataFrame:
    """Every day of an inclusive range with its `yyyyMMdd` key: (date, day_key)."""
    if start > stop:
        raise ValueError("start must not be after stop")
    return (spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(stop))).alias("date"))
            .select("date", F.date_format("date", "yyyyMMdd").alias("day_key")))


def filter_month_starts(panel: DataFrame, start: dt.date = PANEL_START) -> DataFrame:
    """Rows dated `start` or later, with no upper bound."""
    return panel.where(F.col("date") >= F.lit(start))


def sort_panel(df: DataFrame, by: tuple[str, ...] = ("state", "date")) -> DataFrame:
    """Ascending sort for presentation (one range-partitioned sort, never a single task)."""
    return df.orderBy(*by)


def _panel_columns() -> list[tuple[str, str, str]]:
    """(indicator, level column, prefix) in panel column order."""
    level = {"unemp": "unemp", "HPI": "HPI", "inc": "median_income"}
    return [(name, level[name], prefix) for name, _, prefix in INDICATORS]


PANEL_COLUMNS = ["state", "date"] + [
    c for _, lvl, p in _panel_columns() for c in (lvl, f"{p}_D1_L2", f"{p}_D3_L2", f"{p}_L2")
]


def align_series(spine: DataFrame, lagged: DataFrame) -> DataFrame:
    """One wide row per (state, date) over the union of spine months and series dates."""
    aggs = []
    for name, lvl, p in _panel_columns():
        is_i = F.col("indicator") == name
        aggs += [
            F.max(F.when(is_i, F.col("value"))).alias(lvl),
            F.max(F.when(is_i, F.col("D1_L2"))).alias(f"{p}_D1_L2"),
            F.max(F.when(is_i, F.col("D3_L2"))).alias(f"{p}_D3_L2"),
            F.max(F.when(is_i, F.col("L2"))).alias(f"{p}_L2"),
        ]
    wide = lagged.groupBy("state", "date").agg(*aggs)
    return spine.join(wide, ["state", "date"], "full")


def forward_fill(panel: DataFrame, cols: list[str]) -> DataFrame:
    """Carry each column's last non-NULL value forward per state, by date."""
    w = (Window.partitionBy("state").orderBy("date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return panel.select(*[
        F.last(c, ignorenulls=True).over(w).alias(c) if c in cols else F.col(c)
        for c in panel.columns
    ])


def macro_panel(spark: SparkSession, observations: DataFrame, states=STATES,
                start: dt.date = PANEL_START, stop: dt.date = PANEL_STOP) -> DataFrame:
    """Monthly state panel: lag, align with the month spine, fill, keep >= start.

    Rows after `stop` that come from series dates are kept, as the study does.
    """
    lagged = series_lags(state_series(spark, observations, states))
    aligned = align_series(month_spine(spark, states, start, stop), lagged)
    fill = [c for _, lvl, p in _panel_columns() if p != "unemp"
            for c in (lvl, f"{p}_D1_L2", f"{p}_D3_L2", f"{p}_L2")]
    filled = forward_fill(aligned.select(*PANEL_COLUMNS), fill)
    return filter_month_starts(filled, start)


def series_lag_table(spark: SparkSession, observations: DataFrame, states=STATES) -> DataFrame:
    """Lagged levels and changes of every state indicator, before alignment."""
    return series_lags(state_series(spark, observations, states)).select(
        "state", "indicator", "date", "value", "L2", "D1_L2", "D3_L2")


def panel_unemployment_gaps(panel: DataFrame) -> DataFrame:
    """Panel rows without an unemployment value, with whether HPI and income exist."""
    return panel.where(F.col("unemp").isNull()).select(
        "state", "date", F.col("HPI").isNotNull().alias("has_hpi"),
        F.col("median_income").isNotNull().alias("has_income"))


def series_coverage(observations: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per series: span, distinct periods, NULL current values, revised periods."""
    from lendscope.sources.econ import current_observations

    cur = current_observations(observations)
    cov = cur.groupBy("series_id").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("periods"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"),
        F.count(F.when(F.col("revisions") > 0, 1)).alias("revised_periods"))
    freq = catalogue.select("series_id", "frequency")
    return cov.join(freq, "series_id", "left")
