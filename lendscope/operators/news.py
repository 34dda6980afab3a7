"""News tone by US state: assignment of records to states and tone aggregates.

A record counts for state s when some country token among its first three
locations is exactly `US` and some state token is exactly s (even from another
location, so a Canada country-level block `CA` counts for California); with
`paired=True` both must come from the same location. A record counts once per
state however often the state appears. Duplicate records all count, and NUMARTS
is not a weight.

All aggregates are partial-then-final hash aggregations keyed by (day, state):
only partial sums cross the shuffle, so a day that holds a tenth of all lines
costs one hash-map entry per state in each task, never one hot task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.config import NEWS_LOCATIONS_READ, NEWS_START, NEWS_STOP, STATES
from lendscope.functions.dates import day_key, month_key
from lendscope.functions.news import location_countries, location_states, tone_score
from lendscope.functions.numbers import stable_round
from lendscope.sources.news import news_file_days, news_records


def _state_list(states) -> Column:
    return F.array(*[F.lit(s) for s in states])


def counted_states(locations: Column, states=STATES, paired: bool = False,
                   n: int = NEWS_LOCATIONS_READ, country: str = "US") -> Column:
    """Array of distinct study states a record counts for (empty when none)."""
    countries = location_countries(locations, n)
    st = location_states(locations, n)
    allowed = _state_list(states)
    if paired:
        same = [F.when(countries[i] == country, st[i]) for i in range(n)]
        cand = F.array(*same)
    else:
        cand = F.when(F.array_contains(countries, country), st).otherwise(
            F.array().cast("array<string>"))
    return F.array_distinct(F.filter(cand, lambda s: F.array_contains(allowed, s)))


def filter_country(records: DataFrame, country: str = "US",
                   n: int = NEWS_LOCATIONS_READ) -> DataFrame:
    """Records with `country` among the country tokens of their first n locations."""
    return records.where(F.array_contains(location_countries(F.col("locations"), n), country))


def assign_states(records: DataFrame, states=STATES, paired: bool = False) -> DataFrame:
    """One row per (record, counted state): line_id, date (file day), state, tone."""
    return records.select(
        "line_id",
        F.col("file_date").alias("date"),
        F.explode(counted_states(F.col("locations"), states, paired)).alias("state"),
        tone_score("tone").alias("tone"),
    )


def study_records(news_lines: DataFrame, start: dt.date = NEWS_START,
                  stop: dt.date = NEWS_STOP,
                  fields: tuple[str, ...] = ("locations", "tone")) -> DataFrame:
    """Records of daily files in the study range, with only the fields needed."""
    return news_records(news_lines, start, stop, fields)


def day_state_grid(days: DataFrame, states=STATES) -> DataFrame:
    """Every (date, state) for the given days; an explode, not a join."""
    return days.select("date", F.explode(_state_list(states)).alias("state"))


def daily_state_tone(news_lines: DataFrame, states=STATES, start: dt.date = NEWS_START,
                     stop: dt.date = NEWS_STOP, paired: bool = False, files: DataFrame | None = None) -> DataFrame:
    """Mean tone per (file day, state), every state listed for every day with a file.

    `files` names the files if some may have no lines; by default they come from the lines.

    Records are reduced to one row per (day, state) before the join, so both join
    sides are bounded by days x states of the study range and the join runs as a
    broadcast hash join; no record is shuffled for it.
    """
    assigned = assign_states(study_records(news_lines, start, stop), states, paired)
    tone = assigned.groupBy("date", "state").agg(stable_round(F.avg("tone")).alias("tone"))
    grid = day_state_grid(news_file_days(news_lines if files is None else files, start, stop), states)
    return grid.join(tone, ["date", "state"], "left").select("date", "state", "tone")


def daily_tone_map(daily: DataFrame) -> DataFrame:
    """Daily tone in map form: (day_key, tones map<state, tone>), NULL tones kept."""
    return (daily.groupBy("date")
            .agg(F.map_from_entries(F.collect_list(F.struct("state", "tone"))).alias("tones"))
            .select(day_key("date").alias("day_key"), "tones"))


def flatten_tone_map(saved: DataFrame) -> DataFrame:
    """Map-form daily tone back to rows (date, state, tone), NULL tones kept."""
    return saved.select(
        F.try_to_date("day_key", "yyyyMMdd").alias("date"),
        F.explode("tones").alias("state", "tone"))


def monthly_state_tone(daily: DataFrame) -> DataFrame:
    """Monthly tone as the mean of the month's non-NULL daily tones (each day equal)."""
    return (daily.groupBy(month_key("date").alias("ym"), "state")
            .agg(stable_round(F.avg("tone")).alias("TONE")))


def pooled_monthly_tone(news_lines: DataFrame, states=STATES, start: dt.date = NEWS_START,
                        stop: dt.date = NEWS_STOP) -> DataFrame:
    """Monthly tone pooled over every counting record of the month's files."""
    assigned = assign_states(study_records(news_lines, start, stop), states)
    tone = (assigned.groupBy(month_key("date").alias("ym"), "state")
            .agg(stable_round(F.avg("tone")).alias("TONE")))
    months = news_file_days(news_lines, start, stop).select(
        month_key("date").alias("ym")).distinct()
    grid = months.select("ym", F.explode(_state_list(states)).alias("state"))
    return grid.join(tone, ["ym", "state"], "left").select("ym", "state", "TONE")


def state_news_counts(news_lines: DataFrame, states=STATES, start: dt.date = NEWS_START,
                      stop: dt.date = NEWS_STOP) -> DataFrame:
    """Counting records and those with a usable tone, per (file day, state)."""
    assigned = assign_states(study_records(news_lines, start, stop), states)
    return assigned.groupBy("date", "state").agg(
        F.count(F.lit(1)).alias("records"), F.count("tone").alias("toned"))


def theme_tone(news_lines: DataFrame, states=STATES, start: dt.date = NEWS_START,
               stop: dt.date = NEWS_STOP) -> DataFrame:
    """Counting records and their mean tone per (state, theme), each record once per pair.

    Themes are the non-empty `;`-separated entries of THEMES, compared exactly.
    """
    themes = F.array_distinct(F.filter(F.split("themes", ";", -1), lambda t: t != ""))
    named = (study_records(news_lines, start, stop, ("locations", "tone", "themes"))
             .select(F.explode(counted_states(F.col("locations"), states)).alias("state"),
                     themes.alias("themes"), tone_score("tone").alias("tone")))
    return (named.select("state", F.explode("themes").alias("theme"), "tone").groupBy("state", "theme")
            .agg(F.count(F.lit(1)).alias("records"), stable_round(F.avg("tone")).alias("tone")))


def approx_daily_median(news_lines: DataFrame, states=STATES, start: dt.date = NEWS_START,
                        stop: dt.date = NEWS_STOP, accuracy: int = 10000) -> DataFrame:
    """Approximate median tone per (day, state) over present tones, with exact count.

    `percentile_approx` merges fixed-size quantile sketches, so a hot day costs a
    sketch per task, and the answer is always one of the input tones.
    """
    assigned = assign_states(study_records(news_lines, start, stop), states)
    return (assigned.where(F.col("tone").isNotNull()).groupBy("date", "state")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("tone", 0.5, accuracy).alias("median_tone")))


def approx_distinct_sources(news_lines: DataFrame, states=STATES, start: dt.date = NEWS_START,
                            stop: dt.date = NEWS_STOP) -> DataFrame:
    """Counting records and distinct SOURCES entries per (month, state).

    Sources are split on `;` with empty entries ignored. The distinct count is
    computed as a two-phase distinct: (month, state, source) triples are shuffled
    by the whole triple, so a month-state with many sources is spread over many
    tasks, then counted per (month, state) with partial aggregation. This meets
    any error bound; a HyperLogLog sketch (`approx_count_distinct`) was measured
    to miss by one in groups of about a dozen sources, over 5%, because of
    register collisions at small counts.
    """
    recs = study_records(news_lines, start, stop, ("locations", "sources"))
    per = recs.select(
        month_key("file_date").alias("ym"),
        F.explode(counted_states(F.col("locations"), states)).alias("state"),
        F.filter(F.split("sources", ";", -1), lambda s: s != "").alias("srcs"),
    )
    records = per.groupBy("ym", "state").agg(F.count(F.lit(1)).alias("records"))
    distinct = (per.select("ym", "state", F.explode("srcs").alias("src")).distinct()
                .groupBy("ym", "state").agg(F.count(F.lit(1)).alias("distinct_sources")))
    return records.join(distinct, ["ym", "state"], "left").select(
        "ym", "state", "records",
        F.coalesce("distinct_sources", F.lit(0)).cast("bigint").alias("distinct_sources"))


def missing_news_days(spark: SparkSession, news_lines: DataFrame,
                      start: dt.date = NEWS_START, stop: dt.date = NEWS_STOP) -> DataFrame:
    """Days of the inclusive range without a daily file: (date, day_key)."""
    from lendscope.operators.timeseries import day_spine

    have = news_file_days(news_lines, start, stop)
    return day_spine(spark, start, stop).join(F.broadcast(have), "date", "left_anti")


def saved_tone_monthly(saved: DataFrame) -> DataFrame:
    """Monthly tone from a saved map-form daily stage, state codes as stored."""
    return monthly_state_tone(flatten_tone_map(saved))


def saved_tone_drift(saved: DataFrame, news_lines: DataFrame, states=STATES,
                     start: dt.date = NEWS_START, stop: dt.date = NEWS_STOP,
                     daily: DataFrame | None = None) -> DataFrame:
    """Saved daily tone beside the tone recomputed from the files, for shared days.

    `daily` may pass an already computed daily tone of the same lines and range.
    """
    flat = flatten_tone_map(saved).withColumnRenamed("tone", "saved_tone")
    days = news_file_days(news_lines)
    flat = flat.join(days, "date", "left_semi")
    if daily is None:
        daily = daily_state_tone(news_lines, states, start, stop)
    daily = daily.withColumnRenamed("tone", "recomputed_tone")
    out = flat.join(daily, ["date", "state"], "left")
    return out.select("date", "state", "saved_tone", "recomputed_tone",
                      (F.col("recomputed_tone") - F.col("saved_tone")).alias("diff"))


def news_file_quality(news_lines: DataFrame) -> DataFrame:
    """Per daily file: header, blank, short and record lines; duplicate, late and US records.

    late_records: records whose DATE is a valid day before the file's day.
    us_records: records with some country token exactly `US`. Repeats are told by the hash
    of the text, so no full record is shuffled.
    """
    from lendscope.functions.dates import parse_day_key
    from lendscope.functions.news import tab_field
    from lendscope.sources.news import classify_lines, daily_file_lines

    c = classify_lines(daily_file_lines(news_lines))
    is_rec = F.col("kind") == "record"
    event_day = parse_day_key(tab_field("text", 0))
    us = F.array_contains(location_countries(tab_field("text", 4)), "US")
    return c.groupBy("file_name", "file_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("kind") == "header", 1)).alias("header_lines"),
        F.count(F.when(F.col("kind") == "blank", 1)).alias("blank_lines"),
        F.count(F.when(F.col("kind") == "short", 1)).alias("short_lines"),
        F.count(F.when(is_rec, 1)).alias("records"),
        F.count_distinct(F.when(is_rec, F.unhex(F.sha2("text", 256)))).alias("_distinct"),
        F.count(F.when(is_rec & (event_day < F.col("file_date")), 1)).alias("late_records"),
        F.count(F.when(is_rec & us, 1)).alias("us_records"),
    ).select("file_name", "file_date", "lines", "header_lines", "blank_lines", "short_lines",
             "records", (F.col("records") - F.col("_distinct")).alias("duplicate_records"),
             "late_records", "us_records")
