"""Restartable batch jobs: resume a saved stage, refresh one file, merge revisions.

Each job commits its work in units (a chunk of days, one cohort file, one batch
of observations) to versioned or per-unit folders with a success marker, so a
job stopped at any point resumes without repeating or losing a unit.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.config import NEWS_START, NEWS_STOP, STATES
from lendscope.operators import news as N
from lendscope.operators.loans import CLEAN_LOAN_COLUMNS, loan_features
from lendscope.sources.loans import typed_loans
from lendscope.sources.news import news_file_days
from lendscope.sources.stages import committed, write_attempt
from lendscope.streaming.store import latest_version, read_latest, upsert_version

TONE_MAP_SCHEMA = "day_key string, tones map<string,double>"


def _saved_parts(spark: SparkSession, root: str) -> list[str]:
    return sorted(committed(spark, root, "part=").values())


def read_tone_stage(spark: SparkSession, root: str) -> DataFrame:
    """All committed parts of a map-form daily tone stage."""
    parts = _saved_parts(spark, root)
    if not parts:
        return spark.createDataFrame([], TONE_MAP_SCHEMA)
    return spark.read.schema(TONE_MAP_SCHEMA).parquet(*parts)


def resume_daily_tone(spark: SparkSession, saved: DataFrame, news_lines: DataFrame, stage_root: str,
                      states=STATES, start: dt.date = NEWS_START, stop: dt.date = NEWS_STOP,
                      months_per_part: int = 6) -> DataFrame:
    """Keep the days already in the stage and compute only the missing ones.

    Days of `saved` that the stage lacks are copied first. Missing days with a news
    file are computed in chunks of `months_per_part` months, each appended as a new
    committed part, so days whose files arrive later join a chunk saved before. Returns
    (date, state, tone) rows of the whole stage, NULL tones kept.
    """
    new = saved.select("day_key", "tones").join(
        read_tone_stage(spark, stage_root).select("day_key"), "day_key", "left_anti")
    if not new.isEmpty():
        write_attempt(new, stage_root, f"part=saved-{uuid.uuid4().hex}")
    have = read_tone_stage(spark, stage_root).select(
        F.try_to_date("day_key", "yyyyMMdd").alias("date"))
    todo = news_file_days(news_lines, start, stop).join(have, "date", "left_anti")
    chunk = F.floor((F.year("date") * 12 + F.month("date") - 1) / months_per_part)
    chunks = sorted(r[0] for r in todo.select(chunk.alias("c")).distinct().collect())
    for c in chunks:
        days = todo.where(chunk == F.lit(c))
        lo = days.agg(F.min("date")).first()[0]
        hi = days.agg(F.max("date")).first()[0]
        daily = N.daily_state_tone(news_lines, states, lo, hi).join(days, "date", "left_semi")
        write_attempt(N.daily_tone_map(daily), stage_root, f"part={int(c):06d}-{uuid.uuid4().hex}")
    return N.flatten_tone_map(read_tone_stage(spark, stage_root))


def refresh_cohort_file(spark: SparkSession, listings: DataFrame, source_file: str,
                        stage_root: str) -> None:
    """Replace one cohort file's rows in the clean-loan stage (its own folder)."""
    rows = loan_features(typed_loans(listings.where(F.col("source_file") == source_file)),
                         extra=("source_file",))
    key = hashlib.sha1(source_file.encode()).hexdigest()  # no two names share a folder
    write_attempt(rows, stage_root, f"file={key}")


def read_clean_stage(spark: SparkSession, stage_root: str) -> DataFrame:
    """The stored clean loans: the newest committed delivery of every cohort file."""
    parts = sorted(committed(spark, stage_root, "file=").values())
    cols = ("source_file",) + CLEAN_LOAN_COLUMNS
    if not parts:
        return None
    return spark.read.parquet(*parts).select(*cols)


def merge_observation_batches(spark: SparkSession, batches: list[DataFrame], table_root: str,
                              versions: list[int] | None = None) -> DataFrame:
    """Merge batches of published observations into a stored current-values table.

    A stored row is replaced only by a publication with a later realtime_start;
    merging a batch twice changes nothing. Each batch commits one version; with
    `versions`, increasing numbers of the batches, those up to the stored version are
    merged already and left out.
    """
    stored = latest_version(spark, table_root)
    stored = -1 if stored is None else stored
    for v, b in zip(versions or range(stored + 1, stored + 1 + len(batches)), batches, strict=True):
        if v > stored:
            rows = b.select("series_id", "date", "value", "realtime_start")
            upsert_version(rows, table_root, v, ["series_id", "date"], newer="realtime_start")
    return read_latest(spark, table_root,
                       "series_id string, date date, value double, realtime_start date")
