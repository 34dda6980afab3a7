"""Streaming and restartable jobs over a folder of input tables.

Every function takes `(spark, data_dir)`. Streams read the table files of
`data_dir` as they arrive; state, checkpoints and results live under the session's
shared checkpoint folder, keyed by the job, its input folder and the version of
its state, so rerunning a job resumes it (and picks up new input files) instead of
starting over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.session import read_table, stage_path
from lendscope.streaming import news as SN
from lendscope.streaming import restartable as R
from lendscope.streaming.loans import ingest_listing_stream


def _out(spark: SparkSession, name: str, data_dir: str) -> str:
    """State and results of a stream or incremental store: keyed by path and state version."""
    return stage_path(spark, name, data_dir, by_content=False)


def _files(spark: SparkSession, data_dir: str, table: str) -> tuple[str, str]:
    """Folder and name pattern of a table's files, whether it is one file or a folder of them."""
    path = spark._jvm.org.apache.hadoop.fs.Path(data_dir, f"{table}.parquet")
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return str(path.toString()), "*.parquet"
    return data_dir, f"{table}*.parquet"


def news_daily_tone_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily state tone maintained from the news-line stream."""
    return SN.daily_tone_stream(spark, *_files(spark, data_dir, "news_lines"),
                                _out(spark, "stream_daily_tone", data_dir))


def news_monthly_tone_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly state tone maintained from the news-line stream."""
    return SN.monthly_tone_stream(spark, *_files(spark, data_dir, "news_lines"),
                                  _out(spark, "stream_monthly_tone", data_dir))


def news_event_day_tone_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """State tone by each record's own DATE, records over three days late dropped."""
    return SN.event_day_tone_stream(spark, *_files(spark, data_dir, "news_lines"),
                                    _out(spark, "stream_event_day_tone", data_dir))


def state_news_sliding_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day sliding counts of news records per state."""
    return SN.sliding_counts_stream(spark, *_files(spark, data_dir, "news_lines"),
                                    _out(spark, "stream_sliding_counts", data_dir))


def news_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct news records, keeping the copy with the smallest line_id."""
    return SN.dedup_stream(spark, *_files(spark, data_dir, "news_lines"),
                           _out(spark, "stream_dedup", data_dir))


def loan_records_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed loan listings ingested from the listing stream."""
    schema = read_table(spark, data_dir, "loan_listings").schema
    return ingest_listing_stream(spark, *_files(spark, data_dir, "loan_listings"), schema,
                                 _out(spark, "stream_loan_records", data_dir))


def news_daily_tone_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily tone that keeps the saved stage's days and computes only the rest."""
    return R.resume_daily_tone(spark, read_table(spark, data_dir, "saved_day_tones"),
                               read_table(spark, data_dir, "news_lines"),
                               _out(spark, "daily_tone_resume", data_dir))


def clean_loans_file_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean-loan stage refreshed one cohort file at a time."""
    listings = read_table(spark, data_dir, "loan_listings")
    root = _out(spark, "clean_loans_by_file", data_dir)
    files = [r[0] for r in listings.select("source_file").distinct().orderBy("source_file").collect()]
    for f in files:
        R.refresh_cohort_file(spark, listings, f, root)
    return R.read_clean_stage(spark, root)


def series_revision_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current-value table built by merging observations in publication-period batches.

    Observations arrive grouped by five-year publication period, oldest first; a
    rerun finds the stored table and merges nothing twice.
    """
    obs = read_table(spark, data_dir, "econ_observations")
    root = stage_path(spark, "series_current", data_dir)
    period = F.floor(F.year("realtime_start") / 5)
    periods = [r[0] for r in obs.select(period.alias("p")).distinct().orderBy("p").collect()]
    batches = [obs.where(period == F.lit(p)) for p in periods]
    return R.merge_observation_batches(spark, batches, root, versions=[int(p) for p in periods])
