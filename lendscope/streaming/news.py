"""Structured Streaming versions of the news-tone jobs.

News lines are read as a file stream; each micro-batch is parsed with the same
expressions as the batch jobs. Aggregations keep running sums in the state store
(bounded by days x states), and results land in versioned stored tables written
from `foreachBatch` under the batch id, so a restart from the checkpoint never
counts a line twice. Results do not depend on arrival order: every aggregate is
a sum or count, and lateness is judged against each record's own file day, not
against arrival time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.config import NEWS_START, NEWS_STOP, STATES
from lendscope.functions.dates import month_key, parse_day_key
from lendscope.operators.news import counted_states
from lendscope.functions.news import tab_field, tone_score
from lendscope.functions.numbers import stable_round
from lendscope.sources.news import classify_lines, daily_file_lines
from lendscope.streaming.store import read_latest, replace_version, upsert_version

NEWS_LINES_SCHEMA = "line_id bigint, file_name string, line_no bigint, line string"
LATE_DAYS = 3


def news_line_stream(spark: SparkSession, source_dir: str, file_glob: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw news lines arriving as files in `source_dir` matching `file_glob`."""
    r = spark.readStream.schema(NEWS_LINES_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(source_dir)


def _records(lines: DataFrame, start: dt.date | None, stop: dt.date | None) -> DataFrame:
    c = classify_lines(daily_file_lines(lines, start, stop))
    return c.where(F.col("kind") == "record").select(
        "line_id", "file_name", "file_date", "text", tab_field("text", 0).alias("date_field"),
        tab_field("text", 4).alias("locations"), tab_field("text", 7).alias("tone_text"))


def _assigned(records: DataFrame, states=STATES) -> DataFrame:
    return records.select(
        "file_date", "date_field",
        F.explode(counted_states(F.col("locations"), states)).alias("state"),
        tone_score("tone_text").alias("tone"))


def _mean(total: str, n: str):
    return stable_round(F.col(total) / F.when(F.col(n) > 0, F.col(n)))


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def daily_tone_stream(spark: SparkSession, source_dir: str, file_glob: str, out_root: str,
                      start: dt.date = NEWS_START, stop: dt.date = NEWS_STOP,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily state tone kept current as lines arrive; returns the stored result."""
    lines = news_line_stream(spark, source_dir, file_glob, max_files_per_trigger)
    agg = (_assigned(_records(lines, start, stop)).groupBy(F.col("file_date").alias("date"), "state")
           .agg(F.sum("tone").alias("tone_sum"), F.count("tone").alias("tone_n")))
    table = f"{out_root}/table"
    _run(agg.writeStream.outputMode("complete")
         .foreachBatch(lambda df, bid: replace_version(df, table, bid)), f"{out_root}/checkpoint")
    res = read_latest(spark, table, "date date, state string, tone_sum double, tone_n bigint")
    return res.select("date", "state", _mean("tone_sum", "tone_n").alias("tone"))


def monthly_tone_stream(spark: SparkSession, source_dir: str, file_glob: str, out_root: str,
                        start: dt.date = NEWS_START, stop: dt.date = NEWS_STOP,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Monthly state tone (mean of daily means) maintained as lines arrive.

    The stream keeps daily sums; each micro-batch re-derives the months from the
    complete daily table it receives, so a late line changes its day and month.
    """
    lines = news_line_stream(spark, source_dir, file_glob, max_files_per_trigger)
    daily = (_assigned(_records(lines, start, stop)).groupBy(F.col("file_date").alias("date"), "state")
             .agg(F.sum("tone").alias("tone_sum"), F.count("tone").alias("tone_n")))
    table = f"{out_root}/table"

    def monthly(df: DataFrame, bid: int) -> None:
        m = (df.where(F.col("tone_n") > 0)
             .groupBy(month_key("date").alias("ym"), "state")
             .agg(stable_round(F.avg(_mean("tone_sum", "tone_n"))).alias("TONE")))
        replace_version(m, table, bid)

    _run(daily.writeStream.outputMode("complete").foreachBatch(monthly), f"{out_root}/checkpoint")
    return read_latest(spark, table, "ym string, state string, TONE double")


def event_day_tone_stream(spark: SparkSession, source_dir: str, file_glob: str, out_root: str,
                          late_days: int = LATE_DAYS, start: dt.date = NEWS_START,
                          stop: dt.date = NEWS_STOP,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """State tone by each record's own DATE, dropping records over `late_days` late.

    Dropped late records are counted per file day into `<out_root>/late`.
    """
    lines = news_line_stream(spark, source_dir, file_glob, max_files_per_trigger)
    recs = _records(lines, start, stop).withColumn("event_day", parse_day_key("date_field"))
    recs = recs.where(F.col("event_day").isNotNull())
    late = F.col("event_day") < F.date_sub("file_date", late_days)
    kept = recs.where(~late)
    agg = (_assigned(kept.drop("date_field").withColumnRenamed("event_day", "date_field"))
           .groupBy(F.col("date_field").alias("date"), "state")
           .agg(F.sum("tone").alias("tone_sum"), F.count("tone").alias("tone_n")))
    dropped = recs.where(late).groupBy("file_date").agg(F.count(F.lit(1)).alias("late_records"))
    _run(dropped.writeStream.outputMode("complete")
         .foreachBatch(lambda df, bid: replace_version(df, f"{out_root}/late", bid)),
         f"{out_root}/checkpoint_late")
    table = f"{out_root}/table"
    _run(agg.writeStream.outputMode("complete")
         .foreachBatch(lambda df, bid: replace_version(df, table, bid)), f"{out_root}/checkpoint")
    res = read_latest(spark, table, "date date, state string, tone_sum double, tone_n bigint")
    return res.select("date", "state", _mean("tone_sum", "tone_n").alias("tone"))


def sliding_counts_stream(spark: SparkSession, source_dir: str, file_glob: str, out_root: str,
                          start: dt.date = NEWS_START, stop: dt.date = NEWS_STOP,
                          window_days: int = 7,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Counting records per state in sliding windows of file days, one-day slide.

    A window [s, s + window_days) starts on every calendar day, so a record of day
    d counts for the windows starting d - window_days + 1 ... d. Windows are built
    with date arithmetic, independent of the session time zone.
    """
    lines = news_line_stream(spark, source_dir, file_glob, max_files_per_trigger)
    a = _assigned(_records(lines, start, stop)).select(
        "state", F.explode(F.sequence(F.date_sub("file_date", window_days - 1),
                                      F.col("file_date"))).alias("window_start"))
    agg = a.groupBy("window_start", "state").agg(F.count(F.lit(1)).alias("records"))
    table = f"{out_root}/table"
    _run(agg.writeStream.outputMode("complete")
         .foreachBatch(lambda df, bid: replace_version(
             df.select("window_start", F.date_add("window_start", window_days).alias("window_end"),
                       "state", "records"),
             table, bid)),
         f"{out_root}/checkpoint")
    return read_latest(spark, table,
                       "window_start date, window_end date, state string, records bigint")


def dedup_stream(spark: SparkSession, source_dir: str, file_glob: str, out_root: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """One row per distinct record text, the copy with the smallest line_id.

    The state store keeps, per record text, the smallest (line_id, file_name) seen
    for the whole run; each batch upserts the changed texts into the stored table.
    """
    lines = news_line_stream(spark, source_dir, file_glob, max_files_per_trigger)
    recs = _records(lines, None, None)
    firsts = (recs.groupBy(F.col("text").alias("line"))
              .agg(F.min(F.struct("line_id", "file_name")).alias("first")))
    table = f"{out_root}/table"

    def merge(df: DataFrame, bid: int) -> None:
        rows = df.select(F.sha2("line", 256).alias("key"), F.col("first.line_id").alias("line_id"),
                         F.col("first.file_name").alias("file_name"), "line")
        upsert_version(rows, table, bid, ["key"])

    _run(firsts.writeStream.outputMode("update").foreachBatch(merge), f"{out_root}/checkpoint")
    return read_latest(spark, table, "key string, line_id bigint, file_name string, line string"
                       ).select("line_id", "file_name", "line")
