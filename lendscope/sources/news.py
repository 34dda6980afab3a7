"""Daily news knowledge-graph files: raw lines in, typed 11-field records out.

A daily file is `<yyyyMMdd>.gkg.csv`: tab-separated, unquoted, with a header line
that may repeat mid-file. The record's day is always the file's day, never its
DATE field. Headers and blank lines are dropped; short lines are quarantined.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.config import NEWS_FIELDS, NEWS_HEADER_MARKER
from lendscope.functions.dates import parse_day_key
from lendscope.functions.news import has_fields, strip_one_cr, tab_field
from lendscope.functions.numbers import parse_int_strict

# File names of daily knowledge-graph files; other layouts (e.g. counts files) differ.
DAILY_FILE_PATTERN = r"^[0-9]{8}\.gkg\.csv$"


def read_daily_files(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Scan raw daily files from storage into `(file_name, line, line_id)` rows.

    One `read.text` over all paths: Spark splits the files across tasks, and the
    day comes from each file's name through the hidden `_metadata` column.
    """
    df = spark.read.text(paths, lineSep="\n")  # a lone carriage return is part of a line
    return df.select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line"),
                     F.monotonically_increasing_id().alias("line_id"))


def _daily_paths(spark: SparkSession, directory: str, start: dt.date, stop: dt.date) -> list[str]:
    """Paths of the daily files of a folder for an inclusive day range, from one listing."""
    if start > stop:
        raise ValueError("start must not be after stop")
    pattern = spark._jvm.org.apache.hadoop.fs.Path(directory.rstrip("/") + "/*.gkg.csv")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    lo, hi = start.strftime("%Y%m%d"), stop.strftime("%Y%m%d")
    return sorted(str(st.getPath().toString()) for st in found if lo <= str(st.getPath().getName())[:8] <= hi)


def daily_files(spark: SparkSession, directory: str, start: dt.date, stop: dt.date) -> DataFrame:
    """Names of the daily files of a folder, those without any line included."""
    names = [(path.rsplit("/", 1)[-1], "") for path in _daily_paths(spark, directory, start, stop)]
    return spark.createDataFrame(names, "file_name string, line string")


def read_daily_lines(spark: SparkSession, directory: str, start: dt.date,
                     stop: dt.date) -> DataFrame:
    """Lines of the daily files of `directory` for an inclusive day range.

    One glob listing finds the files present; days without a file are skipped
    (report them with `news_missing_days`), so a missing day never fails the scan.
    Returns (file_name, line, line_id) rows like `read_daily_files`.
    """
    paths = _daily_paths(spark, directory, start, stop)
    if not paths:
        return spark.createDataFrame([], "file_name string, line string, line_id long")
    return read_daily_files(spark, paths)


def daily_paths(directory: str, start: dt.date, stop: dt.date) -> list[str]:
    """Paths `<dir>/<yyyyMMdd>.gkg.csv` for every day of an inclusive range."""
    if start > stop:
        raise ValueError("start must not be after stop")
    days = (stop - start).days + 1
    return [f"{directory.rstrip('/')}/{(start + dt.timedelta(d)).strftime('%Y%m%d')}.gkg.csv"
            for d in range(days)]


def daily_file_lines(news_lines: DataFrame, start: dt.date | None = None,
                     stop: dt.date | None = None) -> DataFrame:
    """Lines of daily files only, with `file_date` and one trailing CR removed.

    Optional `start`/`stop` keep files of that inclusive day range; the filter is on
    the file name, so it is pushed to the scan.
    """
    df = news_lines.where(F.col("file_name").endswith(".gkg.csv")
                          & F.col("file_name").rlike(DAILY_FILE_PATTERN))
    df = df.withColumn("file_date", parse_day_key(F.substring("file_name", 1, 8)))
    # File names start with the day, so a string range on the name is the day range;
    # unlike the parsed date it is pushed to the Parquet scan and skips row groups.
    if start is not None:
        df = df.where((F.col("file_name") >= F.lit(start.strftime("%Y%m%d")))
                      & (F.col("file_date") >= F.lit(start)))
    if stop is not None:
        after = (stop + dt.timedelta(days=1)).strftime("%Y%m%d")
        df = df.where((F.col("file_name") < F.lit(after)) & (F.col("file_date") <= F.lit(stop)))
    return df.withColumn("text", strip_one_cr("line"))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Tag each daily-file line (column `text`) as `header`, `blank`, `short` or `record`.

    Byte-level checks only: a header contains the header marker, a short line has
    fewer than 11 tab-separated fields.
    """
    kind = (
        F.when(F.col("text").contains(NEWS_HEADER_MARKER), F.lit("header"))
        .when(F.col("text") == "", F.lit("blank"))
        .when(~has_fields("text", len(NEWS_FIELDS)), F.lit("short"))
        .otherwise(F.lit("record"))
    )
    return lines.withColumn("kind", kind)


def record_field(name: str):
    """Expression for one named field of a record line (column `text`)."""
    v = tab_field("text", NEWS_FIELDS.index(name))
    return (parse_int_strict(v) if name == "numarts" else v).alias(name)


def news_records(news_lines: DataFrame, start: dt.date | None = None,
                 stop: dt.date | None = None, fields: tuple[str, ...] | None = None,
                 strict: bool = False) -> DataFrame:
    """Typed records of daily files: one row per record line, duplicates kept.

    Columns: line_id, file_date and the 11 fields as text (or only `fields`),
    except `numarts` (int, NULL unless an optional minus and digits within int
    range). Asking for a few leading fields avoids splitting the long ones. With
    `strict=True` a short line fails the job instead of being quarantined.
    """
    c = classify_lines(daily_file_lines(news_lines, start, stop))
    if strict:
        c = c.withColumn("kind", F.when(
            F.col("kind") == "short",
            F.raise_error(F.concat(F.lit("short news line "), F.col("line_id").cast("string"))))
            .otherwise(F.col("kind")))
    c = c.where(F.col("kind") == "record")
    if fields is not None:
        return c.select("line_id", "file_date", *[record_field(f) for f in fields])
    parts = F.split(F.col("text"), "\t", -1)
    cols = []
    for i, name in enumerate(NEWS_FIELDS):
        v = F.get(parts, i)
        cols.append((parse_int_strict(v) if name == "numarts" else v).alias(name))
    return c.select("line_id", "file_date", *cols)


def news_quarantine(news_lines: DataFrame) -> DataFrame:
    """Short lines of daily files, kept aside with their line_id."""
    c = classify_lines(daily_file_lines(news_lines))
    return c.where(F.col("kind") == "short").select(
        "line_id", "file_name", "line_no", "line")


def news_file_days(news_lines: DataFrame, start: dt.date | None = None,
                   stop: dt.date | None = None) -> DataFrame:
    """Distinct days that have a daily file (a file holding only a header counts)."""
    return (daily_file_lines(news_lines, start, stop)
            .select("file_date").where(F.col("file_date").isNotNull()).distinct()
            .withColumnRenamed("file_date", "date"))
