"""Study jobs over a folder of input tables, one function per published table.

Every function takes `(spark, data_dir)`, where `data_dir` holds the input tables as
`<name>.parquet`, and returns a DataFrame. Jobs that the study saves as stages
write them under the session's shared checkpoint folder and read them back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.config import NEWS_START, NEWS_STOP
from lendscope.operators import loans as L
from lendscope.operators import news as N
from lendscope.operators import timeseries as TS
from lendscope.operators.drift import predictor_distances
from lendscope.operators.returns import returns_by_grade
from lendscope.operators.survival import charge_off_shares
from lendscope.session import read_table, stage_path
from lendscope.sources import econ as E
from lendscope.sources.loans import TYPED_LOAN_COLUMNS, read_loan_csv, typed_loans
from lendscope.sources.news import daily_files, news_quarantine, news_records, read_daily_lines
from lendscope.sources.stages import materialize_stage, write_report


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# --- news ------------------------------------------------------------------------

def news_records_ingest(spark: SparkSession, data_dir: str, refresh: bool = False) -> DataFrame:
    """Typed 11-field records of every daily file, saved partitioned by file day.

    Short lines are saved beside the records as a quarantine table.
    """
    lines = _t(spark, data_dir, "news_lines")
    path = stage_path(spark, "news_records", data_dir)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    materialize_stage(spark, path + "_quarantine", lambda: news_quarantine(lines), refresh)
    # Range-partitioning on (day, line) gives each task a contiguous run of days, so
    # it writes few day folders, and splits a hot day across several tasks.
    return materialize_stage(
        spark, path,
        lambda: news_records(lines).repartitionByRange(parts, "file_date", "line_id"),
        refresh, partition_by=["file_date"]).select(
        "line_id", "file_date", "date", "numarts", "counts", "themes", "locations", "persons",
        "organizations", "tone", "cameoeventids", "sources", "sourceurls")


def news_daily_tone(spark: SparkSession, data_dir: str, refresh: bool = False) -> DataFrame:
    """Mean tone per (file day, state) over the study range, saved as a stage.

    Days of the range without a daily file are saved beside it as a report. Later
    jobs (monthly tone, the tone joins) read this stage instead of the news lines.
    """
    lines = _t(spark, data_dir, "news_lines")
    path = stage_path(spark, "daily_tone", data_dir)
    materialize_stage(spark, path + "_missing_days",
                      lambda: N.missing_news_days(spark, lines), refresh)
    return materialize_stage(spark, path, lambda: N.daily_state_tone(lines), refresh).select(
        "date", "state", "tone")


def news_tone_from_files(spark: SparkSession, files_dir: str) -> DataFrame:
    """Mean tone per (file day, state) straight from a folder of daily news files.

    Days of the study range without a file have no rows; they are saved as a report.
    """
    files = daily_files(spark, files_dir, NEWS_START, NEWS_STOP)
    missing = N.missing_news_days(spark, files).select("day_key").orderBy("day_key").collect()  # days of the range at most
    write_report(spark, "news_days_without_file", [tuple(r) for r in missing], "day_key string")
    lines = read_daily_lines(spark, files_dir, NEWS_START, NEWS_STOP)
    return N.daily_state_tone(lines, files=files)


def news_daily_tone_map(spark: SparkSession, data_dir: str, refresh: bool = False) -> DataFrame:
    """Daily tone in the saved-stage map form, one row per day, saved as a stage."""
    path = stage_path(spark, "daily_tone_map", data_dir)
    return materialize_stage(spark, path,
                             lambda: N.daily_tone_map(news_daily_tone(spark, data_dir, refresh)),
                             refresh)


def news_daily_tone_paired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily tone where country and state must come from the same location."""
    return N.daily_state_tone(_t(spark, data_dir, "news_lines"), paired=True)


def news_monthly_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly tone per state as the mean of daily means (from the daily-tone stage)."""
    return N.monthly_state_tone(news_daily_tone(spark, data_dir))


def news_monthly_tone_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly tone per state pooled over all counting records of the month."""
    return N.pooled_monthly_tone(_t(spark, data_dir, "news_lines"))


def news_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days of the study range without a daily news file."""
    return N.missing_news_days(spark, _t(spark, data_dir, "news_lines"))


def news_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line classes and record checks per daily news file."""
    return N.news_file_quality(_t(spark, data_dir, "news_lines"))


def state_news_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counting records and toned records per (day, state)."""
    return N.state_news_counts(_t(spark, data_dir, "news_lines"))


def news_theme_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume and mean tone of each news theme per state."""
    return N.theme_tone(_t(spark, data_dir, "news_lines"))


def approx_daily_tone_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median tone per (day, state)."""
    return N.approx_daily_median(_t(spark, data_dir, "news_lines"))


def approx_distinct_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct news sources per (month, state)."""
    return N.approx_distinct_sources(_t(spark, data_dir, "news_lines"))


def saved_tone_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly tone from the saved map-form daily stage."""
    return N.saved_tone_monthly(_t(spark, data_dir, "saved_day_tones"))


def saved_tone_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved daily tone compared with tone recomputed from the news files."""
    return N.saved_tone_drift(_t(spark, data_dir, "saved_day_tones"),
                              _t(spark, data_dir, "news_lines"),
                              daily=news_daily_tone(spark, data_dir))


# --- loans -----------------------------------------------------------------------

def loan_records_ingest(spark: SparkSession, data_dir: str, refresh: bool = False) -> DataFrame:
    """Typed loan table of all cohort files, saved as a stage; junk rows quarantined."""
    from lendscope.sources.loans import quarantined_rows

    listings = _t(spark, data_dir, "loan_listings")
    path = stage_path(spark, "loan_records", data_dir)
    materialize_stage(spark, path + "_quarantine", lambda: quarantined_rows(listings), refresh)
    return materialize_stage(spark, path, lambda: typed_loans(listings), refresh).select(
        *TYPED_LOAN_COLUMNS)


def _typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_loans(_t(spark, data_dir, "loan_listings"))


def clean_loans(spark: SparkSession, data_dir: str, refresh: bool = False) -> DataFrame:
    """Finished loans with label and features, saved as a reusable stage."""
    path = stage_path(spark, "clean_loans", data_dir)
    return materialize_stage(spark, path, lambda: L.loan_features(_typed(spark, data_dir)),
                             refresh).select(*L.CLEAN_LOAN_COLUMNS)


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.loan_features(_typed(spark, data_dir))


def _panel(spark: SparkSession, data_dir: str, refresh: bool = False) -> DataFrame:
    """The macro panel, saved as a stage so every loan join reads it from storage."""
    obs = _t(spark, data_dir, "econ_observations")
    return materialize_stage(spark, stage_path(spark, "macro_panel", data_dir),
                             lambda: TS.macro_panel(spark, obs), refresh).select(*TS.PANEL_COLUMNS)


def _monthly_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.monthly_state_tone(news_daily_tone(spark, data_dir))


def clean_loans_with_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean loans with their monthly tone, plus tone cells no loan matched."""
    return L.join_tone_full(_clean(spark, data_dir), _monthly_tone(spark, data_dir))


def model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean loans joined to the lagged state economy of their issue month."""
    return L.model_frame(_clean(spark, data_dir), _panel(spark, data_dir))


def model_frame_with_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model frame with the monthly news tone added."""
    return L.model_frame_with_tone(_clean(spark, data_dir), _panel(spark, data_dir),
                                   _monthly_tone(spark, data_dir))


def unmatched_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean loans that find no macro-panel row, with the reason."""
    return L.unmatched_loans(_clean(spark, data_dir), _panel(spark, data_dir))


def loan_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan ids listed more than once and whether the copies agree."""
    return L.loan_duplicates(_t(spark, data_dir, "loan_listings"))


def loan_field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and unparseable values per cohort file and typed column."""
    return L.loan_field_quality(_t(spark, data_dir, "loan_listings"))


def loan_cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort file: rows, listings, junk, repeats, finished loans, repaid share, span."""
    listings = _t(spark, data_dir, "loan_listings")
    return L.loan_cohort_summary(listings, typed_loans(listings))


def repaid_share_by_state_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repaid share of finished loans by state and issue year, with lagged unemployment."""
    return L.repaid_share_by_state_year(model_frame(spark, data_dir))


def state_month_loan_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans, repaid share, tone and lagged economy per (state, issue month)."""
    return L.state_month_loan_outcomes(model_frame_with_tone(spark, data_dir))


def repaid_share_by_grade_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repaid share and mean interest rate of finished loans by sub-grade and term."""
    return L.repaid_share_by_grade_term(_clean(spark, data_dir))


def tone_outcome_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state, correlation of monthly news tone with the monthly repaid share."""
    return L.tone_outcome_correlation(state_month_loan_outcomes(spark, data_dir))


def tone_lead_lag_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state, correlation of monthly tone with the repaid share of loans issued up to three months apart."""
    return L.tone_lead_lag(_clean(spark, data_dir), _monthly_tone(spark, data_dir))


def clean_loans_from_files(spark: SparkSession, files_dir: str) -> DataFrame:
    """Clean finished loans straight from a folder of cohort CSV files."""
    listings = read_loan_csv(spark, files_dir)
    return L.loan_features(typed_loans(listings), extra=("source_file",)).drop("loan_id")


def charge_off_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of loans charged off and repaid by each month after issue, per term and grade."""
    return charge_off_shares(_typed(spark, data_dir))


def investor_return_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual return of lenders per term and grade, with charge-offs counted."""
    return returns_by_grade(_typed(spark, data_dir))


def predictor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance between finished loans and loans in progress in each of the 19 predictors."""
    panel = _panel(spark, data_dir)
    return predictor_distances(L.join_macro(_clean(spark, data_dir), panel, "left"),
                               L.open_loans(_typed(spark, data_dir), panel))


# --- economic series ---------------------------------------------------------------

def macro_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly state panel of lagged indicators, aligned and forward-filled."""
    return _panel(spark, data_dir)


def series_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lagged levels and changes per state indicator at its own frequency."""
    return TS.series_lag_table(spark, _t(spark, data_dir, "econ_observations"))


def series_current_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current value of every observation, with its publication date and revisions."""
    return E.current_observations(_t(spark, data_dir, "econ_observations"))


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Span, periods, NULL values and revised periods per economic series."""
    return TS.series_coverage(_t(spark, data_dir, "econ_observations"),
                              _t(spark, data_dir, "econ_series"))


def panel_unemployment_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel state-months without an unemployment value."""
    return TS.panel_unemployment_gaps(_panel(spark, data_dir))

