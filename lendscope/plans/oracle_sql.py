"""Reference SQL (DuckDB dialect) stating what the checkable jobs return.

Input tables are views named after the tables. The SQL is written independently of
the Spark plans, from the rules the jobs document, so a test comparing the two
catches a wrong plan. Shared steps (parsing news lines, typing loans, the panel)
are CTE constants reused by the job constants below.
"""

from __future__ import annotations

from lendscope.config import (
    LOAN_MONTH_COLUMNS,
    LOAN_NUMBER_COLUMNS,
    LOAN_PERCENT_COLUMNS,
    LOAN_TEXT_COLUMNS,
    STATES,
)

STATE_LIST = "[" + ", ".join(f"'{s}'" for s in STATES) + "]"
MONTHS = "['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec']"
DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
NUMERIC_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _grid(expr: str) -> str:
    """Round to the nearest multiple of 2**-32, as the jobs report float aggregates."""
    return f"(round(({expr}) * 4294967296.0) / 4294967296.0)"


def _decimal(expr: str) -> str:
    return (f"CASE WHEN regexp_matches(trim({expr}), '{DECIMAL_RE}') "
            f"THEN CAST(trim({expr}) AS DOUBLE) END")


def _month(expr: str) -> str:
    return (f"CASE WHEN regexp_matches({expr}, '^[A-Z][a-z]{{2}}-[0-9]{{4}}$') "
            f"AND list_position({MONTHS}, substr({expr}, 1, 3)) > 0 "
            f"AND TRY_CAST(substr({expr}, 5, 4) AS INTEGER) > 0 "
            f"THEN make_date(CAST(substr({expr}, 5, 4) AS INTEGER), "
            f"list_position({MONTHS}, substr({expr}, 1, 3)), 1) END")


def _tone(expr: str) -> str:
    t = f"trim(split_part({expr}, ',', 1))"
    v = f"CASE WHEN regexp_matches({t}, '{NUMERIC_RE}') THEN CAST({t} AS DOUBLE) END"
    return f"CASE WHEN isfinite({v}) THEN {v} END"


# Lines of daily files, classified; fields split on tab (1-based lists).
NEWS_LINES_CTE = f"""
lines AS (
  SELECT line_id, file_name, line_no,
         CAST(try_strptime(substr(file_name, 1, 8), '%Y%m%d') AS DATE) AS file_date,
         regexp_replace(line, '\\r$', '') AS text
  FROM news_lines
  WHERE regexp_matches(file_name, '^[0-9]{{8}}\\.gkg\\.csv$')
),
classified AS (
  SELECT *, string_split(text, chr(9)) AS f,
         CASE WHEN contains(text, 'DATE' || chr(9) || 'NUMARTS' || chr(9)) THEN 'header'
              WHEN text = '' THEN 'blank'
              WHEN len(string_split(text, chr(9))) < 11 THEN 'short'
              ELSE 'record' END AS kind
  FROM lines
),
records AS (
  SELECT line_id, file_name, file_date, text, f,
         string_split(f[5], '#') AS toks,
         {_tone('f[8]')} AS tone
  FROM classified WHERE kind = 'record'
)"""

# Records in the study range with their counted states (any country token US).
NEWS_ASSIGNED_CTE = NEWS_LINES_CTE + f""",
study AS (
  SELECT * FROM records WHERE file_date BETWEEN DATE '2013-04-01' AND DATE '2016-05-08'
),
assigned AS (
  SELECT line_id, file_date AS date, tone, sources, UNNEST(sts) AS state FROM (
    SELECT line_id, file_date, tone, f[10] AS sources,
           CASE WHEN list_contains([toks[3], toks[9], toks[15]], 'US')
                THEN list_distinct(list_filter([right(toks[4], 2), right(toks[10], 2),
                                                right(toks[16], 2)],
                                               lambda x: list_contains({STATE_LIST}, x)))
                ELSE [] END AS sts
    FROM study)
),
file_days AS (
  SELECT DISTINCT file_date AS date FROM lines
  WHERE file_date BETWEEN DATE '2013-04-01' AND DATE '2016-05-08'
),
grid AS (
  SELECT date, UNNEST({STATE_LIST}) AS state FROM file_days
),
daily AS (
  SELECT g.date, g.state, t.tone FROM grid g
  LEFT JOIN (SELECT date, state, """ + _grid("avg(tone)") + """ AS tone FROM assigned GROUP BY 1, 2) t
  USING (date, state)
)"""

NEWS_RECORDS_INGEST_SQL = "WITH " + NEWS_LINES_CTE + """
SELECT line_id, file_date, f[1] AS date,
       CASE WHEN regexp_matches(f[2], '^-?[0-9]+$') THEN TRY_CAST(f[2] AS INTEGER) END AS numarts,
       f[3] AS counts, f[4] AS themes, f[5] AS locations, f[6] AS persons,
       f[7] AS organizations, f[8] AS tone, f[9] AS cameoeventids, f[10] AS sources,
       f[11] AS sourceurls
FROM records"""

NEWS_DAILY_TONE_SQL = "WITH " + NEWS_ASSIGNED_CTE + "\nSELECT date, state, tone FROM daily"

NEWS_DAILY_TONE_PAIRED_SQL = "WITH " + NEWS_LINES_CTE + f""",
study AS (
  SELECT * FROM records WHERE file_date BETWEEN DATE '2013-04-01' AND DATE '2016-05-08'
),
assigned AS (
  SELECT file_date AS date, tone, UNNEST(sts) AS state FROM (
    SELECT file_date, tone,
           list_distinct(list_filter([
             CASE WHEN toks[3] = 'US' THEN right(toks[4], 2) END,
             CASE WHEN toks[9] = 'US' THEN right(toks[10], 2) END,
             CASE WHEN toks[15] = 'US' THEN right(toks[16], 2) END],
             lambda x: list_contains({STATE_LIST}, x))) AS sts
    FROM study)
),
file_days AS (
  SELECT DISTINCT file_date AS date FROM lines
  WHERE file_date BETWEEN DATE '2013-04-01' AND DATE '2016-05-08'
)
SELECT g.date, g.state, t.tone
FROM (SELECT date, UNNEST({STATE_LIST}) AS state FROM file_days) g
LEFT JOIN (SELECT date, state, """ + _grid("avg(tone)") + """ AS tone FROM assigned GROUP BY 1, 2) t
  USING (date, state)"""

NEWS_MONTHLY_TONE_SQL = "WITH " + NEWS_ASSIGNED_CTE + """
SELECT strftime(date, '%Y-%m') AS ym, state, """ + _grid("avg(tone)") + """ AS "TONE"
FROM daily GROUP BY 1, 2"""

NEWS_MONTHLY_TONE_POOLED_SQL = "WITH " + NEWS_ASSIGNED_CTE + """
SELECT g.ym, g.state, t."TONE" FROM
  (SELECT DISTINCT strftime(date, '%Y-%m') AS ym, state FROM grid) g
LEFT JOIN (SELECT strftime(date, '%Y-%m') AS ym, state, """ + _grid("avg(tone)") + """ AS "TONE"
           FROM assigned GROUP BY 1, 2) t USING (ym, state)"""

NEWS_MONTHLY_TONE_STREAM_SQL = "WITH " + NEWS_ASSIGNED_CTE + """
SELECT strftime(date, '%Y-%m') AS ym, state, """ + _grid("avg(tone)") + """ AS "TONE"
FROM daily GROUP BY 1, 2 HAVING avg(tone) IS NOT NULL"""

NEWS_DAILY_TONE_STREAM_SQL = "WITH " + NEWS_ASSIGNED_CTE + """
SELECT date, state, """ + _grid("avg(tone)") + """ AS tone FROM assigned GROUP BY 1, 2"""

STATE_NEWS_COUNTS_SQL = "WITH " + NEWS_ASSIGNED_CTE + """
SELECT date, state, count(*) AS records, count(tone) AS toned FROM assigned GROUP BY 1, 2"""

STATE_NEWS_SLIDING_COUNTS_STREAM_SQL = "WITH " + NEWS_ASSIGNED_CTE + """
SELECT ws AS window_start, CAST(ws + INTERVAL 7 DAY AS DATE) AS window_end, state,
       count(*) AS records
FROM (SELECT state, CAST(date - INTERVAL (k) DAY AS DATE) AS ws
      FROM assigned, range(0, 7) r(k))
GROUP BY 1, 2, 3"""

NEWS_EVENT_DAY_TONE_STREAM_SQL = "WITH " + NEWS_LINES_CTE + f""",
study AS (
  SELECT *, CAST(try_strptime(f[1], '%Y%m%d') AS DATE) AS event_day FROM records
  WHERE file_date BETWEEN DATE '2013-04-01' AND DATE '2016-05-08'
    AND regexp_matches(f[1], '^[0-9]{{8}}$')
),
kept AS (
  SELECT * FROM study WHERE event_day IS NOT NULL AND event_day >= file_date - INTERVAL 3 DAY
),
assigned AS (
  SELECT event_day AS date, tone, UNNEST(sts) AS state FROM (
    SELECT event_day, tone,
           CASE WHEN list_contains([toks[3], toks[9], toks[15]], 'US')
                THEN list_distinct(list_filter([right(toks[4], 2), right(toks[10], 2),
                                                right(toks[16], 2)],
                                               lambda x: list_contains({STATE_LIST}, x)))
                ELSE [] END AS sts
    FROM kept)
)
SELECT date, state, """ + _grid("avg(tone)") + """ AS tone FROM assigned GROUP BY 1, 2"""

NEWS_DEDUP_STREAM_SQL = "WITH " + NEWS_LINES_CTE + """
SELECT min(line_id) AS line_id, arg_min(file_name, line_id) AS file_name, text AS line
FROM records GROUP BY text"""

NEWS_MISSING_DAYS_SQL = """
WITH days AS (
  SELECT CAST(d AS DATE) AS date
  FROM generate_series(TIMESTAMP '2013-04-01', TIMESTAMP '2016-05-08', INTERVAL 1 DAY) t(d)
)
SELECT date, strftime(date, '%Y%m%d') AS day_key FROM days
WHERE strftime(date, '%Y%m%d') || '.gkg.csv' NOT IN (SELECT DISTINCT file_name FROM news_lines)"""

NEWS_FILE_QUALITY_SQL = "WITH " + NEWS_LINES_CTE + """
SELECT file_name, file_date, count(*) AS lines,
       count(*) FILTER (WHERE kind = 'header') AS header_lines,
       count(*) FILTER (WHERE kind = 'blank') AS blank_lines,
       count(*) FILTER (WHERE kind = 'short') AS short_lines,
       count(*) FILTER (WHERE kind = 'record') AS records,
       count(*) FILTER (WHERE kind = 'record')
         - count(DISTINCT CASE WHEN kind = 'record' THEN text END) AS duplicate_records,
       count(*) FILTER (WHERE kind = 'record' AND regexp_matches(f[1], '^[0-9]{8}$')
                        AND CAST(try_strptime(f[1], '%Y%m%d') AS DATE) < file_date) AS late_records,
       count(*) FILTER (WHERE kind = 'record' AND list_contains(
         [string_split(f[5], '#')[3], string_split(f[5], '#')[9],
          string_split(f[5], '#')[15]], 'US')) AS us_records
FROM classified GROUP BY 1, 2"""

SAVED_TONE_MONTHLY_SQL = """
SELECT strftime(CAST(strptime(day_key, '%Y%m%d') AS DATE), '%Y-%m') AS ym, e.key AS state,
       """ + _grid("avg(e.value)") + """ AS "TONE"
FROM (SELECT day_key, UNNEST(map_entries(tones)) AS e FROM saved_day_tones)
GROUP BY 1, 2"""

SAVED_TONE_DRIFT_SQL = "WITH " + NEWS_ASSIGNED_CTE + """,
saved AS (
  SELECT CAST(strptime(day_key, '%Y%m%d') AS DATE) AS date, e.key AS state, e.value AS saved_tone
  FROM (SELECT day_key, UNNEST(map_entries(tones)) AS e FROM saved_day_tones)
)
SELECT s.date, s.state, s.saved_tone, d.tone AS recomputed_tone, d.tone - s.saved_tone AS diff
FROM saved s LEFT JOIN daily d USING (date, state)
WHERE s.date IN (SELECT DISTINCT file_date FROM lines)"""

_TYPED_COLUMNS = ",\n       ".join(
    ["loan_id", "source_file", "TRY_CAST(id AS BIGINT) AS id",
     "CASE WHEN regexp_matches(trim(member_id), '^[0-9]+$') "
     "THEN TRY_CAST(trim(member_id) AS BIGINT) END AS member_id"]
    + [f"{_decimal(c)} AS {c}" for c in LOAN_NUMBER_COLUMNS]
    + [f"{_decimal(f'split_part({c}, chr(37), 1)')} AS {c}" for c in LOAN_PERCENT_COLUMNS]
    + [f"{_month(c)} AS {c}" for c in LOAN_MONTH_COLUMNS]
    + list(LOAN_TEXT_COLUMNS))

TYPED_LOANS_CTE = f"""
typed AS (
  SELECT {_TYPED_COLUMNS}
  FROM loan_listings WHERE regexp_matches(id, '^[0-9]+$')
),
clean AS (
  SELECT loan_id, id, addr_state, issue_d, term, sub_grade,
         CAST(loan_status = 'Fully Paid' AS INTEGER) AS paid,
         CAST(length(title) AS INTEGER) AS len_title,
         loan_amnt, installment, annual_inc, int_rate, revol_util, dti,
         CAST(issue_d - earliest_cr_line AS DOUBLE) AS len_cr_history,
         CASE WHEN annual_inc <> 0 THEN loan_amnt / annual_inc END AS lfrac_inc,
         CASE WHEN annual_inc <> 0 THEN installment / annual_inc END AS ifrac_inc,
         inq_last_6mths, revol_bal, total_acc, open_acc, earliest_cr_line, last_pymnt_d,
         next_pymnt_d, source_file
  FROM typed WHERE loan_status IN ('Fully Paid', 'Charged Off')
)"""

LOAN_RECORDS_INGEST_SQL = "WITH " + TYPED_LOANS_CTE + "\nSELECT * FROM typed"
LOAN_RECORDS_STREAM_INGEST_SQL = LOAN_RECORDS_INGEST_SQL

CLEAN_LOANS_SQL = "WITH " + TYPED_LOANS_CTE + "\nSELECT * EXCLUDE (source_file) FROM clean"

CLEAN_LOANS_FILE_REFRESH_SQL = "WITH " + TYPED_LOANS_CTE + """
SELECT source_file, * EXCLUDE (source_file) FROM clean"""

_IND = [("unemp", "{st}UR", "unemp"), ("HPI", "{st}STHPI", "HPI"),
        ("inc", "MEHOINUS{st}A672N", "median_income")]
_SERIES_ROWS = ", ".join(f"('{p.format(st=st)}', '{st}', '{name}')"
                         for st in STATES for name, p, _ in _IND)

CURRENT_CTE = """
current AS (
  SELECT series_id, date, arg_max_null(value, realtime_start) AS value,
         max(realtime_start) AS realtime_start, count(*) - 1 AS revisions
  FROM econ_observations GROUP BY 1, 2
)"""

SERIES_LAGS_CTE = CURRENT_CTE + f""",
catalogue(series_id, state, indicator) AS (VALUES {_SERIES_ROWS}),
lags AS (
  SELECT k.state, k.indicator, c.date, c.value,
         lag(c.value, 2) OVER w AS "L2",
         lag(c.value, 2) OVER w - lag(c.value, 3) OVER w AS "D1_L2",
         lag(c.value, 2) OVER w - lag(c.value, 5) OVER w AS "D3_L2"
  FROM current c JOIN catalogue k USING (series_id)
  WINDOW w AS (PARTITION BY k.state, k.indicator ORDER BY c.date)
)"""

_PIVOT = ",\n    ".join(
    f"max(CASE WHEN indicator = '{name}' THEN {src} END) AS \"{dst}\""
    for name, _, lvl in _IND
    for src, dst in (("value", lvl), ('"D1_L2"', f"{'inc' if name == 'inc' else name}_D1_L2"),
                     ('"D3_L2"', f"{'inc' if name == 'inc' else name}_D3_L2"),
                     ('"L2"', f"{'inc' if name == 'inc' else name}_L2")))
_FILLED = ["HPI", "HPI_D1_L2", "HPI_D3_L2", "HPI_L2",
           "median_income", "inc_D1_L2", "inc_D3_L2", "inc_L2"]
_FILL = ",\n    ".join(
    f"last_value(\"{c}\" IGNORE NULLS) OVER (PARTITION BY state ORDER BY date "
    f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS \"{c}\"" for c in _FILLED)

PANEL_CTE = SERIES_LAGS_CTE + f""",
wide AS (
  SELECT state, date,
    {_PIVOT}
  FROM lags GROUP BY 1, 2
),
spine AS (
  SELECT s.state, CAST(d AS DATE) AS date
  FROM (SELECT UNNEST({STATE_LIST}) AS state) s,
       generate_series(TIMESTAMP '2007-01-01', TIMESTAMP '2016-05-01', INTERVAL 1 MONTH) t(d)
),
aligned AS (
  SELECT coalesce(s.state, w.state) AS state, coalesce(s.date, w.date) AS date,
         w.* EXCLUDE (state, date)
  FROM spine s FULL OUTER JOIN wide w ON s.state = w.state AND s.date = w.date
),
panel AS (
  SELECT * FROM (
    SELECT state, date, unemp, unemp_D1_L2, unemp_D3_L2, unemp_L2,
    {_FILL}
    FROM aligned)
  WHERE date >= DATE '2007-01-01'
)"""

SERIES_CURRENT_VALUES_SQL = "WITH " + CURRENT_CTE + "\nSELECT * FROM current"
SERIES_REVISION_MERGE_SQL = ("WITH " + CURRENT_CTE
                             + "\nSELECT series_id, date, value, realtime_start FROM current")

SERIES_LAGS_SQL = ("WITH " + SERIES_LAGS_CTE
                   + '\nSELECT state, indicator, date, value, "L2", "D1_L2", "D3_L2" FROM lags')

SERIES_COVERAGE_SQL = "WITH " + CURRENT_CTE + """
SELECT c.series_id, min(date) AS first_date, max(date) AS last_date, count(*) AS periods,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(*) FILTER (WHERE revisions > 0) AS revised_periods,
       any_value(s.frequency) AS frequency
FROM current c LEFT JOIN econ_series s USING (series_id) GROUP BY 1"""

MACRO_PANEL_SQL = "WITH " + PANEL_CTE + "\nSELECT * FROM panel"

PANEL_UNEMPLOYMENT_GAPS_SQL = "WITH " + PANEL_CTE + """
SELECT state, date, "HPI" IS NOT NULL AS has_hpi, median_income IS NOT NULL AS has_income
FROM panel WHERE unemp IS NULL"""

FRAME_CTE = TYPED_LOANS_CTE + "," + PANEL_CTE + """,
frame AS (
  SELECT c.* EXCLUDE (source_file), p.* EXCLUDE (state, date),
         CASE WHEN p.inc_L2 <> 0 THEN c.annual_inc / p.inc_L2 END AS ratio
  FROM clean c JOIN panel p ON c.issue_d = p.date AND c.addr_state = p.state
)"""

MODEL_FRAME_SQL = "WITH " + FRAME_CTE + "\nSELECT * FROM frame"

UNMATCHED_LOANS_SQL = "WITH " + TYPED_LOANS_CTE + "," + PANEL_CTE + f"""
SELECT loan_id, addr_state, issue_d,
       CASE WHEN list_contains({STATE_LIST}, addr_state) THEN 'date' ELSE 'state' END AS reason
FROM clean c
WHERE NOT EXISTS (SELECT 1 FROM panel p WHERE p.date = c.issue_d AND p.state = c.addr_state)"""

REPAID_SHARE_BY_STATE_YEAR_SQL = "WITH " + FRAME_CTE + """
SELECT addr_state AS state, CAST(year(issue_d) AS INTEGER) AS year, count(*) AS loans,
       """ + _grid("avg(paid)") + """ AS paid_share, """ + _grid("avg(unemp_L2)") + """ AS "avg_unemp_L2"
FROM frame GROUP BY 1, 2"""

_TONE_FOR_LOANS = NEWS_ASSIGNED_CTE + """,
monthly AS (
  SELECT strftime(date, '%Y-%m') AS ym, state, """ + _grid("avg(tone)") + """ AS "TONE"
  FROM daily GROUP BY 1, 2
)"""

MODEL_FRAME_WITH_TONE_SQL = "WITH " + FRAME_CTE + "," + _TONE_FOR_LOANS + """
SELECT f.*, m."TONE" FROM frame f
LEFT JOIN monthly m ON m.ym = strftime(f.issue_d, '%Y-%m') AND m.state = f.addr_state"""

STATE_MONTH_LOAN_OUTCOMES_SQL = "WITH " + FRAME_CTE + "," + _TONE_FOR_LOANS + """
SELECT f.addr_state AS state, strftime(f.issue_d, '%Y-%m') AS ym, count(*) AS loans,
       """ + _grid("avg(f.paid)") + """ AS paid_share, any_value(m."TONE") AS "TONE",
       any_value(f.unemp_L2) AS "unemp_L2", any_value(f."HPI_L2") AS "HPI_L2"
FROM frame f
LEFT JOIN monthly m ON m.ym = strftime(f.issue_d, '%Y-%m') AND m.state = f.addr_state
GROUP BY 1, 2"""

CLEAN_LOANS_WITH_TONE_SQL = "WITH " + TYPED_LOANS_CTE + "," + _TONE_FOR_LOANS + """
SELECT c.* EXCLUDE (source_file),
       coalesce(strftime(c.issue_d, '%Y-%m'), m.ym) AS ym,
       coalesce(c.addr_state, m.state) AS state, m."TONE"
FROM clean c FULL OUTER JOIN monthly m
  ON m.ym = strftime(c.issue_d, '%Y-%m') AND m.state = c.addr_state"""

LOAN_DUPLICATES_SQL = """
SELECT id, count(*) AS copies,
       count(DISTINCT (source_file, member_id, loan_amnt, funded_amnt, term, int_rate,
             installment, grade, sub_grade, emp_title, emp_length, home_ownership, annual_inc,
             verification_status, issue_d, loan_status, pymnt_plan, purpose, title, zip_code,
             addr_state, dti, delinq_2yrs, earliest_cr_line, inq_last_6mths, open_acc, pub_rec,
             revol_bal, revol_util, total_acc, last_pymnt_d, next_pymnt_d, policy_code)) = 1
         AS identical,
       list_sort(list(loan_id)) AS loan_ids
FROM loan_listings WHERE regexp_matches(id, '^[0-9]+$')
GROUP BY id HAVING count(*) > 1"""

_QUALITY_ROWS = "\n  UNION ALL ".join(
    [f"SELECT source_file, '{c}' AS column_name, {c} AS raw, {_decimal(c)} IS NULL AS failed "
     f"FROM listing" for c in LOAN_NUMBER_COLUMNS]
    + [f"SELECT source_file, '{c}', {c}, {_decimal(f'split_part({c}, chr(37), 1)')} IS NULL "
       f"FROM listing" for c in LOAN_PERCENT_COLUMNS]
    + [f"SELECT source_file, '{c}', {c}, {_month(c)} IS NULL FROM listing"
       for c in LOAN_MONTH_COLUMNS])

LOAN_FIELD_QUALITY_SQL = f"""
WITH listing AS (SELECT * FROM loan_listings WHERE regexp_matches(id, '^[0-9]+$')),
cells AS (
  {_QUALITY_ROWS}
)
SELECT source_file, column_name, count(*) AS listings,
       count(*) FILTER (WHERE raw IS NULL) AS nulls,
       count(*) FILTER (WHERE raw IS NOT NULL AND failed) AS bad
FROM cells GROUP BY 1, 2"""

LOAN_COHORT_SUMMARY_SQL = "WITH " + TYPED_LOANS_CTE + """
SELECT l.source_file, l.rows, l.listings, l.rows - l.listings AS other_rows,
       l.listings - l.ids AS duplicate_listings, coalesce(t.finished, 0) AS finished,
       t.paid_share, t.first_issue, t.last_issue
FROM (SELECT source_file, count(*) AS rows,
             count(*) FILTER (WHERE regexp_matches(id, '^[0-9]+$')) AS listings,
             count(DISTINCT CASE WHEN regexp_matches(id, '^[0-9]+$') THEN id END) AS ids
      FROM loan_listings GROUP BY 1) l
LEFT JOIN (SELECT source_file,
                  count(*) FILTER (WHERE loan_status IN ('Fully Paid', 'Charged Off')) AS finished,
                  """ + _grid("""avg(CASE WHEN loan_status IN ('Fully Paid', 'Charged Off')
                           THEN CAST(loan_status = 'Fully Paid' AS DOUBLE) END)""") + """ AS paid_share,
                  min(issue_d) AS first_issue, max(issue_d) AS last_issue
           FROM typed GROUP BY 1) t USING (source_file)"""

_PREDICTORS = ("term", "len_title", "loan_amnt", "lfrac_inc", "ifrac_inc", "dti",
               "len_cr_history", "inq_last_6mths", "revol_bal", "revol_util", "total_acc",
               "open_acc", "sub_grade", "unemp_D1_L2", "unemp_L2", "HPI_D1_L2", "HPI_L2",
               "inc_L2", "ratio")
_COMPLETE = " AND ".join(f'"{c}" IS NOT NULL' for c in ("paid",) + _PREDICTORS)

COMPLETE_CASES_REPORT_SQL = "WITH " + FRAME_CTE + "," + _TONE_FOR_LOANS + f""",
with_tone AS (
  SELECT f.*, m."TONE" FROM frame f
  LEFT JOIN monthly m ON m.ym = strftime(f.issue_d, '%Y-%m') AND m.state = f.addr_state
)
SELECT 'without_tone' AS formula, count(*) AS rows_in,
       count(*) FILTER (WHERE {_COMPLETE}) AS rows_used,
       {_grid(f"avg(paid) FILTER (WHERE {_COMPLETE})")} AS paid_share
FROM frame
UNION ALL
SELECT 'with_tone', count(*), count(*) FILTER (WHERE {_COMPLETE} AND "TONE" IS NOT NULL),
       {_grid(f'avg(paid) FILTER (WHERE {_COMPLETE} AND "TONE" IS NOT NULL)')}
FROM with_tone"""

REPAID_SHARE_BY_GRADE_TERM_SQL = "WITH " + TYPED_LOANS_CTE + """
SELECT sub_grade, term, count(*) AS loans, """ + _grid("avg(paid)") + """ AS paid_share,
       """ + _grid("avg(int_rate)") + """ AS avg_int_rate
FROM clean GROUP BY 1, 2"""

TONE_OUTCOME_CORRELATION_SQL = "WITH " + FRAME_CTE + "," + _TONE_FOR_LOANS + """,
cells AS (
  SELECT f.addr_state AS state, strftime(f.issue_d, '%Y-%m') AS ym, count(*) AS loans,
         """ + _grid("avg(f.paid)") + """ AS paid_share, any_value(m."TONE") AS tone
  FROM frame f
  LEFT JOIN monthly m ON m.ym = strftime(f.issue_d, '%Y-%m') AND m.state = f.addr_state
  GROUP BY 1, 2
)
SELECT state, count(*) AS months, CAST(sum(loans) AS BIGINT) AS loans,
       CASE WHEN count(*) >= 3 AND NOT isnan(corr(tone, paid_share))
            THEN """ + _grid("corr(tone, paid_share)") + """ END AS tone_paid_corr
FROM cells WHERE tone IS NOT NULL AND paid_share IS NOT NULL GROUP BY 1"""

# Job name -> reference SQL.
NEWS_THEME_TONE_SQL = "WITH " + NEWS_ASSIGNED_CTE + """,
themes AS (
  SELECT line_id, UNNEST(list_distinct(list_filter(string_split(f[4], ';'), lambda x: x <> ''))) AS theme
  FROM study
)
SELECT state, theme, count(*) AS records, """ + _grid("avg(tone)") + """ AS tone
FROM assigned JOIN themes USING (line_id) GROUP BY 1, 2"""

TONE_LEAD_LAG_BY_STATE_SQL = "WITH " + TYPED_LOANS_CTE + "," + _TONE_FOR_LOANS + f""",
shares AS (
  SELECT addr_state AS state, issue_d, avg(paid) AS share FROM clean WHERE issue_d IS NOT NULL GROUP BY 1, 2
),
lags AS (SELECT CAST(UNNEST(range(-3, 4)) AS INTEGER) AS lag),
pairs AS (
  SELECT m.state, lag, m."TONE" AS tone, share
  FROM monthly m CROSS JOIN lags
  JOIN shares s ON s.state = m.state AND s.issue_d = CAST(m.ym || '-01' AS DATE) + to_months(lag)
  WHERE m."TONE" IS NOT NULL
)
SELECT state, lag, count(tone) AS months,
       CASE WHEN count(tone) >= 3 AND min(tone) < max(tone) AND min(share) < max(share)
            THEN {_grid("corr(tone, share)")} END AS correlation
FROM (SELECT UNNEST({STATE_LIST}) AS state) CROSS JOIN lags LEFT JOIN pairs USING (state, lag)
GROUP BY 1, 2"""

_NUMBERS = [c for c in _PREDICTORS if c not in ("term", "sub_grade")]
_SHARE_GAP = "abs(finished / nullif(sum(finished) OVER whole, 0) - open / nullif(sum(open) OVER whole, 0))"

PREDICTOR_DRIFT_SQL = "WITH " + FRAME_CTE + f""",
followed AS (
  SELECT loan_status IN ('Fully Paid', 'Charged Off') AS done, t.*, p.* EXCLUDE (state, date),
         length(title) AS len_title, issue_d - earliest_cr_line AS len_cr_history,
         loan_amnt / nullif(annual_inc, 0) AS lfrac_inc, installment / nullif(annual_inc, 0) AS ifrac_inc,
         annual_inc / nullif(p.inc_L2, 0) AS ratio
  FROM typed t LEFT JOIN panel p ON t.issue_d = p.date AND t.addr_state = p.state
  WHERE loan_status IN ('Fully Paid', 'Charged Off', 'Current', 'In Grace Period', 'Late (16-30 days)',
                        'Late (31-120 days)', 'Default')
),
numbers AS (
  {" UNION ALL ".join(f"SELECT '{c}' AS predictor, done, CAST({c} AS DOUBLE) AS value FROM followed" for c in _NUMBERS)}
),
levels AS (
  SELECT 'term' AS predictor, done, term AS value FROM followed
  UNION ALL SELECT 'sub_grade', done, sub_grade FROM followed
),
number_counts AS (
  SELECT predictor, value, count(*) FILTER (WHERE done) AS finished, count(*) FILTER (WHERE NOT done) AS open
  FROM numbers WHERE value IS NOT NULL GROUP BY 1, 2
),
level_counts AS (
  SELECT predictor, value, count(*) FILTER (WHERE done) AS finished, count(*) FILTER (WHERE NOT done) AS open
  FROM levels WHERE value IS NOT NULL GROUP BY 1, 2
),
gaps AS (
  SELECT predictor, finished, open,
         abs(sum(finished) OVER so_far / nullif(sum(finished) OVER whole, 0)
             - sum(open) OVER so_far / nullif(sum(open) OVER whole, 0)) AS gap
  FROM number_counts
  WINDOW so_far AS (PARTITION BY predictor ORDER BY value), whole AS (PARTITION BY predictor)
),
found AS (
  SELECT predictor, sum(finished) AS finished, sum(open) AS open, max(gap) AS distance FROM gaps GROUP BY 1
  UNION ALL
  SELECT predictor, sum(finished), sum(open), {_grid("sum(gap) / 2")}
  FROM (SELECT *, {_SHARE_GAP} AS gap FROM level_counts WINDOW whole AS (PARTITION BY predictor)) GROUP BY 1
)
SELECT predictor, CAST(coalesce(finished, 0) AS BIGINT) AS finished, CAST(coalesce(open, 0) AS BIGINT) AS open, distance
FROM (SELECT UNNEST({list(_PREDICTORS)}) AS predictor) LEFT JOIN found USING (predictor)"""

ORACLES = {
    "news_records_ingest": NEWS_RECORDS_INGEST_SQL,
    "news_daily_tone": NEWS_DAILY_TONE_SQL,
    "news_daily_tone_paired": NEWS_DAILY_TONE_PAIRED_SQL,
    "news_monthly_tone": NEWS_MONTHLY_TONE_SQL,
    "news_monthly_tone_pooled": NEWS_MONTHLY_TONE_POOLED_SQL,
    "news_missing_days": NEWS_MISSING_DAYS_SQL,
    "news_file_quality": NEWS_FILE_QUALITY_SQL,
    "state_news_counts": STATE_NEWS_COUNTS_SQL,
    "saved_tone_monthly": SAVED_TONE_MONTHLY_SQL,
    "saved_tone_drift": SAVED_TONE_DRIFT_SQL,
    "news_daily_tone_stream": NEWS_DAILY_TONE_STREAM_SQL,
    "news_monthly_tone_stream": NEWS_MONTHLY_TONE_STREAM_SQL,
    "news_event_day_tone_stream": NEWS_EVENT_DAY_TONE_STREAM_SQL,
    "news_dedup_stream": NEWS_DEDUP_STREAM_SQL,
    "state_news_sliding_counts_stream": STATE_NEWS_SLIDING_COUNTS_STREAM_SQL,
    "loan_records_ingest": LOAN_RECORDS_INGEST_SQL,
    "loan_records_stream_ingest": LOAN_RECORDS_STREAM_INGEST_SQL,
    "clean_loans": CLEAN_LOANS_SQL,
    "clean_loans_file_refresh": CLEAN_LOANS_FILE_REFRESH_SQL,
    "clean_loans_with_tone": CLEAN_LOANS_WITH_TONE_SQL,
    "loan_duplicates": LOAN_DUPLICATES_SQL,
    "loan_field_quality": LOAN_FIELD_QUALITY_SQL,
    "loan_cohort_summary": LOAN_COHORT_SUMMARY_SQL,
    "series_current_values": SERIES_CURRENT_VALUES_SQL,
    "series_revision_merge": SERIES_REVISION_MERGE_SQL,
    "series_lags": SERIES_LAGS_SQL,
    "series_coverage": SERIES_COVERAGE_SQL,
    "macro_panel": MACRO_PANEL_SQL,
    "panel_unemployment_gaps": PANEL_UNEMPLOYMENT_GAPS_SQL,
    "model_frame": MODEL_FRAME_SQL,
    "model_frame_with_tone": MODEL_FRAME_WITH_TONE_SQL,
    "unmatched_loans": UNMATCHED_LOANS_SQL,
    "repaid_share_by_state_year": REPAID_SHARE_BY_STATE_YEAR_SQL,
    "state_month_loan_outcomes": STATE_MONTH_LOAN_OUTCOMES_SQL,
    "complete_cases_report": COMPLETE_CASES_REPORT_SQL,
    "repaid_share_by_grade_term": REPAID_SHARE_BY_GRADE_TERM_SQL,
    "tone_outcome_correlation": TONE_OUTCOME_CORRELATION_SQL,
    "news_theme_tone": NEWS_THEME_TONE_SQL,
    "tone_lead_lag_by_state": TONE_LEAD_LAG_BY_STATE_SQL,
    "predictor_drift": PREDICTOR_DRIFT_SQL,
}
