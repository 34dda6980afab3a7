"""Approximate aggregates stay within their stated error on the sf0.01 tables."""

from __future__ import annotations

import os

from compare import duck
from lendscope.plans import tables as T
from lendscope.plans.oracle_sql import NEWS_ASSIGNED_CTE


def test_median_is_a_central_tone(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    got = {(r["date"], r["state"]): (r["n"], r["median_tone"])
           for r in T.approx_daily_tone_median(spark, d).collect()}
    rows = duck(d).execute("WITH " + NEWS_ASSIGNED_CTE + """
        SELECT date, state, list(tone) FROM assigned WHERE tone IS NOT NULL GROUP BY 1, 2""").fetchall()
    assert len(rows) == len(got)
    for date, state, tones in rows:
        n, m = got[(date, state)]
        assert n == len(tones) and m in tones
        assert sum(t <= m for t in tones) >= 0.49 * n and sum(t >= m for t in tones) >= 0.49 * n


def test_distinct_sources_within_five_percent(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    got = {(r["ym"], r["state"]): (r["records"], r["distinct_sources"])
           for r in T.approx_distinct_sources(spark, d).collect()}
    rows = duck(d).execute("WITH " + NEWS_ASSIGNED_CTE + """,
        src AS (SELECT strftime(date, '%Y-%m') AS ym, state, line_id,
                       list_filter(string_split(sources, ';'), lambda s: s <> '') AS s
                FROM assigned)
        SELECT ym, state, count(*) AS records,
               len(list_distinct(flatten(list(s)))) AS exact
        FROM src GROUP BY 1, 2""").fetchall()
    assert len(rows) == len(got)
    for ym, state, records, exact in rows:
        r, approx = got[(ym, state)]
        assert r == records
        assert abs(approx - exact) <= 0.05 * exact
