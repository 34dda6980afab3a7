"""News tone: the worked example of state assignment and daily/monthly means."""

from __future__ import annotations

import datetime as dt

import pytest

from lendscope.operators import news as N

HEADER = "\t".join(["DATE", "NUMARTS", "COUNTS", "THEMES", "LOCATIONS", "PERSONS",
                    "ORGANIZATIONS", "TONE", "CAMEOEVENTIDS", "SOURCES", "SOURCEURLS"])


def _us(st):
    return f"2#n#US#US{st}#0#0#{st}"


def _foreign(code):
    return f"1#n#{code}#{code}#0#0#{code}"


def _rec(day, numarts, tone, locations, sources="a.example;b.example"):
    return "\t".join([day, str(numarts), "", "", locations, "", "", f"{tone},1,2",
                      "", sources, ""])


def news_example(spark):
    # Made-up news lines for this test.
    rows = [
        ("20130401.gkg.csv", HEADER),
        ("20130401.gkg.csv", _rec("20130401", 1, 2, _us("CA"))),
        ("20130401.gkg.csv", _rec("20130401", 1, 2, _us("CA"))),
        ("20130401.gkg.csv", HEADER),
        ("20130401.gkg.csv", _rec("20130401", 9, -4, ";".join([_us("CA"), _us("CA"), _us("NY")]))),
        ("20130401.gkg.csv", _rec("20130401", 1, 12, ";".join([_us("NY"), _foreign("CA")]))),
        ("20130401.gkg.csv", _rec("20130401", 1, 100, _foreign("CA"))),
        ("20130401.gkg.csv", _rec("20130401", 1, 100, ";".join(
            [_foreign("CA")] * 3 + [_us("TX")]))),
        ("20130401.gkg.csv", _rec("20130401", 1, 100, "")),
        ("20130401.gkg.csv", ""),
        ("20130401.gkg.csv", "short\tline\r"),
        ("20130402.gkg.csv", HEADER),
        ("20130402.gkg.csv", _rec("20130330", 1, 10, _us("CA")) + "\r"),
        ("20130402.gkgcounts.csv", "ignored"),
    ]
    data = [(i, f, i, line) for i, (f, line) in enumerate(rows)]
    return spark.createDataFrame(data, "line_id bigint, file_name string, line_no bigint, line string")


STATES = ("CA", "NY", "TX")
START, STOP = dt.date(2013, 4, 1), dt.date(2013, 4, 30)


def _table(df, key):
    return {tuple(r[k] for k in key): r for r in df.collect()}


def test_daily_tone_example(spark):
    d = _table(N.daily_state_tone(news_example(spark), STATES, START, STOP), ("date", "state"))
    day1, day2 = dt.date(2013, 4, 1), dt.date(2013, 4, 2)
    assert len(d) == 6
    assert d[(day1, "CA")]["tone"] == pytest.approx(3.0)
    assert d[(day1, "NY")]["tone"] == pytest.approx(4.0)
    assert d[(day1, "TX")]["tone"] is None
    assert d[(day2, "CA")]["tone"] == pytest.approx(10.0)
    assert d[(day2, "NY")]["tone"] is None


def test_paired_tone_example(spark):
    d = _table(N.daily_state_tone(news_example(spark), STATES, START, STOP, paired=True),
               ("date", "state"))
    assert d[(dt.date(2013, 4, 1), "CA")]["tone"] == pytest.approx(0.0)


def test_monthly_is_mean_of_daily_means(spark):
    daily = N.daily_state_tone(news_example(spark), STATES, START, STOP)
    m = _table(N.monthly_state_tone(daily), ("ym", "state"))
    assert m[("2013-04", "CA")]["TONE"] == pytest.approx(6.5)
    assert m[("2013-04", "NY")]["TONE"] == pytest.approx(4.0)
    assert m[("2013-04", "TX")]["TONE"] is None
    pooled = _table(N.pooled_monthly_tone(news_example(spark), STATES, START, STOP), ("ym", "state"))
    assert pooled[("2013-04", "CA")]["TONE"] == pytest.approx(22 / 5)


def test_counts_and_quality(spark):
    c = _table(N.state_news_counts(news_example(spark), STATES, START, STOP), ("date", "state"))
    assert c[(dt.date(2013, 4, 1), "CA")]["records"] == 4
    assert c[(dt.date(2013, 4, 1), "NY")]["toned"] == 2
    q = _table(N.news_file_quality(news_example(spark)), ("file_name",))
    f1 = q[("20130401.gkg.csv",)]
    assert (f1["lines"], f1["header_lines"], f1["blank_lines"], f1["short_lines"],
            f1["records"], f1["duplicate_records"]) == (11, 2, 1, 1, 7, 1)
    f2 = q[("20130402.gkg.csv",)]
    assert f2["late_records"] == 1 and f2["us_records"] == 1
    assert ("20130402.gkgcounts.csv",) not in q


def test_missing_days_and_map_round_trip(spark):
    lines = news_example(spark)
    missing = N.missing_news_days(spark, lines, START, dt.date(2013, 4, 5))
    assert sorted(r["day_key"] for r in missing.collect()) == ["20130403", "20130404", "20130405"]
    daily = N.daily_state_tone(lines, STATES, START, STOP)
    back = N.flatten_tone_map(N.daily_tone_map(daily))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, daily.collect()), key=str)


def test_approximate_aggregates(spark):
    med = _table(N.approx_daily_median(news_example(spark), STATES, START, STOP), ("date", "state"))
    r = med[(dt.date(2013, 4, 1), "CA")]
    assert r["n"] == 4 and r["median_tone"] in (2.0, -4.0, 12.0)
    src = _table(N.approx_distinct_sources(news_example(spark), STATES, START, STOP),
                 ("ym", "state"))
    assert src[("2013-04", "CA")]["records"] == 5
    assert src[("2013-04", "CA")]["distinct_sources"] == 2
