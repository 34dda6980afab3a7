"""Parsing expressions on raw text, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lendscope.functions import (
    location_countries,
    location_states,
    parse_decimal,
    parse_int_strict,
    parse_month_text,
    parse_percent,
    tone_score,
)


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


def test_decimal_parsing(spark):
    assert _one(spark, parse_decimal, " 65000.0 ") == 65000.0
    assert _one(spark, parse_decimal, "0") == 0.0
    assert _one(spark, parse_decimal, "1e5") is None
    assert _one(spark, parse_decimal, "n/a") is None
    assert _one(spark, parse_decimal, "") is None
    assert _one(spark, parse_decimal, None) is None


def test_percent_parsing(spark):
    assert _one(spark, parse_percent, " 10.65%") == 10.65
    assert _one(spark, parse_percent, "83.7%") == 83.7
    assert _one(spark, parse_percent, "83.7") == 83.7
    assert _one(spark, parse_percent, "%") is None


def test_month_parsing(spark):
    assert _one(spark, parse_month_text, "Dec-2011") == dt.date(2011, 12, 1)
    assert _one(spark, parse_month_text, "Jan-85") is None
    assert _one(spark, parse_month_text, "dec-2011") is None
    assert _one(spark, parse_month_text, "Foo-2011") is None
    assert _one(spark, parse_month_text, " Dec-2011") is None
    assert _one(spark, parse_month_text, "Jan-0000") is None


def test_int_parsing(spark):
    assert _one(spark, parse_int_strict, "-12") == -12
    assert _one(spark, parse_int_strict, "99999999999") is None
    assert _one(spark, parse_int_strict, "1.0") is None
    assert _one(spark, parse_int_strict, "") is None


def test_tone_score(spark):
    assert _one(spark, tone_score, "-1.5,2,3") == -1.5
    assert _one(spark, tone_score, "2") == 2.0
    for bad in ("", "-", "NaN,1", "inf,2", "abc"):
        assert _one(spark, tone_score, bad) is None


def test_location_tokens(spark):
    locs = "2#n#US#USCA#0#0#CA;1#n#CA#CA#0#0#CA"
    row = spark.createDataFrame([(locs,)], "v string").select(
        location_countries("v").alias("c"), location_states("v").alias("s")).first()
    assert row["c"] == ["US", "CA", None]
    assert row["s"] == ["CA", "CA", None]


def _py_decimal(t):
    import re

    if t is None:
        return None
    s = t.strip(" ")
    return float(s) if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", s) else None


def _py_month(t):
    import re

    months = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
    if t is None or not re.fullmatch(r"[A-Z][a-z]{2}-[0-9]{4}", t) or t[:3] not in months:
        return None
    year = int(t[4:])
    return dt.date(year, months.index(t[:3]) + 1, 1) if year >= 1 else None


def test_parsers_match_python_on_generated_text(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    alphabet = st.sampled_from(list("0123456789 .+-eE%abJanFebDecOct\t"))
    texts = st.lists(st.one_of(st.none(), st.text(alphabet, max_size=9),
                               st.from_regex(r"[A-Z][a-z]{2}-[0-9]{4}", fullmatch=True)),
                     min_size=1, max_size=60)

    @settings(max_examples=8, deadline=None, derandomize=True,
              suppress_health_check=list(HealthCheck))
    @given(texts)
    def check(values):
        df = spark.createDataFrame([(v,) for v in values], "v string")
        rows = df.select("v", parse_decimal("v").alias("d"), parse_month_text("v").alias("m"),
                         parse_percent("v").alias("p")).collect()
        for r in rows:
            assert r["d"] == _py_decimal(r["v"])
            assert r["m"] == _py_month(r["v"])
            before = None if r["v"] is None else r["v"].split("%")[0]
            assert r["p"] == _py_decimal(before)

    check()
