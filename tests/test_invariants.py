"""Design coding and invariance to partitioning."""

from __future__ import annotations

import os

from lendscope.operators import news as N
from lendscope.operators.ml.design import build_design


def test_dummy_coding_drops_first_level(spark):
    # Made-up model rows for this test.
    rows = [(i, 1, lvl, " 36 months", 1.0) for i, lvl in enumerate("AAABCC")]
    rows.append((9, 0, "Z", None, 2.0))
    frame = spark.createDataFrame(rows, "loan_id long, paid int, sub_grade string, term string, x double")
    import lendscope.operators.ml.design as D

    old = D.CATEGORICAL_PREDICTORS
    d = build_design(frame, ["term", "sub_grade", "x"])
    assert D.CATEGORICAL_PREDICTORS == old
    assert d.names == ["Intercept", "sub_grade[T.B]", "sub_grade[T.C]", "x"]
    feats = {r["loan_id"]: r["features"] for r in d.frame.collect()}
    assert 9 not in feats
    assert feats[0] == [1.0, 0.0, 0.0, 1.0] and feats[3] == [1.0, 1.0, 0.0, 1.0]


def test_daily_tone_ignores_partitioning(spark, data_root):
    lines = spark.read.parquet(os.path.join(data_root, "odd", "news_lines.parquet"))
    a = sorted(map(tuple, N.daily_state_tone(lines.repartition(1)).collect()), key=str)
    b = sorted(map(tuple, N.daily_state_tone(lines.repartition(7, "line")).collect()), key=str)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[:2] == y[:2]
        assert (x[2] is None and y[2] is None) or abs(x[2] - y[2]) <= 1e-9 * max(1.0, abs(x[2]))
