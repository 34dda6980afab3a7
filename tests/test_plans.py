"""Physical plans of the relational pipelines: JVM-only, pruned and broadcast."""

from __future__ import annotations

import os

from lendscope.operators import news as N
from lendscope.plans import tables as T

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_tone_is_jvm_only_and_pruned(spark, data_root):
    lines = spark.read.parquet(os.path.join(data_root, "sf0.01", "news_lines.parquet"))
    plan = _plan(N.daily_state_tone(lines))
    assert not any(p in plan for p in PYTHON_NODES)
    assert "HashAggregate" in plan and "BroadcastHashJoin" in plan
    assert "line_no" not in plan.split("ReadSchema")[1].split("\n")[0]
    assert "StringEndsWith(file_name,.gkg.csv)" in plan


def test_clean_loans_never_shuffle(spark, data_root):
    plan = _plan(T._clean(spark, os.path.join(data_root, "sf0.01")))
    assert "Exchange" not in plan
    assert not any(p in plan for p in PYTHON_NODES)


def test_model_frame_broadcasts_small_sides(spark, data_root):
    df = T.model_frame_with_tone(spark, os.path.join(data_root, "sf0.01"))
    plan = _plan(df)
    assert plan.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in plan.split("InMemoryTableScan")[0]
    assert not any(p in plan for p in PYTHON_NODES)
