"""End-to-end properties of the model jobs on the sf0.01 tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from lendscope.plans import models as M


def test_design_columns_and_split(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    design = M._design(spark, d, False)
    assert design.names[0] == "Intercept" and design.names[-1] == "ratio"
    assert design.names[1].startswith("term[T.")
    subs = [n for n in design.names if n.startswith("sub_grade[T.")]
    assert subs == sorted(subs)
    n = design.frame.count()
    split = M.holdout_split(spark, d)
    assert split.count() == n and split.where("is_train").count() == int(0.9 * n)
    tone = M._design(spark, d, True)
    assert tone.names[-1] == "TONE"


def test_approximate_neighbours_agree_with_exact(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    exact = M.knn_classifier(spark, d).withColumnRenamed("prediction", "exact")
    approx = M.approx_knn_classifier(spark, d).withColumnRenamed("prediction", "approx")
    j = exact.join(approx, ["loan_id", "k", "label"])
    rates = j.groupBy("k").agg(F.avg((F.col("exact") == F.col("approx")).cast("double")).alias("r"))
    assert all(r["r"] >= 0.95 for r in rates.collect())
    assert j.count() == exact.count()


def test_classifier_outputs_cover_test_rows(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    test_rows = M.holdout_split(spark, d).where("NOT is_train").count()
    assert M.logistic_classifier(spark, d).count() == test_rows
    assert M.linear_svc_classifier(spark, d).count() == test_rows
    trees = M.tree_depth_classifier(spark, d)
    assert trees.count() == 15 * test_rows
    forests = M.random_forest_classifier(spark, d)
    assert forests.select("n_trees", "max_depth").distinct().count() == 8
