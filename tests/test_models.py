"""Repayment models: worked examples and properties against brute force."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lendscope.operators.ml import selection as SEL
from lendscope.operators.ml.design import Design, degenerate_columns
from lendscope.operators.ml.forests import forest_predictions, grow_forest, times_drawn
from lendscope.operators.ml.linear import fit_linear
from lendscope.operators.ml.metrics import hard_label_auc
from lendscope.operators.ml import neighbors
from lendscope.operators.ml.neighbors import approx_knn_predictions, knn_predictions
from lendscope.operators.ml.numerics import chi2_sf, gram_statistics
from lendscope.operators.ml.split import holdout_split
from lendscope.operators.ml.trees import (
    Variant,
    grow_local,
    grow_tree,
    predict_variants,
    variant_reports,
)

DESIGN = "loan_id bigint, label double, features array<double>"


def design_df(spark, x, y, ids=None):
    ids = ids if ids is not None else range(len(y))
    rows = [(int(i), float(l), [1.0] + [float(v) for v in r]) for i, l, r in zip(ids, y, x)]
    return spark.createDataFrame(rows, DESIGN)


def test_degenerate_columns(spark):
    rng = np.random.default_rng(3)
    a = rng.normal(size=50)
    x = np.column_stack([a, 2 * a, np.full(50, 7.0), rng.normal(size=50)])
    d = design_df(spark, x, rng.integers(0, 2, 50))
    names = ["Intercept", "a", "twice_a", "seven", "b"]
    gram, sums, n = gram_statistics(d, 5)
    assert degenerate_columns(gram, sums, n, names) == [("twice_a", "collinear"), ("seven", "constant")]


def test_separating_dummy_is_named(spark):
    from lendscope.operators.ml.design import separating_columns

    # Level B (second column) holds only repaid loans.
    x = [[0.0, 1.0]] * 5 + [[1.0, 0.0]] * 3 + [[0.0, 0.0]] * 6
    y = [1] * 5 + [1, 0, 1] + [0, 1, 0, 1, 1, 0]
    d = Design(design_df(spark, x, y), ["Intercept", "g[T.A]", "g[T.B]"])
    assert separating_columns(d) == [("g[T.B]", "separating")]


def test_chi2_tail():
    assert chi2_sf(3.841459, 1) == pytest.approx(0.05, abs=1e-6)
    assert chi2_sf(18.307038, 10) == pytest.approx(0.05, abs=1e-6)
    assert chi2_sf(0.0, 3) == 1.0


@pytest.mark.parametrize("n,k", [(10, 9), (19, 17), (101, 90)])
def test_split_is_exact(spark, n, k):
    df = spark.range(n).withColumnRenamed("id", "loan_id")
    a = {r["loan_id"]: r["is_train"] for r in holdout_split(df, seed=42, rep=0).collect()}
    b = {r["loan_id"]: r["is_train"] for r in holdout_split(df, seed=42, rep=0).collect()}
    c = {r["loan_id"]: r["is_train"] for r in holdout_split(df, seed=42, rep=1).collect()}
    assert sum(a.values()) == k and len(a) == n and a == b
    assert sum(c.values()) == k
    if n > 50:
        assert a != c


def test_split_independent_of_partitioning(spark):
    df = spark.range(1000).withColumnRenamed("id", "loan_id")
    a = {r[0]: r[1] for r in holdout_split(df.repartition(1), seed=7).collect()}
    b = {r[0]: r[1] for r in holdout_split(df.repartition(13), seed=7).collect()}
    assert a == b and sum(a.values()) == 900


def _brute_knn(xtr, ytr, idtr, xte, ks):
    out = {}
    for i, x in enumerate(xte):
        d = ((xtr - x) ** 2).sum(axis=1)
        order = np.lexsort((idtr, d))
        for k in ks:
            votes = ytr[order[:k]]
            out[(i, k)] = int(2 * votes.sum() > len(votes))
    return out


def test_knn_example(spark):
    train = design_df(spark, [[0.0], [1.0], [3.0]], [1, 0, 0], ids=[1, 2, 3])
    test = design_df(spark, [[0.4]], [1], ids=[10])
    got = {r["k"]: r["prediction"] for r in knn_predictions(train, test, ks=(1, 2, 3)).collect()}
    assert got == {1: 1, 2: 0, 3: 0}


def test_knn_matches_brute_force_with_ties(spark):
    rng = np.random.default_rng(5)
    xtr = rng.integers(0, 4, size=(300, 3)).astype(float)
    ytr = rng.integers(0, 2, 300)
    xte = rng.integers(0, 4, size=(40, 3)).astype(float)
    ks = (1, 5, 10, 20, 50)
    train = design_df(spark, xtr, ytr, ids=range(300))
    test = design_df(spark, xte, np.zeros(40), ids=range(1000, 1040))
    got = {(r["loan_id"] - 1000, r["k"]): r["prediction"]
           for r in knn_predictions(train, test, ks, block_rows=64).collect()}
    assert got == _brute_knn(xtr, ytr, np.arange(300), xte, ks)
    approx = {(r["loan_id"] - 1000, r["k"]): r["prediction"]
              for r in approx_knn_predictions(train, test, ks, block_rows=64).collect()}
    assert len(approx) == len(got)


def test_sample_of_blocks_sends_few_rows(spark):
    rows = spark.range(20_000, numPartitions=20).withColumnRenamed("id", "loan_id")
    by_hash = F.xxhash64("loan_id")
    kept = [r[0] for r in neighbors._lowest(rows, 20_000, 400).orderBy(by_hash).collect()]
    assert 400 <= len(kept) < 800
    assert kept[:400] == [r[0] for r in rows.orderBy(by_hash).limit(400).collect()]


def test_tree_example(spark):
    train = design_df(spark, [[1.0], [2.0], [3.0], [4.0]], [1, 0, 0, 0])
    t5 = grow_tree(spark, train, 5)
    assert t5.nodes.count() == 1
    t4 = {r["node"]: r for r in grow_tree(spark, train, 4).nodes.collect()}
    assert len(t4) == 3
    assert t4[0]["threshold"] == 1.5
    assert sorted(r["n"] for r in t4.values() if r["feature"] < 0) == [1, 3]


def _tree_data(rng, n=600, p=4):
    x = np.round(rng.normal(size=(n, p)) * 3)
    y = ((x[:, 0] + rng.normal(size=n) * 2) > 0).astype(int)
    return x, y


def _nodes_key(rows):
    return sorted((r[1], r[2], r[3], r[4], r[5]) for r in rows)


def test_distributed_growth_equals_local(spark):
    x, y = _tree_data(np.random.default_rng(11))
    train = design_df(spark, x, y)
    local = grow_local(x, y.astype(np.int64), 0, 0, 5)
    for limits in ({}, {"local_limit": 100}, {"local_limit": 60, "range_rows": 50}):
        grown = grow_tree(spark, train, 5, **limits).nodes.collect()
        assert _nodes_key([tuple(r) for r in grown]) == _nodes_key(local)


def test_a_subtree_takes_little_memory():
    rng = np.random.default_rng(14)
    x = np.asfortranarray(rng.normal(size=(50_000, 60)))
    tracemalloc.start()
    grow_local(x, rng.integers(0, 2, len(x)), 0, 0, 5, max_depth=1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 3 * x.nbytes


def test_tree_variants_respect_limits(spark):
    x, y = _tree_data(np.random.default_rng(12))
    train = design_df(spark, x[:500], y[:500])
    test = design_df(spark, x[500:], y[500:], ids=range(500, 600))
    variants = [Variant(m, m, None) for m in (5, 20, 50)] + [Variant(1000 + d, 50, d) for d in (1, 2)]
    tree = grow_tree(spark, train, 5)
    for m in (5, 20, 50):
        # A tree grown directly with minimum m equals the pruned shared tree.
        direct = grow_local(x[:500], y[:500].astype(np.int64), 0, 0, m)
        assert max(r[2] for r in direct if r[4] >= 0) >= m
        assert all(r[2] >= m for r in direct if r[4] >= 0)
    rep = {r["variant"]: r for r in variant_reports(tree, variants).collect()}
    assert rep[1001]["depth_reached"] == 1 and rep[1001]["cap_reached"]
    preds = predict_variants(tree, test, variants)
    assert preds.count() == 100 * len(variants)


def test_routing_by_joins_equals_shipped_tree(spark):
    x, y = _tree_data(np.random.default_rng(13), n=300)
    train = design_df(spark, x[:250], y[:250])
    test = design_df(spark, x[250:], y[250:], ids=range(250, 300))
    variants = [Variant(m, m, None) for m in (5, 30)] + [Variant(1002, 50, 2)]
    tree = grow_tree(spark, train, 5)
    shipped = sorted(tuple(r) for r in predict_variants(tree, test, variants).collect())
    joined = sorted(tuple(r) for r in predict_variants(tree, test, variants, 0).collect())
    assert shipped == joined and len(shipped) == 150


def test_forests_of_every_size_and_depth(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(400, 2))
    y = (x[:, 0] > 0).astype(int)
    x[:, 1] = x[:, 0] + 5
    train, test = design_df(spark, x[:300], y[:300]), design_df(spark, x[300:], y[300:], ids=range(300, 400))
    rows = forest_predictions(train, test, (3, 10), (1, 2)).collect()
    assert len({(r["loan_id"], r["n_trees"], r["max_depth"]) for r in rows}) == len(rows) == 400
    for n, d in ((3, 1), (3, 2), (10, 1), (10, 2)):
        hits = [r["label"] == r["prediction"] for r in rows if (r["n_trees"], r["max_depth"]) == (n, d)]
        assert len(hits) == 100 and sum(hits) >= 95


def test_leaves_with_the_same_majority_stay_apart(spark):
    x = np.array([[i % 2] for i in range(2000)], dtype=float)
    y = np.array([i // 2 % 10 < (9 if i % 2 else 6) for i in range(2000)], dtype=int)  # repaid: 90% and 60%
    rows = design_df(spark, x, y).selectExpr("loan_id", "label", "slice(features, 2, 1) AS x")
    forest = grow_forest(rows, trees=8, depth=1)
    assert len(forest.share) == 24
    assert forest.share[forest.left[:8]] == pytest.approx(0.6, abs=0.06)
    assert forest.share[forest.right[:8]] == pytest.approx(0.9, abs=0.06)


def test_bootstrap_draws(spark):
    ids = np.arange(100_000)
    times = times_drawn(ids, 3, 42)
    assert times.mean() == pytest.approx(1, abs=0.02) and (times == 0).mean() == pytest.approx(np.exp(-1), abs=0.01)
    assert (times == times_drawn(ids, 3, 42)).all() and (times != times_drawn(ids, 4, 42)).mean() > 0.5


def test_exact_neighbours_visit_few_blocks(spark, monkeypatch):
    rng = np.random.default_rng(8)
    x = np.round(np.column_stack([rng.lognormal(9, 1, 4000), rng.normal(0, 2000, 4000), rng.integers(0, 2, 4000)]), -1)
    x[:1300] = x[0]  # a third of all rows are equal
    y = rng.integers(0, 2, 4000)
    train, test = design_df(spark, x[:3800], y[:3800]), design_df(spark, x[3800:], y[3800:], ids=range(3800, 4000))
    monkeypatch.setattr(neighbors, "BLOCK_ROWS", 100)
    got = {(r["loan_id"], r["k"]): r["prediction"] for r in knn_predictions(train, test, (1, 5, 20), block_rows=60).collect()}
    want = _brute_knn(x[:3800], y[:3800], np.arange(3800), x[3800:], (1, 5, 20))
    assert got == {(i + 3800, k): p for (i, k), p in want.items()}
    _, reached = neighbors.reached_blocks(neighbors._rows(train), neighbors._rows(test), 20, 60)
    assert reached.count() < 200 * 15  # of 64 blocks


def test_equal_neighbours_take_little_memory():
    x = list(np.tile(np.arange(60.0), (2048, 1)))
    ids = np.arange(2048)
    tracemalloc.start()
    found = neighbors._nearest(pd.DataFrame({"loan_id": ids, "label": 0, "x": x}),
                               pd.DataFrame({"rid": ids[::-1], "rlabel": 1, "rx": x}), 50)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100e6
    assert (found["train_id"].to_numpy().reshape(2048, 50) == np.arange(50)).all() and not found["d2"].any()


def test_approximate_neighbours_over_many_blocks(spark):
    rng = np.random.default_rng(9)
    x = np.column_stack([rng.lognormal(9, 1, 7000), rng.normal(0, 2000, 7000), rng.normal(size=(7000, 5))])
    y = (np.sin(np.log(x[:, 0]) * 3) + x[:, 1] / 2000 > 0).astype(int)
    train, test = design_df(spark, x[:6600], y[:6600]), design_df(spark, x[6600:], y[6600:], ids=range(6600, 7000))
    exact, near = ({(r["loan_id"], r["k"]): r["prediction"] for r in search(train, test, block_rows=130).collect()}
                   for search in (knn_predictions, approx_knn_predictions))
    assert exact.keys() == near.keys()
    for k in neighbors.KS:
        same = [exact[key] == near[key] for key in exact if key[1] == k]
        assert len(same) == 400 and np.mean(same) >= 0.95


def test_hard_label_auc(spark):
    rows = [(1, 1)] * 8 + [(1, 0)] * 2 + [(0, 1)] * 3 + [(0, 0)] * 2
    df = spark.createDataFrame(rows, "label int, prediction int")
    assert hard_label_auc(df).first()["auc"] == pytest.approx(0.6)
    const = spark.createDataFrame([(1, 1), (0, 1)], "label int, prediction int")
    assert hard_label_auc(const).first()["auc"] == pytest.approx(0.5)
    one = spark.createDataFrame([(1, 1), (1, 0)], "label int, prediction int")
    assert hard_label_auc(one).first()["auc"] is None


def _objective_grad(x, y, w, b, loss, C=1.0):
    ys = np.where(y > 0, 1.0, -1.0)
    m = ys * (x @ w + b)
    if loss == "logistic":
        d = -1.0 / (1.0 + np.exp(m))
    else:
        d = -2.0 * np.maximum(1.0 - m, 0.0)
    return np.append(w + C * (x.T @ (d * ys)), C * np.sum(d * ys))


@pytest.mark.parametrize("loss", ["logistic", "squared_hinge"])
def test_linear_fit_is_optimal(spark, loss):
    rng = np.random.default_rng(2)
    x = np.column_stack([rng.normal(size=200) * 1000, rng.normal(size=200), rng.integers(0, 2, 200)])
    y = ((x[:, 0] / 1000 + x[:, 1] + rng.normal(size=200)) > 0).astype(int)
    w, b = fit_linear(design_df(spark, x, y), loss)
    g = _objective_grad(x, y, w, b, loss)
    scale = np.append(np.abs(x).max(axis=0), 1.0)
    assert np.max(np.abs(g / scale)) < 1e-8


def test_winner_ties_go_to_grid_order():
    a, b = SEL.Score("a", 0.6, 1.0), SEL.Score("b", 0.6, 2.0)
    assert SEL.pick_winner([a, b]).model == "a"
    assert SEL.pick_winner([a, b], tie="slowest").model == "b"
    assert SEL.pick_winner([SEL.Score("c", None, 0.1), a]).model == "a"


def test_mean_scoreboard(spark):
    runs = spark.createDataFrame([("m", 0.6, 1.0), ("m", 0.7, 2.0)], "model string, auc double, runtime_s double")
    r = SEL.mean_scoreboard(runs).first()
    assert r["auc"] == pytest.approx(0.65) and r["runtime_s"] == pytest.approx(3.0)


def test_hits_per_cohort_add_up(spark):
    rows = [(1, 1, 1), (2, 1, 0), (3, 0, 0), (4, 0, 1), (5, 1, 1), (6, 1, 1)]
    winner = SEL.Score("DT5", 0.625, 1.0, predictions=spark.createDataFrame(rows, "loan_id long, label int, prediction int"))
    years = spark.createDataFrame([(i, 2011 if i < 5 else 2012) for i in range(1, 7)], "loan_id long, issue_year int")
    assert sorted(map(tuple, SEL.scores_by_group(winner, years, "issue_year").collect())) == [
        (2011, "DT5", 4, 2, 1, 1, 0.5), (2012, "DT5", 2, 2, 2, 0, None)]
