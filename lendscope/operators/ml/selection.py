"""Model comparison by repeated hold-out and hard-label AUC.

A search draws one split, keeps train and test rows checkpointed for all
candidates, and scores each candidate by fitting, predicting and scoring it under
one wall-clock timer. Candidates that share work are fitted once: one neighbour
search serves all five k, one forest serves every number of trees and depth, and one
exact tree grown with the loosest limits serves every minimum split size or depth cap. Those candidates each report the shared
time, flagged in `shared_time`.
"""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.operators.ml.forests import forest_predictions, repeated_forest_predictions
from lendscope.operators.ml.linear import logistic_predictions, repeated_linear_predictions, svc_predictions
from lendscope.operators.ml.metrics import hard_label_auc
from lendscope.operators.ml.neighbors import KS, knn_predictions
from lendscope.operators.ml.split import holdout_split
from lendscope.operators.ml.trees import (
    Variant,
    grow_tree,
    predict_variants,
    variant_reports,
)
from lendscope.session import ensure_checkpoint_dir

log = logging.getLogger(__name__)

FOREST_SIZES = (10, 30, 100, 150)
FOREST_DEPTHS = (1, 2)
MIN_SPLITS = (5, 10, 15, 20, 30, 50)
DEPTH_CAPS = tuple(range(10, 151, 10))
DEPTH_MIN_SPLIT = 50

BREADTH_GRID = (["Logit", "LinearSVC"] + [f"KNN{k}" for k in KS]
                + [f"RF{n}_{d}" for n in FOREST_SIZES for d in FOREST_DEPTHS]
                + [f"DT{m}" for m in MIN_SPLITS])
DEPTH_GRID = [f"DT{DEPTH_MIN_SPLIT}_{d}" for d in DEPTH_CAPS]

SCORE_SCHEMA = "model string, auc double, runtime_s double, shared_time boolean"


@dataclass
class Score:
    model: str
    auc: float | None
    runtime_s: float
    shared_time: bool = False
    predictions: DataFrame | None = None


def split_design(design: DataFrame, seed: int, rep: int, frac: float = 0.9) -> tuple[DataFrame, DataFrame]:
    """Checkpointed train and test rows of one hold-out draw."""
    ensure_checkpoint_dir(design.sparkSession)
    s = holdout_split(design, "loan_id", frac, seed, rep).checkpoint()
    return s.where("is_train").drop("is_train"), s.where("NOT is_train").drop("is_train")


def _auc(preds: DataFrame) -> float | None:
    return hard_label_auc(preds).first()["auc"]


def _timed(fn):
    t0 = time.perf_counter()
    out = fn()
    return out, time.perf_counter() - t0


def evaluate_model(name: str, fit_predict, train: DataFrame, test: DataFrame) -> Score:
    """Fit, predict and score one candidate under one wall-clock timer.

    `fit_predict(train, test)` returns (loan_id, label, prediction) rows; the AUC
    action runs inside the timer, so the time covers the whole fit and scoring.
    """
    start = time.perf_counter()
    predictions = fit_predict(train, test)
    auc = _auc(predictions)
    return Score(name, auc, time.perf_counter() - start, predictions=predictions)


def evaluate_family(names: dict[tuple, str], keys: list[str], fit_predict, train: DataFrame, test: DataFrame) -> list[Score]:
    """Scores of candidates that one fit serves, told apart by the values of `keys`; all report its time."""
    start = time.perf_counter()
    predictions = fit_predict(train, test)
    found = {tuple(r[k] for k in keys): r["auc"] for r in hard_label_auc(predictions, keys).collect()}
    spent = time.perf_counter() - start
    return [Score(name, found.get(key), spent, True,
                  predictions.where(" AND ".join(f"{k} = {v}" for k, v in zip(keys, key, strict=True))))
            for key, name in names.items()]


def score_breadth(spark: SparkSession, train: DataFrame, test: DataFrame,
                  seed: int = 42) -> list[Score]:
    """Scores of the 21 breadth candidates on one split, in grid order."""
    def forests(tr: DataFrame, te: DataFrame) -> DataFrame:
        return forest_predictions(tr, te, FOREST_SIZES, FOREST_DEPTHS, seed)

    def trees(tr: DataFrame, te: DataFrame) -> DataFrame:
        return predict_variants(grow_tree(spark, tr, min(MIN_SPLITS)), te, [Variant(m, m, None) for m in MIN_SPLITS])

    scores = [evaluate_model("Logit", logistic_predictions, train, test),
              evaluate_model("LinearSVC", svc_predictions, train, test),
              *evaluate_family({(k,): f"KNN{k}" for k in KS}, ["k"], knn_predictions, train, test),
              *evaluate_family({(n, d): f"RF{n}_{d}" for n in FOREST_SIZES for d in FOREST_DEPTHS},
                               ["n_trees", "max_depth"], forests, train, test),
              *evaluate_family({(m,): f"DT{m}" for m in MIN_SPLITS}, ["variant"], trees, train, test)]
    return sorted(scores, key=lambda s: BREADTH_GRID.index(s.model))


def score_repetitions(spark: SparkSession, rows: DataFrame, reps: int, seed: int = 42) -> list[tuple[int, str, float | None, float]]:
    """The 21 breadth candidates over the splits in `trains_in`: (rep, model, auc, runtime_s).

    Splits share their passes: gradients, class counts and trees are kept per repetition, and
    every family's scores take one job. A repetition reports an equal share of the family's time,
    so that times add up over the repetitions.
    """
    def part(used: bool) -> DataFrame:
        return rows.select("*", F.posexplode("trains_in").alias("root", "used")).where(F.col("used") == used)

    def neighbours() -> DataFrame:
        return reduce(DataFrame.unionByName, [
            knn_predictions(rows.where(F.col("trains_in")[r]), rows.where(~F.col("trains_in")[r])).withColumn("rep", F.lit(r))
            for r in range(reps)])

    def trees() -> DataFrame:
        tree = grow_tree(spark, part(True), min(MIN_SPLITS), roots=reps)
        return predict_variants(tree, part(False), [Variant(m, m, None) for m in MIN_SPLITS]).withColumnRenamed("root", "rep")

    families = [
        ({(): "Logit"}, [], lambda: repeated_linear_predictions(rows, "logistic")),
        ({(): "LinearSVC"}, [], lambda: repeated_linear_predictions(rows, "squared_hinge")),
        ({(k,): f"KNN{k}" for k in KS}, ["k"], neighbours),
        ({(n, d): f"RF{n}_{d}" for n in FOREST_SIZES for d in FOREST_DEPTHS}, ["n_trees", "max_depth"],
         lambda: repeated_forest_predictions(rows, FOREST_SIZES, FOREST_DEPTHS, seed)),
        ({(m,): f"DT{m}" for m in MIN_SPLITS}, ["variant"], trees),
    ]
    scores = []
    for names, keys, predict in families:
        start = time.perf_counter()
        found = {(r["rep"], *(r[k] for k in keys)): r["auc"] for r in hard_label_auc(predict(), ["rep", *keys]).collect()}
        spent = (time.perf_counter() - start) / reps
        scores += [(rep, name, found.get((rep, *key)), spent) for rep in range(reps) for key, name in names.items()]
    return sorted(scores, key=lambda s: (s[0], BREADTH_GRID.index(s[1])))


def score_depth(spark: SparkSession, train: DataFrame, test: DataFrame) -> list[Score]:
    """Scores of the 15 depth caps of the minimum-split-50 tree, in grid order."""
    variants = [Variant(d, DEPTH_MIN_SPLIT, d) for d in DEPTH_CAPS]

    def trees():
        tree = grow_tree(spark, train, DEPTH_MIN_SPLIT)
        for r in variant_reports(tree, variants).collect():
            log.info("depth cap %s: depth reached %s, cap reached %s",
                     r["max_depth"], r["depth_reached"], r["cap_reached"])
        return {r["variant"]: r["auc"] for r in
                hard_label_auc(predict_variants(tree, test, variants), ["variant"]).collect()}

    by_d, t = _timed(trees)
    return [Score(f"DT{DEPTH_MIN_SPLIT}_{d}", by_d.get(d), t, True) for d in DEPTH_CAPS]


def scoreboard(spark: SparkSession, scores: list[Score], digits: int | None = 5) -> DataFrame:
    rows = [(s.model, None if s.auc is None else (round(s.auc, digits) if digits else s.auc),
             float(s.runtime_s), s.shared_time) for s in scores]
    return spark.createDataFrame(rows, SCORE_SCHEMA)


def pick_winner(scores: list[Score], tie: str = "grid") -> Score | None:
    """Highest AUC; ties go to grid order (or to the slowest with tie='slowest')."""
    best = None
    for s in scores:
        if s.auc is None:
            continue
        if best is None or s.auc > best.auc or (
                tie == "slowest" and s.auc == best.auc and s.runtime_s > best.runtime_s):
            best = s
    return best


def winners_table(spark: SparkSession, boards: dict[str, DataFrame]) -> DataFrame:
    """One row per search: the winning model and its AUC, ties to grid order.

    Each scoreboard is small (one row per candidate); the grid order is its row
    order, carried as an explicit index.
    """
    out = []
    for name, board in boards.items():
        rows = board.collect()
        scores = [Score(r["model"], r["auc"], r["runtime_s"]) for r in rows]
        w = pick_winner(scores)
        out.append((name, w.model if w else None, w.auc if w else None))
    return spark.createDataFrame(out, "search string, model string, auc double")


def scores_by_group(winner: Score, groups: DataFrame, by: str) -> DataFrame:
    """Held-out hits and hard-label AUC of a scored candidate per group of loans (loan_id, `by`).

    The counts are those of the run that chose it: summed over the groups, they give its score there.
    """
    repaid, hit = F.col("label") == 1, F.col("label") == F.col("prediction")
    counts = winner.predictions.join(groups, "loan_id").groupBy(by).agg(
        F.count(F.lit(1)).alias("loans"), F.count_if(repaid).alias("repaid"),
        F.count_if(repaid & hit).alias("repaid_hits"), F.count_if(~repaid & hit).alias("unpaid_hits"))
    auc = (F.try_divide("repaid_hits", "repaid") + F.try_divide("unpaid_hits", F.col("loans") - F.col("repaid"))) / 2
    return counts.select(by, F.lit(winner.model).alias("model"), "loans", "repaid", "repaid_hits", "unpaid_hits", auc.alias("auc"))


def mean_scoreboard(runs: DataFrame) -> DataFrame:
    """Per model: mean AUC rounded once to 5 decimals and summed runtime."""
    return runs.groupBy("model").agg(F.round(F.avg("auc"), 5).alias("auc"),
                                     F.sum("runtime_s").alias("runtime_s"))
