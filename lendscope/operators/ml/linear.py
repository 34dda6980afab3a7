"""Penalised linear classifiers on unscaled features with an unpenalised intercept.

Both minimise  1/2 ||w||^2 + C * sum(loss_i)  over training rows, y = +/-1:

* logistic loss  log(1 + exp(-y f(x)))
* squared hinge loss  max(0, 1 - y f(x))^2 (MLlib's `LinearSVC` has only the
  plain hinge)

Both are fitted by Newton's method (the generalised Hessian for the hinge), which
reaches the optimum to machine precision in a handful of iterations; first-order
solvers stall on unscaled money columns. Each iteration is one distributed pass
in which every partition sums its gradient and p x p Hessian, plus one pass that
scores a ladder of step sizes for the line search. Features are rescaled by their
largest magnitude for a well-conditioned solve; Newton steps are affine-invariant,
so the optimum is unchanged.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.operators.ml.numerics import features_matrix, sum_partition_stats

log = logging.getLogger(__name__)

STEPS = np.array([2.0 ** -i for i in range(0, 30)])


def predictor_vectors(df: DataFrame) -> DataFrame:
    """Rows with `x` = features without the intercept, as array<double>."""
    return df.withColumn("x", F.slice("features", 2, F.size("features") - 1))


def _column_scale(train: DataFrame, p: int) -> np.ndarray:
    row = train.select(*[F.max(F.abs(F.col("x")[j])).alias(f"m{j}") for j in range(p)]).first()
    s = np.array([float(row[f"m{j}"] or 0.0) for j in range(p)])
    s[s == 0] = 1.0
    return s


def _loss_terms(loss: str, m: np.ndarray):
    """Per-row loss, d loss / d m and d2 loss / d m2 at margins m = y f(x)."""
    if loss == "logistic":
        sig = 0.5 * (1.0 + np.tanh(-0.5 * m))
        return np.logaddexp(0.0, -m), -sig, sig * (1.0 - sig)
    viol = np.maximum(1.0 - m, 0.0)
    return viol ** 2, -2.0 * viol, 2.0 * (viol > 0)


@dataclass
class _Search:
    """Where the fit of one repetition stands; `before` is the last accepted point with its objective, step and gain."""

    theta: np.ndarray
    before: tuple[np.ndarray, float, np.ndarray, float] | None = None
    done: bool = False


def fit_repetitions(rows: DataFrame, loss: str, C: float = 1.0, max_iter: int = 100,
                    tol: float = 1e-18) -> list[tuple[np.ndarray, float]]:
    """Fit (w, b) minimising 1/2||w||^2 + C * sum(loss) once per repetition, all in the same passes.

    `trains_in` of a row says in which repetitions it counts. Each pass keeps one gradient
    and Hessian per repetition that still moves.
    """
    tr = predictor_vectors(rows).select("x", "label", "trains_in").persist()
    shape = tr.select(F.size("x").alias("p"), F.size("trains_in").alias("reps")).first()
    p, k = shape["p"], shape["p"] + 1
    s = _column_scale(tr, p)
    pen = np.append(1.0 / s ** 2, 0.0)
    searches = [_Search(np.zeros(k)) for _ in range(shape["reps"])]

    def sums(of: list[int], length: int, stat) -> np.ndarray:
        """`stat(repetition, z, y)` summed over its training rows, a line for each repetition in `of`."""
        def all_of(pdf: pd.DataFrame) -> np.ndarray:
            z = np.hstack([features_matrix(pdf["x"]) / s, np.ones((len(pdf), 1))])
            y = np.where(pdf["label"].to_numpy() > 0.5, 1.0, -1.0)
            used = features_matrix(pdf["trains_in"]) > 0
            return np.concatenate([stat(searches[r], z[used[:, r]], y[used[:, r]]) for r in of])

        return sum_partition_stats(tr, all_of, len(of) * length).reshape(len(of), length)

    def objective_terms(at: _Search, z: np.ndarray, y: np.ndarray) -> np.ndarray:
        lv, d1, d2 = _loss_terms(loss, y * (z @ at.theta))
        return np.concatenate([C * (z.T @ (d1 * y)), (C * (z.T @ (z * d2[:, None]))).ravel(), [np.sum(lv)]])

    def losses_along(at: _Search, z: np.ndarray, y: np.ndarray) -> np.ndarray:
        m, dm = y * (z @ at.before[0]), y * (z @ at.before[2])
        return np.array([np.sum(_loss_terms(loss, m + t * dm)[0]) for t in STEPS])

    for _ in range(max_iter):
        moving = [r for r, at in enumerate(searches) if not at.done]
        if not moving:
            break
        too_far = []
        for r, v in zip(moving, sums(moving, k + k * k + 1, objective_terms), strict=True):
            at = searches[r]
            f = 0.5 * np.sum(pen * at.theta ** 2) + C * v[-1]
            if at.before is not None and not f <= at.before[1] - 1e-4 * at.before[3]:
                too_far.append(r)
                continue
            grad, hess = pen * at.theta + v[:k], np.diag(pen) + v[k:-1].reshape(k, k)
            d = -np.linalg.lstsq(hess, grad, rcond=None)[0]
            dec = -(grad @ d)
            if dec <= tol * max(1.0, abs(f)):
                at.done = True
                continue
            at.before = (at.theta, f, d, dec)
            at.theta = at.theta + d
        # Where the full Newton step did not decrease enough, a ladder of shorter steps from the
        # last point is scored in one pass; the first that does is taken, or else the best one.
        for r, v in zip(too_far, sums(too_far, len(STEPS), losses_along) if too_far else [], strict=True):
            at = searches[r]
            theta, f, d, dec = at.before
            cand = 0.5 * np.sum(pen * (theta + STEPS[:, None] * d) ** 2, axis=1) + C * v
            ok = np.nonzero(cand <= f - 1e-4 * STEPS * dec)[0]
            at.done = not len(ok) and cand.min() >= f
            at.theta = theta if at.done else theta + STEPS[ok[0] if len(ok) else int(np.argmin(cand))] * d
            at.before = None
    else:
        log.warning("%s classifier: stopped after %d Newton iterations", loss, max_iter)
    tr.unpersist()
    return [(at.theta[:p] / s, float(at.theta[p])) for at in searches]


def fit_linear(train: DataFrame, loss: str, C: float = 1.0, max_iter: int = 100,
               tol: float = 1e-18) -> tuple[np.ndarray, float]:
    """Fit (w, b) minimising 1/2||w||^2 + C * sum(loss) on unscaled features."""
    return fit_repetitions(train.withColumn("trains_in", F.array(F.lit(True))), loss, C, max_iter, tol)[0]


def margin_of(w: np.ndarray, b: float) -> Column:
    """w.x + b of a row with predictors `x`."""
    products = F.zip_with("x", F.array(*[F.lit(float(v)) for v in w]), lambda a, c: a * c)
    return F.aggregate(products, F.lit(0.0), lambda total, v: total + v) + F.lit(b)


def linear_predictions(train: DataFrame, test: DataFrame, loss: str, C: float = 1.0) -> DataFrame:
    """(loan_id, label, prediction) of test rows; prediction 1 when w.x + b > 0."""
    margin = margin_of(*fit_linear(train, loss, C))
    return predictor_vectors(test).select(
        "loan_id", F.col("label").cast("int").alias("label"),
        (margin > 0).cast("int").alias("prediction"))


def repeated_linear_predictions(rows: DataFrame, loss: str, C: float = 1.0) -> DataFrame:
    """(loan_id, label, rep, prediction) of every row in each repetition that it doesn't train in."""
    held_out = [F.when(~F.col("trains_in")[rep], (margin_of(w, b) > 0).cast("int"))
                for rep, (w, b) in enumerate(fit_repetitions(rows, loss, C))]
    return predictor_vectors(rows).select(
        "loan_id", F.col("label").cast("int").alias("label"),
        F.posexplode(F.array(*held_out)).alias("rep", "prediction")).where("prediction IS NOT NULL")


def logistic_predictions(train: DataFrame, test: DataFrame, C: float = 1.0) -> DataFrame:
    """L2-penalised logistic classifier with an unpenalised intercept."""
    return linear_predictions(train, test, "logistic", C)


def svc_predictions(train: DataFrame, test: DataFrame, C: float = 1.0) -> DataFrame:
    """Squared-hinge linear SVM with an unpenalised intercept."""
    return linear_predictions(train, test, "squared_hinge", C)
