"""Design matrix of the repayment formula, and its degenerate columns.

Rows missing the label or any predictor are dropped first; the levels of each
categorical predictor are then found among the remaining rows, and each level but
the alphabetically first becomes a 0/1 column. An intercept column comes first,
then the dummies, then numeric predictors as they are (unscaled).

The feature vector is built with JVM expressions (`array`, `when`) in the same
scan; only the distinct levels of the two categorical columns reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.config import CATEGORICAL_PREDICTORS, FORMULA_PREDICTORS, LABEL, TONE_PREDICTOR

# Refuse to dummy-code a column with more distinct levels than this.
MAX_LEVELS = 1000


@dataclass
class Design:
    """A built design: rows (id, label, features) and the column names."""

    frame: DataFrame
    names: list[str]
    rows_in: int | None = None
    levels: dict[str, list[str]] = field(default_factory=dict)

    @property
    def width(self) -> int:
        return len(self.names)


def predictors(with_tone: bool) -> list[str]:
    """Formula predictors, with TONE appended last when requested."""
    return list(FORMULA_PREDICTORS) + ([TONE_PREDICTOR] if with_tone else [])


def complete_rows(frame: DataFrame, cols: list[str], label: str = LABEL) -> DataFrame:
    """Rows with the label and every given predictor non-NULL."""
    cond = F.col(label).isNotNull()
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return frame.where(cond)


def category_levels(rows: DataFrame, col: str) -> list[str]:
    """Sorted distinct levels of a categorical column (bounded by MAX_LEVELS)."""
    levels = [r[0] for r in rows.select(col).distinct().limit(MAX_LEVELS + 1).collect()]
    if len(levels) > MAX_LEVELS:
        raise ValueError(f"{col} has more than {MAX_LEVELS} levels")
    return sorted(levels)


def build_design(frame: DataFrame, preds: list[str], id_col: str = "loan_id",
                 label: str = LABEL) -> Design:
    """Design rows (id, label double, features array<double>) and column names."""
    rows = complete_rows(frame, preds, label)
    levels = {c: category_levels(rows, c) for c in CATEGORICAL_PREDICTORS if c in preds}
    names = ["Intercept", *(f"{c}[T.{lvl}]" for c, known in levels.items() for lvl in known[1:]),
             *(c for c in preds if c not in levels)]
    out = rows.select(F.col(id_col).cast("bigint").alias(id_col), F.col(label).cast("double").alias("label"),
                      coded(preds, levels).alias("features"))
    return Design(out, names, levels=levels)


def coded(preds: list[str], levels: dict[str, list[str]]) -> Column:
    """The design row of a loan under given category levels."""
    dummies = [F.when(F.col(c) == lvl, 1.0).otherwise(0.0) for c, known in levels.items() for lvl in known[1:]]
    return F.array(F.lit(1.0), *dummies, *(F.col(c).cast("double") for c in preds if c not in levels))


def fits_design(preds: list[str], levels: dict[str, list[str]]) -> Column:
    """Whether a loan has all predictors, and only category levels that the design knows."""
    known = [F.col(c).isin(found) for c, found in levels.items()]
    return F.coalesce(reduce(and_, [*known, *(F.col(c).isNotNull() for c in preds if c not in levels)]), F.lit(False))


def degenerate_columns(gram: np.ndarray, sums: np.ndarray, n: float, names: list[str],
                       tol: float = 1e-9) -> list[tuple[str, str]]:
    """(column, kind) for constant and collinear design columns.

    Constant: a non-intercept column with zero variance. Collinear: a column that
    is, up to `tol`, a linear combination of the columns before it (sequential
    Cholesky on the scaled Gram matrix).
    """
    p = len(names)
    out: list[tuple[str, str]] = []
    if n <= 0:
        return [(nm, "constant") for nm in names[1:]]
    mean = sums / n
    var = np.diag(gram) / n - mean ** 2
    scale = np.sqrt(np.maximum(np.diag(gram), 1e-300))
    g = gram / np.outer(scale, scale)
    kept: list[int] = []
    L = np.zeros((p, p))
    for j in range(p):
        if j > 0 and var[j] <= tol * max(np.diag(gram)[j] / n, 1e-300):
            out.append((names[j], "constant"))
            continue
        row = np.zeros(len(kept))
        for a, k in enumerate(kept):
            row[a] = (g[k, j] - L[a, :a] @ row[:a]) / L[a, a]
        r = g[j, j] - row @ row
        if r <= tol:
            out.append((names[j], "collinear"))
            continue
        a = len(kept)
        L[a, :a] = row
        L[a, a] = np.sqrt(r)
        kept.append(j)
    return out


def separating_columns(design: Design) -> list[tuple[str, str]]:
    """(column, "separating") for 0/1 dummy columns whose rows all share one label.

    Such a level predicts its rows perfectly, so the maximum-likelihood estimate
    of its coefficient is infinite and the fit cannot converge. One distributed
    aggregation over (column, value, label) counts; only one row per dummy column
    reaches the driver.
    """
    dummies = [i for i, n in enumerate(design.names) if "[T." in n]
    if not dummies:
        return []
    ex = design.frame.select("label", F.posexplode("features").alias("j", "v"))
    stats = (ex.where(F.col("j").isin(dummies) & (F.col("v") == 1.0))
             .groupBy("j").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("pos"))
             .collect())
    return [(design.names[r["j"]], "separating") for r in sorted(stats, key=lambda r: r["j"])
            if r["pos"] == 0 or r["pos"] == r["n"]]
