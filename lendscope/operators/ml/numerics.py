"""Distributed sums of small per-partition statistics, and distribution tails.

Solvers here never bring training rows to the driver: each partition reduces its
rows to a vector of sufficient statistics (a gradient, a p x p Gram block), the
vectors are summed by position in a tiny aggregation, and only the summed
vector (length ~p^2, p about 55) reaches the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def features_matrix(col: pd.Series) -> np.ndarray:
    """Stack an Arrow-converted array<double> column into a 2-D float64 matrix."""
    if len(col) == 0:
        return np.zeros((0, 0))
    return np.stack([np.asarray(v, dtype=np.float64) for v in col])


def sum_partition_stats(df: DataFrame, stat: Callable[[pd.DataFrame], np.ndarray],
                        length: int) -> np.ndarray:
    """Sum `stat(batch)` (a length-`length` vector) over all rows of `df`.

    Each task folds its Arrow batches into one vector and emits (position, value)
    rows; a position-keyed sum then adds the task vectors. The result has length
    `length` whatever the number of rows.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = np.zeros(length)
        for pdf in batches:
            if len(pdf):
                acc += stat(pdf)
        nz = np.nonzero(acc)[0]
        yield pd.DataFrame({"pos": nz.astype(np.int64), "v": acc[nz]})

    parts = df.mapInPandas(run, "pos long, v double")
    out = np.zeros(length)
    sums = parts.groupBy("pos").agg(F.sum("v").alias("v")).toArrow()
    out[sums["pos"].to_numpy()] = sums["v"].to_numpy()
    return out


def gram_statistics(design: DataFrame, p: int, features: str = "features") -> tuple[np.ndarray, np.ndarray, float]:
    """X'X, column sums and row count of a design (array<double> column)."""
    def stat(pdf: pd.DataFrame) -> np.ndarray:
        x = features_matrix(pdf[features])
        return np.concatenate([(x.T @ x).ravel(), x.sum(axis=0), [len(x)]])

    v = sum_partition_stats(design.select(features), stat, p * p + p + 1)
    return v[: p * p].reshape(p, p), v[p * p: p * p + p], v[-1]


def normal_two_sided_p(z: float) -> float:
    """Two-sided tail probability of the standard normal at z."""
    return math.erfc(abs(z) / math.sqrt(2.0))


def _gamma_series(a: float, x: float) -> float:
    term = total = 1.0 / a
    ap = a
    for _ in range(10000):
        ap += 1.0
        term *= x / ap
        total += term
        if abs(term) < abs(total) * 1e-16:
            break
    return total * math.exp(-x + a * math.log(x) - math.lgamma(a))


def _gamma_continued_fraction(a: float, x: float) -> float:
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, 10000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-16:
            break
    return math.exp(-x + a * math.log(x) - math.lgamma(a)) * h


def chi2_sf(x: float, df: float) -> float:
    """Upper tail of the chi-square distribution: Q(df/2, x/2)."""
    if x <= 0:
        return 1.0
    a, h = df / 2.0, x / 2.0
    if h < a + 1.0:
        return max(0.0, 1.0 - _gamma_series(a, h))
    return _gamma_continued_fraction(a, h)
