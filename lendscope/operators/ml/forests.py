"""Random forests of shallow Gini trees, all grown at once by Spark.

Every level of every tree takes one pass over the training rows. A task adds its rows
to class counts per (tree, node, feature, bin), the counts of all tasks are summed, and
the best split of each node is read off them. Rows are never copied or moved: how often
a row is in a tree's bootstrap sample comes from a hash of its id, and the node it has
reached from the splits so far. Feature values are binned at quantiles.

Leaves keep the class shares of their rows, also where both children of a node predict
the same class, as forests average shares and not classes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.operators.ml.linear import predictor_vectors
from lendscope.operators.ml.numerics import features_matrix, sum_partition_stats

MAX_BINS = 32
#: Chances that a row is drawn at most 0, 1, 2, ... times into a bootstrap sample as large as the table.
DRAWN_AT_MOST = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])


@dataclass
class Forest:
    """Nodes of all trees as arrays of the same length; a leaf is its own child, and `roots` come first."""

    feature: np.ndarray
    threshold: np.ndarray
    share: np.ndarray
    left: np.ndarray
    right: np.ndarray
    roots: np.ndarray

    def step(self, x: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The nodes that rows `x` reach from the nodes `at`."""
        rows = np.arange(len(x))
        return np.where(x[rows, self.feature[at]] <= self.threshold[at], self.left[at], self.right[at])


def times_drawn(ids: np.ndarray, tree: int, seed: int) -> np.ndarray:
    """How often each row is in the bootstrap sample of a tree: the same for a row in every pass."""
    with np.errstate(over="ignore"):
        h = ids.astype(np.uint64) + np.uint64((seed * 1_000_003 + tree + 1) * 0x9E3779B97F4A7C15 % 2**64)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
    return np.searchsorted(DRAWN_AT_MOST, (h >> np.uint64(11)) / 2.0**53, side="right")


def _thresholds(rows: DataFrame, reps: int, width: int, bins: int) -> list[list[np.ndarray]]:
    """Per repetition and feature, the values at which it may be split: its quantiles but for the largest value."""
    shares = [k / bins for k in range(bins + 1)]
    found = rows.agg(*[F.percentile_approx(F.when(F.col("trains_in")[r], F.col("x")[j]), shares, 10_000).alias(f"q{r}_{j}")
                       for r in range(reps) for j in range(width)]).first()
    cuts = [np.unique(np.array(q or [], dtype=np.float64))[:-1] for q in found]
    return [cuts[r * width:(r + 1) * width] for r in range(reps)]


def _best_split(counts: np.ndarray) -> tuple[int, int, np.ndarray, np.ndarray] | None:
    """Feature place, bin and child counts of the largest Gini decrease, from counts (feature, bin, class)."""
    left = np.cumsum(counts, axis=1)
    right = left[:, -1:, :] - left
    n_left, n_right = left.sum(axis=2), right.sum(axis=2)
    fit = (n_left > 0) & (n_right > 0)
    with np.errstate(all="ignore"):
        score = np.where(fit, (left**2).sum(axis=2) / n_left + (right**2).sum(axis=2) / n_right, -np.inf)
    j, b = np.unravel_index(np.argmax(score), score.shape)
    if not fit[j, b] or not counts[0].sum(axis=0).all():  # nothing to split, or one class only
        return None
    return int(j), int(b), left[j, b], right[j, b]


def grow_forest(train: DataFrame, trees: int, depth: int, seed: int = 42, max_bins: int = MAX_BINS) -> Forest:
    """Grow `trees` trees of up to `depth` levels on (loan_id, label, x), choosing among floor(sqrt(p)) features a split.

    With a column `trains_in`, a forest is grown for each repetition on the rows that train
    in it, all in the same passes; their trees follow each other in `roots`.
    """
    if "trains_in" not in train.columns:
        train = train.withColumn("trains_in", F.array(F.lit(True)))
    shape = train.select(F.size("x").alias("width"), F.size("trains_in").alias("reps")).first()
    width, reps = shape["width"], shape["reps"]
    cuts = _thresholds(train, reps, width, max_bins)
    tried, draws = max(1, math.isqrt(width)), [np.random.default_rng(seed) for _ in range(reps)]
    forest = Forest(*(np.zeros(reps * trees, dtype=t) for t in (np.int64, np.float64, np.float64)),
                    *(np.arange(reps * trees) for _ in range(3)))
    open_nodes = np.arange(reps * trees)  # the nodes of this level that may be split
    rep_of = open_nodes // trees  # and their repetitions
    for level in range(depth):
        features = np.stack([draws[r].choice(width, tried, replace=False) for r in rep_of])
        place = np.full(len(forest.feature), -1)
        place[open_nodes] = np.arange(len(open_nodes))
        cells = tried * (max_bins + 1) * 2

        def counts_of(pdf: pd.DataFrame) -> np.ndarray:
            x, label = features_matrix(pdf["x"]), pdf["label"].to_numpy().astype(np.int64)
            ids, total = pdf["loan_id"].to_numpy(), np.zeros(len(open_nodes) * cells)
            used = features_matrix(pdf["trains_in"]) > 0
            for tree, root in enumerate(forest.roots):
                rep = tree // trees
                if tree % trees == 0:
                    binned = np.stack([np.searchsorted(c, x[:, j]) for j, c in enumerate(cuts[rep])], axis=1)
                at = np.full(len(x), root)
                for _ in range(level):
                    at = forest.step(x, at)
                times, node = times_drawn(ids, tree % trees, seed) * used[:, rep], place[at]
                rows = np.flatnonzero((times > 0) & (node >= 0))
                node = node[rows]
                bins = binned[rows[:, None], features[node]]
                cell = ((node[:, None] * tried + np.arange(tried)) * (max_bins + 1) + bins) * 2 + label[rows][:, None]
                low = int(node.min()) * cells if len(node) else 0  # a tree's nodes lie together
                found = np.bincount(cell.ravel() - low, np.repeat(times[rows], tried))
                total[low:low + len(found)] += found
            return total

        counts = sum_partition_stats(train.select("loan_id", "label", "x", "trains_in"), counts_of, len(open_nodes) * cells)
        counts = counts.reshape(len(open_nodes), tried, max_bins + 1, 2)
        grown, share, grown_rep = [], [], []
        for k, node in enumerate(open_nodes):
            sizes = counts[k, 0].sum(axis=0)
            if level == 0:
                forest.share[node] = sizes[1] / max(1.0, sizes.sum())
            split = _best_split(counts[k])
            if split is None:
                continue
            j, b, left, right = split
            forest.feature[node], forest.threshold[node] = features[k, j], cuts[rep_of[k]][features[k, j]][b]
            forest.left[node] = len(forest.feature) + len(grown)
            forest.right[node] = forest.left[node] + 1
            grown += [forest.left[node], forest.right[node]]
            share += [left[1] / left.sum(), right[1] / right.sum()]
            grown_rep += [rep_of[k]] * 2
        open_nodes, rep_of = np.array(grown, dtype=np.int64), grown_rep
        forest = Forest(np.append(forest.feature, np.zeros(len(grown), dtype=np.int64)),
                        np.append(forest.threshold, np.zeros(len(grown))), np.append(forest.share, share),
                        np.append(forest.left, open_nodes), np.append(forest.right, open_nodes), forest.roots)
        if not grown:
            break
    return forest


def forest_predictions(train: DataFrame, test: DataFrame, sizes: tuple[int, ...],
                       depths: tuple[int, ...], seed: int = 42, max_bins: int = MAX_BINS) -> DataFrame:
    """Forest votes: (loan_id, n_trees, max_depth, label, prediction) per test row, size and depth.

    One forest of the largest size and depth is grown. Its trees are independent and grow
    from the top, so its first n trees, read down to depth d, are a forest of n trees of
    depth d. The class with the larger mean share of the leaves wins.
    """
    forest = grow_forest(predictor_vectors(train), max(sizes), max(depths), seed, max_bins)
    return _votes(forest, predictor_vectors(test).withColumn("rep", F.lit(0)), sizes, depths).drop("rep")


def repeated_forest_predictions(rows: DataFrame, sizes: tuple[int, ...], depths: tuple[int, ...], seed: int = 42) -> DataFrame:
    """`forest_predictions` with their `rep`, of every row in each repetition that it doesn't train in."""
    rows = predictor_vectors(rows)
    held_out = rows.select("loan_id", "label", "x", F.posexplode("trains_in").alias("rep", "used")).where("NOT used")
    return _votes(grow_forest(rows, max(sizes), max(depths), seed), held_out, sizes, depths)


def _votes(forest: Forest, test: DataFrame, sizes: tuple[int, ...], depths: tuple[int, ...]) -> DataFrame:
    """Votes on test rows (loan_id, label, x, rep) by the first trees of their repetition's forest."""
    def vote(batches):
        for pdf in (part for batch in batches for _, part in batch.groupby("rep")):
            x, first = features_matrix(pdf["x"]), int(pdf["rep"].iloc[0]) * max(sizes)
            total = {d: np.zeros(len(x)) for d in depths}
            for trees, root in enumerate(forest.roots[first:first + max(sizes)], 1):
                at = np.full(len(x), root)
                for depth in range(max(depths) + 1):
                    if depth in total:
                        total[depth] += forest.share[at]
                    at = forest.step(x, at)
                if trees in sizes:
                    for d in depths:
                        yield pd.DataFrame({"rep": pdf["rep"], "loan_id": pdf["loan_id"], "n_trees": trees, "max_depth": d,
                                            "label": pdf["label"], "prediction": (2 * total[d] > trees).astype(int)})

    te = test.select("rep", "loan_id", F.col("label").cast("int").alias("label"), "x")
    return te.mapInPandas(vote, "rep int, loan_id long, n_trees int, max_depth int, label int, prediction int")
