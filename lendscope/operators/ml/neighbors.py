"""k-nearest-neighbour repayment votes, exact and approximate.

A tree of cuts, fitted on a bounded sample of training rows, deals all training rows into
blocks of rows that lie close together. The exact search takes two passes. The first
finds, for each test row, the distance within which one part of its home block already
holds enough neighbours. No nearer row can be missed by the second pass, which visits only
the blocks whose bounding box that distance reaches. The approximate search cuts the
rows along random directions, several times over, and looks only into the home
block of each tree.

A block of any size is searched in parts of bounded size, and a task keeps only the
nearest `k_max` rows for each test row. One search serves every k. Distances are Euclidean on
the unscaled predictors; ties in distance go to the smaller training id, and a tied
vote predicts 0.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.operators.ml.linear import predictor_vectors
from lendscope.operators.ml.numerics import features_matrix
from lendscope.session import ensure_checkpoint_dir

KS = (1, 5, 10, 20, 50)
#: Rows of a part of a block on either side, and test rows that are compared with such a part at a time.
BLOCK_ROWS, SLAB_ROWS = 2048, 16
#: Training rows that the cuts are fitted on, and the most blocks, whose boxes all tasks know.
SAMPLE_ROWS, MAX_BLOCKS = 50_000, 4096
#: Trees of the approximate search.
TREES = 6
CANDIDATE_SCHEMA = "loan_id long, label int, train_id long, train_label int, d2 double"


def _nearest(test: pd.DataFrame, train: pd.DataFrame, k: int) -> pd.DataFrame:
    """Nearest k training rows of each test row, ties by smaller training id.

    Distances are screened with one matrix product (|a|^2 + |b|^2 - 2ab); every
    training row within a rounding-error margin of a test row's k-th screened
    distance is kept, and only those candidates get their exact distance, summed
    from squared differences, for the final order. The result equals a brute-force
    search with exact distances. Where many training rows are equal, all of them can be
    candidates, so only SLAB_ROWS test rows are settled at a time.
    """
    cols = ["loan_id", "label", "train_id", "train_label", "d2"]
    if len(test) == 0 or len(train) == 0:
        return pd.DataFrame({c: [] for c in cols})
    xt, xr = features_matrix(test["x"]), features_matrix(train["rx"])
    rid = train["rid"].to_numpy(np.int64)
    rlab = train["rlabel"].to_numpy().astype(np.int32)
    kk = min(k, len(train))
    nr = np.einsum("ij,ij->i", xr, xr)
    found = []
    for start in range(0, len(xt), SLAB_ROWS):
        x = xt[start:start + SLAB_ROWS]
        nt = np.einsum("ij,ij->i", x, x)
        approx = nt[:, None] + nr[None, :] - 2.0 * (x @ xr.T)
        # A generous bound on the rounding error of any screened distance in a row. Every
        # true k nearest row lies within twice this bound of the k-th screened value.
        margin = 1e-9 * (nt + nr.max()) + 1e-300
        if kk < len(train):
            kth = np.partition(approx, kk - 1, axis=1)[:, kk - 1]
            keep = approx <= (kth + 2.0 * margin)[:, None]
        else:
            keep = np.ones_like(approx, dtype=bool)
        ti, ri = np.nonzero(keep)
        diff = x[ti] - xr[ri]
        d2 = np.einsum("ij,ij->i", diff, diff)
        order = np.lexsort((rid[ri], d2, ti))
        ti, ri, d2 = ti[order], ri[order], d2[order]
        first = np.searchsorted(ti, np.arange(len(x)))
        sel = np.arange(len(ti)) - first[ti] < kk
        found.append((ti[sel] + start, ri[sel], d2[sel]))
    ti, ri, d2 = map(np.concatenate, zip(*found, strict=True))
    return pd.DataFrame({
        "loan_id": test["loan_id"].to_numpy(np.int64)[ti],
        "label": test["label"].to_numpy().astype(np.int32)[ti],
        "train_id": rid[ri], "train_label": rlab[ri], "d2": d2,
    })


class Cuts:
    """A tree of cuts through the rows; its leaves are the blocks."""

    def __init__(self, sample: np.ndarray, blocks: int, draw: np.random.Generator | None = None):
        """Halve the sample until there are `blocks` leaves: across its widest column, or a random direction."""
        self.direction, self.at, self.children = [], [], []
        self.blocks = 0
        self._grow(sample, blocks, draw)

    def _grow(self, rows: np.ndarray, blocks: int, draw: np.random.Generator | None) -> int:
        """Add the subtree of these rows; returns its node, or -1 - block for a leaf."""
        spread = rows.var(axis=0) if len(rows) else np.zeros(1)
        if blocks < 2 or not spread.any():
            self.blocks += 1
            return -self.blocks
        if draw is None:
            direction = (np.arange(rows.shape[1]) == spread.argmax()).astype(float)
        else:
            direction = draw.normal(size=rows.shape[1]) * np.sqrt(spread)
            direction /= np.sqrt(direction @ direction)
        place = rows @ direction
        at = np.median(place)
        if at == place.max():
            at = place[place < at].max(initial=-np.inf)
        node = len(self.at)
        self.direction.append(direction)
        self.at.append(at)
        self.children.append([0, 0])
        low = place <= at
        self.children[node] = [self._grow(rows[low], blocks // 2, draw), self._grow(rows[~low], blocks - blocks // 2, draw)]
        return node

    def block_of(self, x: np.ndarray) -> np.ndarray:
        """The block of each row."""
        block = np.zeros(len(x), dtype=np.int64)
        todo = [(0, np.arange(len(x)))] if self.at else []
        while todo:
            node, rows = todo.pop()
            low = x[rows] @ self.direction[node] <= self.at[node]
            for child, part in zip(self.children[node], (rows[low], rows[~low]), strict=True):
                if child < 0:
                    block[part] = -1 - child
                elif len(part):
                    todo.append((child, part))
        return block


def _in_blocks(rows: DataFrame, trees: list[Cuts]) -> DataFrame:
    """Each row once for each tree, with its tree and block."""
    def run(batches):
        for pdf in batches:
            x = features_matrix(pdf["x"])
            for k, tree in enumerate(trees):
                yield pdf.assign(tree=k, block=tree.block_of(x) if len(x) else [])

    return rows.mapInPandas(run, "loan_id long, label int, x array<double>, tree int, block long")


def _boxes(blocked: DataFrame, blocks: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest and largest value of every column in every block."""
    def run(batches):
        low, high = np.full((blocks, width), np.inf), np.full((blocks, width), -np.inf)
        for pdf in batches:
            x, block = features_matrix(pdf["x"]), pdf["block"].to_numpy()
            if len(x):
                np.minimum.at(low, block, x)
                np.maximum.at(high, block, x)
        seen = np.flatnonzero(np.isfinite(low[:, 0]))
        yield pd.DataFrame({"block": np.repeat(seen, width), "j": np.tile(np.arange(width), len(seen)),
                            "low": low[seen].ravel(), "high": high[seen].ravel()})

    low, high = np.full((blocks, width), np.inf), np.full((blocks, width), np.inf)
    found = (blocked.mapInPandas(run, "block long, j long, low double, high double")
             .groupBy("block", "j").agg(F.min("low").alias("low"), F.max("high").alias("high")).toPandas())
    low[found["block"], found["j"]], high[found["block"], found["j"]] = found["low"], found["high"]
    return low, high


def _searched(test: DataFrame, train: DataFrame, k: int, one_part: bool = False) -> DataFrame:
    """The nearest `k` training rows in the blocks that each test row names.

    Blocks fall into parts of BLOCK_ROWS rows on either side, and each test part meets each
    training part, or with `one_part` just one of them.
    """
    keys = ["tree", "block"]

    def parts(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias(name))

    sizes = parts(train, "trains").join(parts(test, "tests"), keys)  # at most a row for each block and tree
    own, every = "CAST(pmod(xxhash64(loan_id), {0}) AS INT)".format, "explode(sequence(0, {0} - 1))".format
    te = test.join(F.broadcast(sizes), keys).selectExpr(
        "loan_id", "label", "x", *keys, f"{own('tests')} AS a", f"{(own if one_part else every)('trains')} AS b")
    tr = train.join(F.broadcast(sizes), keys).selectExpr(
        "loan_id AS rid", "label AS rlabel", "x AS rx", *keys, f"{own('trains')} AS b", f"{every('tests')} AS a")
    groups = [*keys, "a", "b"]
    return te.groupBy(*groups).cogroup(tr.groupBy(*groups)).applyInPandas(lambda a, b: _nearest(a, b, k), CANDIDATE_SCHEMA)


def _votes(cands: DataFrame, ks=KS) -> DataFrame:
    """Merge candidates per test row and vote for each k."""
    w = Window.partitionBy("loan_id").orderBy("d2", "train_id")
    ranked = cands.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= max(ks))
    aggs = []
    for k in ks:
        aggs += [F.sum(F.when(F.col("rn") <= k, F.col("train_label"))).alias(f"v{k}"),
                 F.count(F.when(F.col("rn") <= k, 1)).alias(f"c{k}")]
    g = ranked.groupBy("loan_id", "label").agg(*aggs)
    per_k = F.explode(F.array(*[
        F.struct(F.lit(k).alias("k"),
                 (2 * F.col(f"v{k}") > F.col(f"c{k}")).cast("int").alias("prediction"))
        for k in ks]))
    return g.select("loan_id", "label", per_k.alias("e")).select(
        "loan_id", F.col("e.k").alias("k"), F.col("label").cast("int").alias("label"),
        F.col("e.prediction").alias("prediction"))


def _rows(design: DataFrame) -> DataFrame:
    return predictor_vectors(design).select("loan_id", F.col("label").cast("int").alias("label"), "x")


def _lowest(rows: DataFrame, count: int, wanted: int) -> DataFrame:
    """Of `count` rows, little more than the `wanted` ones with the smallest hashes.

    Sorting all rows for them would make every partition send `wanted` rows to be merged.
    """
    share = (wanted + 10 * math.sqrt(wanted)) / max(1, count)
    return rows if share >= 1 else rows.where(F.xxhash64("loan_id") <= int(share * 2**64) - 2**63)


def _sampled(rows: DataFrame, block_rows: int) -> tuple[np.ndarray, int]:
    """A bounded sample of the rows, and how many blocks all of them need."""
    count = rows.count()
    drawn = _lowest(rows, count, SAMPLE_ROWS).orderBy(F.xxhash64("loan_id")).limit(SAMPLE_ROWS).select("x").toPandas()["x"]
    return features_matrix(drawn), min(MAX_BLOCKS, math.ceil(count / block_rows))


def reached_blocks(train: DataFrame, test: DataFrame, k: int, block_rows: int = BLOCK_ROWS) -> tuple[DataFrame, DataFrame]:
    """Training rows in blocks, and each test row once for each block that may hold one of its nearest `k`."""
    ensure_checkpoint_dir(train.sparkSession)
    sample, blocks = _sampled(train, block_rows)
    cuts = Cuts(sample, blocks)
    tr, te = _in_blocks(train, [cuts]).checkpoint(), _in_blocks(test, [cuts])
    low, high = _boxes(tr, max(1, cuts.blocks), sample.shape[1] if len(sample) else 1)
    within = (_searched(te, tr, k, one_part=True).groupBy("loan_id")
              .agg(F.max("d2").alias("d2"), F.count(F.lit(1)).alias("found")).where(F.col("found") >= k))

    def reach(batches):
        for pdf in batches:
            x, d2 = features_matrix(pdf["x"]), pdf["d2"].fillna(np.inf).to_numpy()
            rows, reached = [], []
            for block in range(len(low)):
                if np.isfinite(low[block, 0]) and len(x):
                    away = np.maximum(0, np.maximum(low[block] - x, x - high[block]))
                    near = np.flatnonzero((away * away).sum(axis=1) <= d2 * (1 + 1e-9))
                    rows.append(near)
                    reached.append(np.full(len(near), block))
            if rows:
                rows = np.concatenate(rows)
                yield pdf.iloc[rows][["loan_id", "label", "x"]].assign(tree=0, block=np.concatenate(reached))

    near = test.join(within, "loan_id", "left").select("loan_id", "label", "x", "d2").mapInPandas(
        reach, "loan_id long, label int, x array<double>, tree int, block long")
    return tr, near.checkpoint()


def knn_predictions(train: DataFrame, test: DataFrame, ks=KS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Exact k-NN votes: (loan_id, k, label, prediction) per test row and k."""
    blocked, reached = reached_blocks(_rows(train), _rows(test), max(ks), block_rows)
    return _votes(_searched(reached, blocked, max(ks)), ks)


def approx_knn_predictions(train: DataFrame, test: DataFrame, ks=KS, block_rows: int = BLOCK_ROWS,
                           trees: int = TREES, seed: int = 42) -> DataFrame:
    """Approximate k-NN votes: search the home blocks of several trees with random cuts."""
    ensure_checkpoint_dir(train.sparkSession)
    tr, draw = _rows(train), np.random.default_rng(seed)
    sample, blocks = _sampled(tr, block_rows)
    cuts = [Cuts(sample, blocks, draw) for _ in range(trees if blocks > 1 else 1)]
    found = _searched(_in_blocks(_rows(test), cuts).checkpoint(), _in_blocks(tr, cuts).checkpoint(), max(ks))
    return _votes(found.distinct(), ks)
