"""Exact Gini classification trees of any depth.

MLlib's trees bin thresholds and stop at depth 30, and have no minimum split
size, so exact trees are grown here:

* A node is split only when it holds at least `min_split` rows, holds both
  labels, is above the depth cap, and some feature has two distinct values. The
  split is the feature and midpoint threshold with the largest Gini decrease,
  both children non-empty; leaves predict their majority label, a tie giving 0.
* Nodes with more than `local_limit` rows are split by Spark, one job a level: rows
  are exploded to (node, feature, value), class counts are aggregated and summed up in
  the order of the values, and every threshold is scored. Only one small row per
  node reaches the driver, and no rows are rewritten: a row's node follows from the
  splits so far.
* A node with at most `local_limit` rows is finished in one task: its rows are
  grouped by node id and `applyInPandas` grows the whole subtree in NumPy. Every
  such group is bounded by `local_limit` rows, by default at most half of a tree.

The split chosen at a node does not depend on the limits, only whether it is
split at all does. So one tree grown with the loosest limits serves every
candidate: the tree for minimum size m (or depth cap d) is the grown tree with
every node below m rows (or at depth d) turned into a leaf. Test rows are routed
once and every candidate's prediction is read off the same path.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.operators.ml.linear import predictor_vectors
from lendscope.operators.ml.numerics import features_matrix
from lendscope.session import ensure_checkpoint_dir

log = logging.getLogger(__name__)

NODE_SCHEMA = ("node long, depth int, n long, pos long, feature int, threshold double, "
               "left long, right long")
NODE_COLUMNS = [column.split()[0] for column in NODE_SCHEMA.split(", ")]
NODE_TYPES = [{"long": pa.int64(), "int": pa.int32(), "double": pa.float64()}[column.split()[1]] for column in NODE_SCHEMA.split(", ")]
#: Rows of a subtree that one task grows, and values that it scores at a time.
LOCAL_LIMIT, SCORED_VALUES = 100_000, 250_000
#: Rows for each range of a feature's values, and the most ranges.
RANGE_ROWS, MAX_RANGES = 1_000_000, 10_000
# Nodes of a subtree grown in one task get ids above this base.
LOCAL_ID_SHIFT = 24
# A grown tree is shipped to tasks for routing only below this many nodes.
BROADCAST_NODE_LIMIT = 2_000_000


def _midpoint(a: float, b: float) -> float:
    t = (a + b) / 2.0
    return a if t >= b else t


def best_split_sorted(xs: np.ndarray, ys: np.ndarray, pos: float) -> tuple[float, int, float] | None:
    """Score, feature and threshold of the best split, from per-feature sorted values `xs` and labels `ys` (p x n).

    Scores every boundary between distinct adjacent values of every feature at
    once; the largest Gini decrease wins, ties going to the lower feature index
    and then the lower threshold.
    """
    p, n = xs.shape
    if n < 2:
        return None
    nl = np.arange(1, n, dtype=np.float64)
    nr = n - nl
    pl = np.cumsum(ys, axis=1)[:, :-1].astype(np.float64)
    pr = pos - pl
    score = (pl * pl + (nl - pl) ** 2) / nl + (pr * pr + (nr - pr) ** 2) / nr
    score[~(xs[:, 1:] > xs[:, :-1])] = -np.inf
    flat = int(np.argmax(score))
    j, i = divmod(flat, n - 1)
    if not np.isfinite(score[j, i]):
        return None
    return float(score[j, i]), j, _midpoint(xs[j, i], xs[j, i + 1])


def best_split_ordered(x: np.ndarray, y: np.ndarray, orders: np.ndarray, pos: float) -> tuple[int, float] | None:
    """Feature and threshold of the largest Gini decrease among the rows in `orders`, or None when unsplittable.

    Features of a large node are scored a few at a time, which bounds the memory for scores.
    """
    best, step = None, max(1, SCORED_VALUES // orders.shape[1])
    for first in range(0, len(orders), step):
        part = orders[first:first + step]
        found = best_split_sorted(x[part, np.arange(first, first + len(part))[:, None]], y[part], pos)
        if found and (best is None or found[0] > best[0]):
            best = found[0], first + found[1], found[2]
    return best and best[1:]


def feature_orders(x: np.ndarray) -> np.ndarray:
    """Per feature, the places of the rows by its value (p x n)."""
    orders = np.empty(x.shape[::-1], dtype=np.int32)
    for j, order in enumerate(orders):
        order[:] = np.argsort(x[:, j], kind="mergesort")
    return orders


def best_split(x: np.ndarray, y: np.ndarray) -> tuple[int, float] | None:
    """Feature and threshold of the largest Gini decrease, or None when unsplittable."""
    return best_split_ordered(x, y, feature_orders(x), float(y.sum())) if len(x) else None


def grow_local(x: np.ndarray, y: np.ndarray, root: int, root_depth: int, min_split: int,
               max_depth: int | None = None) -> list[tuple]:
    """Grow a subtree in memory; node rows as in NODE_SCHEMA with global ids.

    Rows are sorted once per feature; children inherit their parent's orders by a
    stable filter, so each level costs O(p * n) instead of a fresh sort.
    """
    base = (root + 1) << LOCAL_ID_SHIFT
    rows: list[tuple] = []
    p = x.shape[1]
    stack = [(feature_orders(x), root, root_depth)]
    next_id = 1
    go_left = np.zeros(len(y), dtype=bool)
    while stack:
        od, nid, depth = stack.pop()
        n = od.shape[1]
        pos = int(y[od[0]].sum()) if n else 0
        split = None
        if n >= min_split and 0 < pos < n and (max_depth is None or depth < max_depth):
            split = best_split_ordered(x, y, od, float(pos))
        if split is None:
            rows.append((nid, depth, n, pos, -1, None, None, None))
            continue
        j, t = split
        left, right = base + next_id, base + next_id + 1
        next_id += 2
        if next_id >= (1 << LOCAL_ID_SHIFT):
            raise ValueError("subtree too large for its id range; lower local_limit")
        rows.append((nid, depth, n, pos, j, float(t), left, right))
        members = od[0]
        go_left[members] = x[members, j] <= t
        mask = go_left[od]
        n_left = int(mask[0].sum())
        lo = od[mask].reshape(p, n_left)
        ro = od[~mask].reshape(p, n - n_left)
        stack.append((ro, right, depth + 1))
        stack.append((lo, left, depth + 1))
    return rows


@dataclass
class _Top:
    """The part of the tree that Spark grows, by node id; a node without a split is its own child."""

    feature: list[int]
    threshold: list[float]
    left: list[int]
    right: list[int]
    depth: list[int]
    size: list[tuple[int, int]]

    def add(self, depth: int, n: int, pos: int) -> int:
        node = len(self.feature)
        for values, value in zip((self.feature, self.threshold, self.left, self.right, self.depth, self.size),
                                 (0, 0.0, node, node, depth, (n, pos)), strict=True):
            values.append(value)
        return node

    def rows_at(self, rows: DataFrame, nodes: list[int], bounds: list[np.ndarray]) -> DataFrame:
        """Rows (label, x, node, part) that have reached one of `nodes`; `part` has the range that each value lies in."""
        wanted = np.zeros(len(self.feature), dtype=bool)
        wanted[nodes] = True
        feature, threshold, left, right = map(np.array, (self.feature, self.threshold, self.left, self.right))
        levels = max(self.depth)

        def place(batches):
            for pdf in batches:
                x, at = features_matrix(pdf["x"]), pdf["node"].to_numpy()
                for _ in range(levels if len(x) else 0):
                    at = np.where(x[np.arange(len(x)), feature[at]] <= threshold[at], left[at], right[at])
                part = np.stack([np.searchsorted(b, x[:, j]) for j, b in enumerate(bounds)], axis=1) if len(x) else x
                yield pdf.assign(node=at, part=list(part))[wanted[at]]

        return rows.mapInPandas(place, "label int, x array<double>, node long, part array<int>")


def _range_bounds(rows: DataFrame, width: int, parts: int) -> list[np.ndarray]:
    """Per feature, values that cut it into up to `parts` ranges with about as many rows each."""
    if parts < 2:
        return [np.zeros(0)] * width
    shares = [k / parts for k in range(1, parts)]
    found = rows.agg(*[F.percentile_approx(F.col("x")[j], shares, 10 * parts).alias(f"q{j}") for j in range(width)]).first()
    return [np.unique(q) for q in found]


def _distributed_splits(rows: DataFrame, sizes: dict[int, tuple[int, int]], ranged: bool) -> list[Row]:
    """Best split per node: node, feature, threshold, and rows and repaid rows on its left.

    Class counts per distinct value are summed up within ranges of values, and the ranges'
    totals are put in front, so no task needs all values of a feature.
    """
    values = (rows.select("node", "label", F.posexplode(F.arrays_zip("x", "part")).alias("j", "e"))
              .groupBy("node", "j", F.col("e.part").alias("part"), F.col("e.x").alias("v"))
              .agg(F.count(F.lit(1)).alias("c"), F.sum("label").alias("s")))
    ranges = Window.partitionBy("node", "j").orderBy("part")
    before = ranges.rowsBetween(Window.unboundedPreceding, -1)
    totals = (values.groupBy("node", "j", "part").agg(F.sum("c").alias("c"), F.sum("s").alias("s"), F.min("v").alias("v"))
              .select("node", "j", "part", F.coalesce(F.sum("c").over(before), F.lit(0)).alias("c_before"),
                      F.coalesce(F.sum("s").over(before), F.lit(0)).alias("s_before"),
                      F.lead("v").over(ranges).alias("next_range")))
    within = Window.partitionBy("node", "j", "part").orderBy("v")
    so_far = within.rowsBetween(Window.unboundedPreceding, 0)
    known = rows.sparkSession.createDataFrame([(k, *map(float, v)) for k, v in sizes.items()], "node long, n double, pos double")
    nl, pl = F.col("nl").cast("double"), F.col("pl").cast("double")
    nr, pr = F.col("n") - nl, F.col("pos") - pl
    score = (pl * pl + (nl - pl) * (nl - pl)) / nl + (pr * pr + (nr - pr) * (nr - pr)) / nr
    middle = (F.col("v") + F.col("next")) / 2.0
    sums = values.select("node", "j", "part", "v", F.sum("c").over(so_far).alias("nl"), F.sum("s").over(so_far).alias("pl"),
                         F.lead("v").over(within).alias("next"))
    if ranged:
        sums = sums.join(totals, ["node", "j", "part"]).select(
            "node", "j", "v", (F.col("nl") + F.col("c_before")).alias("nl"), (F.col("pl") + F.col("s_before")).alias("pl"),
            F.coalesce("next", "next_range").alias("next"))
    return (sums.join(F.broadcast(known), "node")
            .where("next IS NOT NULL")
            .groupBy("node").agg(F.max(F.struct(
                score.alias("score"), (-F.col("j")).alias("first_feature"), (-F.col("v")).alias("first_value"),
                F.col("j").alias("feature"), F.when(middle >= F.col("next"), F.col("v")).otherwise(middle).alias("threshold"),
                "nl", "pl")).alias("best"))
            .select("node", "best.feature", "best.threshold", "best.nl", "best.pl").collect())


def _root(rows: DataFrame) -> Column:
    return (F.col("root") if "root" in rows.columns else F.lit(0)).cast("long")


@dataclass
class GrownTree:
    nodes: DataFrame
    min_split: int
    max_depth: int | None
    roots: int = 1


def grow_tree(spark: SparkSession, train: DataFrame, min_split: int, max_depth: int | None = None,
              local_limit: int | None = None, roots: int = 1, range_rows: int = RANGE_ROWS) -> GrownTree:
    """Grow the exact tree of `train` (loan_id, label, features) as a node table.

    With a column `root`, rows of each of its values 0 to `roots` - 1 grow a tree of their own.
    The tree is the same for every `local_limit` (rows that one task may get) and `range_rows`
    (values of a feature that are summed up in one task).
    """
    ensure_checkpoint_dir(spark)
    rows = predictor_vectors(train).select(F.col("label").cast("int").alias("label"), "x", _root(train).alias("node")).checkpoint()
    found = {r["node"]: r for r in rows.groupBy("node").agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").alias("pos"), F.max(F.size("x")).alias("width")).collect()}
    top = _Top([], [], [], [], [], [])
    for root in range(roots):
        top.add(0, *((found[root]["n"], found[root]["pos"]) if root in found else (0, 0)))
    largest = max(n for n, _ in top.size)
    limit = local_limit or min(LOCAL_LIMIT, max(1, largest // 2))
    bounds = _range_bounds(rows, max((r["width"] for r in found.values()), default=0), min(MAX_RANGES, largest // range_rows))

    def may_split(node: int) -> bool:
        n, pos = top.size[node]
        return n >= min_split and 0 < pos < n and (max_depth is None or top.depth[node] < max_depth)

    level, small = list(found), []
    while level:
        small += [k for k in level if top.size[k][0] <= limit]
        large = [k for k in level if top.size[k][0] > limit and may_split(k)]
        level = []
        for r in _distributed_splits(top.rows_at(rows, large, bounds), {k: top.size[k] for k in large},
                                     any(map(len, bounds))) if large else []:
            node, (n, pos) = r["node"], top.size[r["node"]]
            top.feature[node], top.threshold[node] = r["feature"], r["threshold"]
            top.left[node] = top.add(top.depth[node] + 1, r["nl"], r["pl"])
            top.right[node] = top.add(top.depth[node] + 1, n - r["nl"], pos - r["pl"])
            level += [top.left[node], top.right[node]]
        if len(top.feature) >= (1 << LOCAL_ID_SHIFT):
            raise ValueError("too many distributed nodes; raise local_limit")
    done = [(k, top.depth[k], *top.size[k], *((top.feature[k], top.threshold[k], top.left[k], top.right[k])
                                              if top.left[k] != k else (-1, None, None, None)))
            for k in sorted(set(range(len(top.feature))) - set(small)) if top.size[k][0]]
    depth = top.depth

    def local(rows: pa.Table) -> pa.Table:
        node = rows["node"][0].as_py()
        # Filled chunk by chunk: a Python object for each row would take more memory than its values.
        x = np.empty((len(rows), len(rows["x"][0])), order="F")
        at = 0
        for chunk in rows["x"].chunks:
            x[at:at + len(chunk)] = chunk.flatten().to_numpy(zero_copy_only=False).reshape(len(chunk), x.shape[1])
            at += len(chunk)
        grown = grow_local(x, rows["label"].to_numpy().astype(np.int64), node, depth[node], min_split, max_depth)
        return pa.table([pa.array(values, kind) for values, kind in zip(zip(*grown, strict=True), NODE_TYPES, strict=True)],
                        names=NODE_COLUMNS)

    local_nodes = top.rows_at(rows, small, bounds).select("label", "x", "node").groupBy("node").applyInArrow(local, NODE_SCHEMA)
    nodes = spark.createDataFrame(done, NODE_SCHEMA).unionByName(local_nodes)
    return GrownTree(nodes.checkpoint(), min_split, max_depth, roots)


@dataclass(frozen=True)
class Variant:
    """One candidate cut from the grown tree: a minimum split size and a depth cap."""

    key: int
    min_split: int
    max_depth: int | None


def variant_reports(tree: GrownTree, variants: list[Variant]) -> DataFrame:
    """Per variant: the depth its tree reaches and whether its depth cap stopped growth.

    A node split in a variant is reachable there (row counts only shrink along a
    path), so the depth reached is one more than the deepest such node.
    """
    nd = tree.nodes
    exprs = []
    for v in variants:
        cap = v.max_depth if v.max_depth is not None else 1 << 30
        full_split = (F.col("feature") >= 0) & (F.col("n") >= v.min_split)
        exprs += [
            F.max(F.when(full_split & (F.col("depth") < cap), F.col("depth") + 1)).alias(f"d{v.key}"),
            F.count(F.when(full_split & (F.col("depth") == cap), 1)).alias(f"c{v.key}"),
        ]
    agg = nd.agg(*exprs).first()
    rows = [(v.key, v.min_split, v.max_depth, int(agg[f"d{v.key}"] or 0), bool(agg[f"c{v.key}"]))
            for v in variants]
    return nd.sparkSession.createDataFrame(
        rows, "variant int, min_split int, max_depth int, depth_reached int, cap_reached boolean")


def predict_variants(tree: GrownTree, test: DataFrame, variants: list[Variant],
                     broadcast_limit: int = BROADCAST_NODE_LIMIT) -> DataFrame:
    """(loan_id, variant, label, prediction, root) for every test row and variant.

    A test row starts at its `root`, or at the only tree where it has no such column.
    The node table is shipped to tasks when its size is checked to be below
    BROADCAST_NODE_LIMIT; larger trees are routed level by level with joins.
    """
    n_nodes = tree.nodes.count()
    te = predictor_vectors(test).select("loan_id", F.col("label").cast("int").alias("label"), "x",
                                        _root(test).alias("root"))
    if n_nodes > broadcast_limit:
        return _predict_by_joins(tree, te, variants)
    nd = tree.nodes.toPandas()
    place = pd.Series(np.arange(len(nd)), index=nd["node"].to_numpy())

    def child(side: str) -> np.ndarray:
        ids = nd[side].astype("float64").fillna(-1).astype("int64")
        return place.reindex(ids).fillna(-1).to_numpy(np.int64)

    bc = test.sparkSession.sparkContext.broadcast(
        (place.reindex(range(tree.roots)).fillna(-1).to_numpy(np.int64), nd["feature"].to_numpy(), nd["threshold"].to_numpy(dtype=np.float64),
         child("left"), child("right"), nd["depth"].to_numpy(), nd["n"].to_numpy(),
         (2 * nd["pos"] > nd["n"]).to_numpy()))

    def route(batches):
        roots, feature, threshold, left, right, depth, n, majority = bc.value
        for pdf in batches:
            x = features_matrix(pdf["x"])
            predicted = np.full((len(variants), len(x)), -1, dtype=np.int32)
            rows, at = np.arange(len(x)), roots[pdf["root"].to_numpy()]
            while len(rows):
                leaf = feature[at] < 0
                for k, v in enumerate(variants):
                    stop = leaf | (n[at] < v.min_split)
                    if v.max_depth is not None:
                        stop |= depth[at] >= v.max_depth
                    stop &= predicted[k, rows] < 0
                    predicted[k, rows[stop]] = majority[at[stop]]
                rows, at = rows[~leaf], at[~leaf]
                at = np.where(x[rows, feature[at]] <= threshold[at], left[at], right[at])
            yield pd.DataFrame({"loan_id": np.tile(pdf["loan_id"], len(variants)),
                                "variant": np.repeat([v.key for v in variants], len(x)),
                                "label": np.tile(pdf["label"], len(variants)),
                                "prediction": predicted.ravel(),
                                "root": np.tile(pdf["root"], len(variants))})

    return te.mapInPandas(route, "loan_id long, variant int, label int, prediction int, root long")


def _predict_by_joins(tree: GrownTree, te: DataFrame, variants: list[Variant]) -> DataFrame:
    """Route test rows one level per join; used for trees too large to ship."""
    nodes = tree.nodes
    max_depth = nodes.agg(F.max("depth")).first()[0] or 0
    cur = te.withColumn("node", F.col("root")).withColumn(
        "path", F.array().cast("array<struct<depth:int,n:long,pos:long,split:boolean>>"))
    done = []
    for level in range(max_depth + 1):
        j = cur.join(nodes, "node", "inner")
        step = F.struct(F.col("depth"), F.col("n"), F.col("pos"),
                        (F.col("feature") >= 0).alias("split"))
        j = j.withColumn("path", F.concat("path", F.array(step)))
        done.append(j.where(F.col("feature") < 0).select("loan_id", "label", "path", "root"))
        go_left = F.element_at("x", F.col("feature") + 1) <= F.col("threshold")
        cur = j.where(F.col("feature") >= 0).select(
            "loan_id", "label", "x", "path", "root",
            F.when(go_left, F.col("left")).otherwise(F.col("right")).alias("node"))
        if level % 8 == 7:
            cur = cur.checkpoint()
    paths = done[0]
    for d in done[1:]:
        paths = paths.unionByName(d)
    preds = []
    for v in variants:
        cap = v.max_depth if v.max_depth is not None else 1 << 30
        stop = F.filter("path", lambda e: (~e["split"]) | (e["n"] < v.min_split)
                        | (e["depth"] >= cap))[0]
        preds.append(F.struct(F.lit(v.key).alias("variant"),
                              (2 * stop["pos"] > stop["n"]).cast("int").alias("prediction")))
    return paths.select("loan_id", "label", "root", F.explode(F.array(*preds)).alias("e")).select(
        "loan_id", F.col("e.variant").alias("variant"), "label",
        F.col("e.prediction").alias("prediction"), "root")
