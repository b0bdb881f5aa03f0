"""Random forests grown on counts of alike sessions.

Features are cut into few bins, so a table has few different rows of them, however many
sessions it has.  Each tree draws its bootstrap sample from the counts of these rows, and
needs as many steps as there are rows.  Trees, or folds in a search, are grown by separate tasks.

A tree whose nodes need more rows to split is the top of one whose nodes need fewer, and the
first trees of a forest are a smaller forest.  So a search grows one forest per fold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.encoding import encode
from ..schemas import SESSION_FEATURES
from .boosting import AlikeSessions, _alike


@dataclass
class Tree:
    """Nodes, the root first.  A row goes to node ``below`` if its ``feature`` is at most the
    ``cut``, else to the node after that; leaves have feature -1.  ``share`` is the weighted
    share of buyers among the node's ``rows``."""

    feature: np.ndarray
    cut: np.ndarray
    below: np.ndarray
    share: np.ndarray
    rows: np.ndarray

    def shares(self, values: np.ndarray, min_splits: np.ndarray = np.zeros(1)) -> np.ndarray:
        """The share that each row of ``values`` ends at, if nodes of fewer rows than each of ``min_splits`` are leaves."""
        node, at = np.zeros(len(values), "i8"), np.arange(len(values))
        found = np.full((len(min_splits), len(values)), self.share[0])
        while len(at := at[self.feature[node[at]] >= 0]):
            above = node[at]
            node[at] = self.below[above] + (values[at, self.feature[above]] > self.cut[above])
            found[:, at] = np.where(self.rows[above] >= min_splits[:, None], self.share[node[at]], found[:, at])
        return found


@dataclass
class ForestModel:
    trees: list[Tree]

    def probability(self) -> Column:
        """The mean share of buyers over all trees, from the session features with undefined values as NULL."""
        cuts = [np.unique(np.concatenate([t.cut[t.feature == f] for t in self.trees])) for f in range(len(SESSION_FEATURES))]
        shared = SparkSession.active().sparkContext.broadcast((self.trees, cuts))

        @F.pandas_udf("double")
        def predict(batch: pd.Series) -> pd.Series:
            if not len(batch):
                return pd.Series([], dtype="f8")
            trees, cuts = shared.value
            values = np.stack(batch.to_numpy())
            first, kind = _alike(values, cuts)
            return pd.Series((sum(t.shares(values[first])[0] for t in trees) / len(trees))[kind])

        return predict(F.array(*[encode(c) for c in SESSION_FEATURES]))

    def save(self, spark: SparkSession, path: str) -> None:
        columns = {c: np.concatenate([getattr(t, c) for t in self.trees]) for c in ("feature", "cut", "below", "share", "rows")}
        sizes = [len(t.feature) for t in self.trees]
        spark.createDataFrame(pa.table({
            "tree": np.repeat(np.arange(len(sizes)), sizes), "node": np.concatenate([np.arange(n) for n in sizes]), **columns,
        })).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ForestModel:
        rows = spark.read.parquet(path).toPandas().sort_values(["tree", "node"])
        return cls([Tree(*(t[c].to_numpy() for c in ("feature", "cut", "below", "share", "rows"))) for _, t in rows.groupby("tree")])


@dataclass
class Growth:
    """How the trees of a forest grow."""

    min_split: int
    max_depth: int
    bins: int
    seed: int
    #: Weight of a session without and with a purchase.
    weights: tuple[float, float]

    def tree(self, cells: np.ndarray, sessions: np.ndarray, number: int, fold: int = -1) -> Tree:
        """Grow one tree on ``cells`` (the bins of each feature), which stand for ``sessions`` of each label."""
        rng = np.random.default_rng([self.seed, fold + 1, number])
        drawn = rng.poisson(sessions)
        mass = np.stack([drawn[0] * self.weights[0], drawn[1] * self.weights[1], drawn.sum(axis=0)])
        at = np.flatnonzero(mass[2])
        place, nodes, start, levels = np.zeros(len(at), "i8"), 1, 0, []
        n_features = math.ceil(math.sqrt(len(cells)))
        while nodes:
            index = place * self.bins
            left = np.stack([[np.bincount(index + c[at], m[at], nodes * self.bins) for c in cells] for m in mass])
            left = left.reshape(3, len(cells), nodes, self.bins).cumsum(axis=-1)
            whole = left[..., -1:]
            gain = np.where((left[2] > 0) & (left[2] < whole[2]), _impurity(whole) - _impurity(left) - _impurity(whole - left), 0)
            gain[rng.random((len(cells), nodes)).argsort(axis=0).argsort(axis=0) >= n_features] = 0
            by_node = gain.transpose(1, 0, 2).reshape(nodes, -1)
            others, buyers, rows = whole[:, 0, :, 0]
            split = (by_node.max(axis=1) > 1e-9) & (rows >= self.min_split) & (len(levels) < self.max_depth)
            feature, cut = np.divmod(by_node.argmax(axis=1), self.bins)
            child = 2 * (np.cumsum(split) - 1)
            levels.append((np.where(split, feature, -1), cut, start + nodes + child, buyers / np.maximum(others + buyers, 1e-300), rows))
            at, place = at[split[place]], place[split[place]]
            place = child[place] + (cells[feature[place], at] > cut[place])
            start, nodes = start + nodes, 2 * int(split.sum())
        return Tree(*(np.concatenate(part) for part in zip(*levels)))


def _impurity(mass: np.ndarray) -> np.ndarray:
    """Gini impurity times the weight of the rows."""
    return 2 * mass[0] * mass[1] / np.maximum(mass[0] + mass[1], 1e-300)


def _by_fold(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bins of each different cell, by feature; and its sessions by fold and label.  Folds count from 0, or are all -1."""
    _, cell, fold, label, sessions = counts
    different, at = np.unique(cell, return_inverse=True)
    found = np.zeros((max(1, fold.max(initial=0) + 1), 2, len(different)), "i8")
    np.add.at(found, (np.maximum(fold, 0), label, at), sessions)
    return np.ascontiguousarray(different.astype("<i8").view("u1").reshape(-1, 8).T), found


def grow_forest(alike: AlikeSessions, growth: Growth, trees: int) -> ForestModel:
    """Grow a forest of all sessions that were counted."""
    context = alike.counts.sparkSession.sparkContext
    shared = context.broadcast(_by_fold(alike.gathered()))

    def grow(number: int) -> Tree:
        cells, sessions = shared.value
        return growth.tree(cells, sessions.sum(axis=0), number)

    grown = context.parallelize(range(trees), min(trees, context.defaultParallelism)).map(grow).collect()
    shared.unpersist()
    edges = np.array([np.append(e, np.full(growth.bins - len(e), np.inf)) for e in alike.edges])
    return ForestModel([replace(t, cut=edges[t.feature, t.cut]) for t in grown])


def held_out_scores(alike: AlikeSessions, growth: Growth, sizes: tuple[int, ...], min_splits: tuple[int, ...], tasks: int) -> DataFrame:
    """Scores of each fold's sessions by forests of the other folds, for every size and fewest rows to split.

    Returns (fold, num_trees, min_split, label, score, sessions), with one row for alike sessions.
    """
    spark = alike.counts.sparkSession
    shared = spark.sparkContext.broadcast(_by_fold(alike.gathered()))
    growth, least = replace(growth, min_split=min(min_splits)), np.array(min_splits)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, sessions = shared.value
        for fold in (f for b in batches for f in b.column(0).to_pylist()):
            label, at = np.nonzero(sessions[fold])
            total, learned = np.zeros((len(least), cells.shape[1])), sessions.sum(axis=0) - sessions[fold]
            for number in range(max(sizes)):
                total += growth.tree(cells, learned, number, fold).shares(cells.T, least)
                for split, score in zip(min_splits, total / (number + 1)) if number + 1 in sizes else ():
                    n = len(at)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x) for x in (np.full(n, fold, "i4"), np.full(n, number + 1, "i4"), np.full(n, split, "i4"),
                                               label.astype("i4"), score[at], sessions[fold][label, at])],
                        names=["fold", "num_trees", "min_split", "label", "score", "sessions"])

    folds = len(shared.value[1])
    return spark.range(0, folds, 1, max(1, min(folds, tasks))).mapInArrow(
        scored, "fold int, num_trees int, min_split int, label int, score double, sessions long")
