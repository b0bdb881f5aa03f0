"""Boosted trees by histograms: any number of models grown over one table.

Feature values are cut into bins first, so that rows with equal bins are alike to every
tree.  The table is therefore counted by bins, fold and label, and trees grow on these
counts: they need as many steps as there are different rows of bins, not sessions.

A tree sees only the features drawn for its round.  Rows that these don't tell apart are added up
before it grows, so its levels pass over far fewer rows than there are counts.

Each model is grown by a task of its own while the counts are few enough for one.  More
are dealt out to many tasks, and every tree level takes one pass over them for all models
of one depth.  Each task then adds up gradients by model, node, feature and bin; only these
sums reach the driver, which picks the splits.  Both ways give the same trees.

Splits and leaves follow the second-order expansion of the logistic loss, with an L2
penalty on leaf values.  Undefined feature values sort above all others.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.encoding import encode
from ..schemas import SESSION, SESSION_FEATURES
from ..session import ensure_checkpoint_dir

#: Rounds after which the models' scores are written to the shared checkpoint folder.
CHECKPOINT_ROUNDS = 50
#: Partitions whose sums are added up at once; more are combined by executors first.
DIRECT_SUMS = 32
#: Scores (counts times models) that one task keeps; more are shared out among tasks.
TASK_SCORES = 4_000_000
#: Slots that the counts are dealt to by a hash; each draws its rows on its own, whichever task has it.
SLOTS = 64
#: L2 penalty on leaf values.
PENALTY = 1.0


@dataclass(frozen=True)
class Candidate:
    """One model to grow; rows of ``held_out``, if given, are not learned from."""

    max_depth: int = 4
    min_child_weight: float = 3.0
    held_out: int | None = None


@dataclass
class BoostedTreesModel:
    """Trees in heap order: node i's children are 2i + 1 and 2i + 2.

    A row goes right if its ``feature`` is above the ``cut``; leaves have feature -1.
    """

    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray
    names: tuple[str, ...] = SESSION_FEATURES

    def probability(self) -> Column:
        """The probability of the positive class, from the columns ``names`` with undefined values as NULL."""
        return probabilities([self])[0]

    def _margins(self, rows: np.ndarray) -> np.ndarray:
        total, at = np.zeros(len(rows)), np.arange(len(rows))
        for feature, cut, value in zip(self.feature, self.cut, self.value):
            node = np.zeros(len(rows), int)
            for _ in range(len(feature).bit_length() - 1):
                f = feature[node]
                node = np.where(f < 0, node, 2 * node + 1 + (rows[at, f] > cut[node]))
            total += value[node]
        return total

    def save(self, spark: SparkSession, path: str) -> None:
        tree, node = (x.ravel() for x in np.indices(self.feature.shape))
        spark.createDataFrame(pa.table({
            "tree": tree, "node": node, "feature": self.feature.ravel().astype("i4"), "cut": self.cut.ravel(), "value": self.value.ravel(),
        })).coalesce(1).write.option("compression", "zstd").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedTreesModel:
        rows = spark.read.parquet(path).toPandas().sort_values(["tree", "node"])
        shape = (-1, int(rows["node"].max()) + 1)
        return cls(*(rows[c].to_numpy().reshape(shape) for c in ("feature", "cut", "value")))


def _alike(rows: np.ndarray, cuts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """One row of each kind that no cut tells apart, and the kind of every row."""
    kind = np.zeros(len(rows), "i8")
    for values, between in zip(rows.T, cuts):
        _, first, kind = np.unique(kind * (len(between) + 1) + np.searchsorted(between, values), return_index=True, return_inverse=True)
    return first, kind


def probabilities(models: list[BoostedTreesModel]) -> Column:
    """An array with each model's probability of the positive class."""
    cuts = [np.unique(np.concatenate([m.cut[m.feature == f] for m in models])) for f in range(len(models[0].names))]
    shared = SparkSession.active().sparkContext.broadcast((models, cuts))

    @F.pandas_udf("array<double>")
    def predict(batches: pd.Series) -> pd.Series:
        if not len(batches):
            return pd.Series([], dtype=object)
        models, cuts = shared.value
        rows = np.stack(batches.to_numpy())
        first, kind = _alike(rows, cuts)
        found = 1 / (1 + np.exp(-np.stack([m._margins(rows[first]) for m in models], axis=1)))
        return pd.Series(list(found[kind]))

    return predict(F.array(*[encode(c) for c in models[0].names]))


@dataclass
class _Trees:
    """One tree per model, as it grows."""

    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray

    @classmethod
    def stumps(cls, models: int, depth: int) -> _Trees:
        shape = (models, (2 << depth) - 1)
        return cls(np.full(shape, -1, "i2"), np.zeros(shape, "i2"), np.zeros(shape))


class _Cells:
    """Different rows of bins, the sessions that each stands for, and each model's score of them."""

    def __init__(self, counts: np.ndarray, held_out: np.ndarray):
        """``counts`` has the lines slot, cell (a byte for each feature's bin), fold, label, and sessions."""
        slot, cell, fold, label, sessions = counts
        cells, first, at = np.unique(cell, return_index=True, return_inverse=True)
        order = np.argsort(slot[first], kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        slots, sizes = np.unique(slot[first], return_counts=True)
        self.bins = np.ascontiguousarray(cells[order].astype("<i8").view("u1").reshape(-1, 8).T)
        self.folds = np.unique(fold)
        self.sessions = np.zeros((len(self.folds), 2, len(cells)), "i8")
        self.sessions[np.searchsorted(self.folds, fold), label, place[at]] = sessions
        self.held_out = held_out
        self.margin = np.zeros((len(held_out), len(cells)))
        # Each slot's places that have sessions, and how many.
        places, self.filled = np.arange(self.sessions.size).reshape(self.sessions.shape), []
        for s, end, size in zip(slots, np.cumsum(sizes), sizes):
            inside = self.sessions[..., end - size:end]
            self.filled.append((s, places[..., end - size:end][inside > 0], inside[inside > 0]))
        self.kinds: dict[tuple, tuple[np.ndarray, np.ndarray]] = {}

    def group(self, features: np.ndarray) -> None:
        """Take cells whose bins of ``features`` are equal together, until the next call."""
        key = tuple(features)
        if key not in self.kinds:
            code = np.zeros((self.bins.shape[1], 8), "u1")
            code[:, :len(key)] = self.bins[features].T
            _, first, kind = np.unique(code.view("<u8").ravel(), return_index=True, return_inverse=True)
            self.kinds[key] = np.ascontiguousarray(self.bins[:, first]), kind.astype("i4")
        grouped, kind = self.kinds[key]
        self.grouped, self.kind = grouped.astype("i8"), kind.astype("i8")
        self.node = np.zeros((len(self.margin), grouped.shape[1]), "i8")

    def draw(self, seed: int, share: float, features: np.ndarray) -> None:
        """Draw a share of the sessions for one round, and take each model's gradients of them."""
        self.group(features)
        drawn = np.zeros(self.sessions.shape)
        for slot, at, sessions in self.filled:
            drawn.reshape(-1)[at] = np.random.default_rng([seed, slot]).binomial(sessions, share)
        every, learned = drawn.sum(axis=0), {}
        for fold in set(self.held_out.tolist()):
            others, buyers = every - drawn[self.folds == fold].sum(axis=0)
            learned[fold] = buyers, others + buyers
        # One model at a time: its numbers stay in the processor's cache.
        self.slope, self.curve = np.empty((2, *self.node.shape))
        p, rest = np.empty((2, self.margin.shape[1]))
        for m, fold in enumerate(self.held_out.tolist()):
            buyers, rows = learned[fold]
            np.exp(np.negative(self.margin[m], out=p), out=p)
            np.reciprocal(np.add(p, 1, out=p), out=p)
            np.subtract(1, p, out=rest)
            np.multiply(p, rows, out=p)
            np.multiply(rest, p, out=rest)
            self.curve[m] = np.bincount(self.kind, rest, self.node.shape[1])
            self.slope[m] = np.bincount(self.kind, np.subtract(p, buyers, out=p), self.node.shape[1])

    def descend(self, trees: _Trees) -> None:
        """Go one level down each model's tree; leaves are kept."""
        at = np.arange(self.node.shape[1])
        for node, feature, cut in zip(self.node, trees.feature, trees.cut):
            f = feature.astype("i8")[node]
            below = 2 * node + 1 + (self.grouped.reshape(-1)[f * len(at) + at] > cut[node])
            np.copyto(node, below, where=f >= 0)

    def sums(self, level: int, features: np.ndarray, bins: int) -> np.ndarray:
        """Gradients and their derivatives, added up by feature, model, node of the level, and bin."""
        first, size = (1 << level) - 1, bins << level
        total = np.empty((2, len(features), len(self.node), size))
        for m, (node, slope, curve) in enumerate(zip(self.node, self.slope, self.curve)):
            grouped, here = self.grouped[features], node >= first
            if not here.all():
                node, slope, curve, grouped = node[here], slope[here], curve[here], grouped[:, here]
            for i, at in enumerate((node - first) * bins + grouped):
                total[0, i, m], total[1, i, m] = np.bincount(at, slope, size), np.bincount(at, curve, size)
        return total.reshape(2, len(features), len(self.node), 1 << level, bins)

    def held_out_scores(self, m: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Labels, model ``m``'s probabilities, and numbers of the alike sessions that it didn't learn from."""
        sessions = self.sessions[self.folds == self.held_out[m]].sum(axis=0)
        label, at = np.nonzero(sessions)
        return label, 1 / (1 + np.exp(-self.margin[m, at])), sessions[label, at]

    def rescore(self, trees: _Trees) -> None:
        """Add the values of the leaves that were reached to the scores."""
        self.margin = self.margin.copy()
        for margin, node, value in zip(self.margin, self.node, trees.value):
            margin += value[node][self.kind]


def _sums(parts, level: int, trees: _Trees, features: np.ndarray, bins: int, seed: int, share: float):
    for cells in parts:
        cells.draw(seed, share, features)
        for _ in range(level):
            cells.descend(trees)
        yield cells.sums(level, features, bins)


def _scored(parts, trees: _Trees, depth: int, features: np.ndarray):
    for cells in parts:
        cells.group(features)
        for _ in range(depth):
            cells.descend(trees)
        cells.rescore(trees)
        cells.slope = cells.curve = cells.node = cells.grouped = cells.kind = None
        cells.kinds = {}
        yield cells


def _split(trees: _Trees, level: int, sums: np.ndarray, features: np.ndarray, min_child_weight: np.ndarray, step: float) -> bool:
    """Split the level's nodes where that lowers the loss; tell whether any was."""
    left = sums.cumsum(axis=-1)
    whole = left[..., -1:]
    right = whole - left

    def worth(s: np.ndarray) -> np.ndarray:
        return s[0] ** 2 / (s[1] + PENALTY)

    least = min_child_weight[:, None, None]
    gain = np.where((left[1] >= least) & (right[1] >= least), worth(left) + worth(right) - worth(whole), 0)
    by_node = gain.transpose(1, 2, 0, 3).reshape(len(min_child_weight), 1 << level, -1)
    model, n = np.nonzero(by_node.max(axis=-1) > 1e-9)
    f, cut = np.divmod(by_node.argmax(axis=-1)[model, n], gain.shape[-1])
    node = n + (1 << level) - 1
    if not level:
        total = whole[:, 0, :, 0, 0]
        trees.value[:, 0] = -step * total[0] / (total[1] + PENALTY)
    trees.feature[model, node], trees.cut[model, node] = features[f], cut
    for side, child in ((left, 2 * node + 1), (right, 2 * node + 2)):
        s = side[:, f, model, n, cut]
        trees.value[model, child] = -step * s[0] / (s[1] + PENALTY)
    return len(model) > 0


def _edges(table: DataFrame, bins: int) -> list[np.ndarray]:
    """Upper edges of each feature's bins, at quantiles of its defined values; the last one is their maximum."""
    shares = [i / (bins - 1) for i in range(1, bins)]
    found = table.select(*[F.col(c).cast("double") for c in SESSION_FEATURES]).approxQuantile(list(SESSION_FEATURES), shares, 0.2 / bins)
    return [np.unique(np.array(q, "f8")) for q in found]


def _counts(table: DataFrame, edges: list[np.ndarray], fold: str | None) -> DataFrame:
    """Sessions by cell (a row of bins, one byte for each feature), fold and label."""
    def binned(batches):
        for batch in batches:
            label, held, *values = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            cell = np.zeros((len(label), 8), "u1")
            for i, (e, v) in enumerate(zip(edges, values)):
                cell[:, i] = np.searchsorted(e, v)
            yield pa.RecordBatch.from_arrays([pa.array(cell.view("<i8").ravel()), pa.array(held), pa.array(label)], names=["cell", "fold", "label"])

    held = F.col(fold) if fold else F.lit(-1)
    columns = [F.col("label").cast("int"), held.cast("int").alias("fold"), *[encode(c).alias(c) for c in SESSION_FEATURES]]
    return (table.select(*columns).mapInArrow(binned, "cell long, fold int, label int")
            .groupBy("cell", "fold", "label").agg(F.count(F.lit(1)).alias("sessions"))
            .select(F.pmod(F.xxhash64("cell"), F.lit(SLOTS)).alias("slot"), "cell", "fold", "label", "sessions"))


@dataclass
class AlikeSessions:
    """Sessions counted by what trees can tell apart: one row per cell, fold and label."""

    edges: list[np.ndarray]
    counts: DataFrame

    @classmethod
    def of(cls, table: DataFrame, bins: int, fold: str | None = None) -> AlikeSessions:
        ensure_checkpoint_dir(table.sparkSession)
        edges = _edges(table, bins)
        return cls(edges, _counts(table, edges, fold).checkpoint())

    def features(self) -> DataFrame:
        """Each count's ``label``, ``fold`` and ``sessions``, with features that every tree grown
        on these bins scores as it does the sessions': the upper edges of their bins."""
        columns = []
        for i, (name, edges) in enumerate(zip(SESSION_FEATURES, self.edges)):
            at = F.shiftright("cell", 8 * i).bitwiseAND(F.lit(255))
            columns.append(F.get(F.lit(edges.tolist()).cast("array<double>"), at.cast("int")).alias(name))
        return self.counts.select("label", "fold", "sessions", *columns)

    def gathered(self) -> np.ndarray:
        """The counts as lines of slot, cell, fold, label, and sessions."""
        return np.stack([c.to_numpy().astype("i8") for c in self.counts.toArrow().columns])


@dataclass
class _Plan:
    """How the trees of some candidates of one depth grow, round by round."""

    candidates: list[Candidate]
    rounds: int
    subsample: float
    n_features: int
    step: float
    bins: int
    seed: int

    def held_out(self) -> np.ndarray:
        return np.array([-2 if c.held_out is None else c.held_out for c in self.candidates])

    def grow(self, add_up, rescore) -> list[_Trees]:
        """``add_up(round, level, trees, features)`` gives the sums that a level's splits are picked
        by; ``rescore(round, trees, features)`` takes the finished trees of a round."""
        depth, grown = self.candidates[0].max_depth, []
        weight, rng = np.array([float(c.min_child_weight) for c in self.candidates]), np.random.default_rng(self.seed)
        for r in range(self.rounds):
            trees = _Trees.stumps(len(self.candidates), depth)
            features = np.sort(rng.choice(len(SESSION_FEATURES), self.n_features, replace=False))
            for level in range(depth):
                if not _split(trees, level, add_up(r, level, trees, features), features, weight, self.step):
                    break
            rescore(r, trees, features)
            grown.append(trees)
        return grown

    def by_one_task(self, counts: np.ndarray) -> tuple[list[_Trees], _Cells]:
        """Grow the trees here, from all counts, and return the scored cells with them."""
        cells = _Cells(counts, self.held_out())

        def add_up(r: int, level: int, trees: _Trees, features: np.ndarray) -> np.ndarray:
            if level:
                cells.descend(trees)
            else:
                cells.draw(self.seed + r, self.subsample, features)
            return cells.sums(level, features, self.bins)

        def rescore(r: int, trees: _Trees, features: np.ndarray) -> None:
            cells.descend(trees)
            cells.rescore(trees)

        return self.grow(add_up, rescore), cells

    def by_many_tasks(self, counts: RDD) -> list[_Trees]:
        """Grow the trees by one job for each level, from counts whose slots are kept together."""
        held_out, depth = self.held_out(), self.candidates[0].max_depth
        state = counts.map(lambda part: _Cells(part, held_out)).persist(StorageLevel.MEMORY_AND_DISK)
        before: list[RDD] = []

        def add_up(r: int, level: int, trees: _Trees, features: np.ndarray) -> np.ndarray:
            sums = state.mapPartitions(partial(_sums, level=level, trees=trees, features=features, bins=self.bins,
                                               seed=self.seed + r, share=self.subsample))
            total = sum(sums.collect()) if sums.getNumPartitions() <= DIRECT_SUMS else sums.treeReduce(np.add)
            while before:
                before.pop().unpersist()
            return total

        def rescore(r: int, trees: _Trees, features: np.ndarray) -> None:
            nonlocal state
            before.append(state)
            state = state.mapPartitions(partial(_scored, trees=trees, depth=depth, features=features)).persist(StorageLevel.MEMORY_AND_DISK)
            if r % CHECKPOINT_ROUNDS == CHECKPOINT_ROUNDS - 1:
                state.checkpoint()

        grown = self.grow(add_up, rescore)
        for old in (*before, state):
            old.unpersist()
        return grown


def _columns(rows) -> np.ndarray:
    return np.array([tuple(r) for r in rows], "i8").reshape(-1, 5).T


GROWN = "candidate int, label int, score double, sessions long, trees binary"


def _by_single_tasks(alike: AlikeSessions, plans: list[_Plan], groups: list[list[int]]) -> tuple[list[list[_Trees]], DataFrame]:
    """Grow each plan's trees by one task; also return what ``grow_and_score`` tells of the rows held out."""
    spark = alike.counts.sparkSession
    shared = spark.sparkContext.broadcast(alike.gathered())

    def rows(candidate: int, label, score, sessions, trees) -> pa.RecordBatch:
        columns = np.full(len(label), candidate), label, score, sessions, trees
        types = pa.int32(), pa.int32(), pa.float64(), pa.int64(), pa.binary()
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["candidate", "label", "score", "sessions", "trees"])

    def grown(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number in (n for b in batches for n in b.column(0).to_pylist()):
            trees, cells = plans[number].by_one_task(shared.value)
            yield rows(number, [None], [None], [None], [pickle.dumps(trees)])
            for m, candidate in enumerate(groups[number]):
                if plans[number].candidates[m].held_out is not None:
                    found = cells.held_out_scores(m)
                    yield rows(candidate, *found, [None] * len(found[0]))

    found = spark.range(0, len(plans), 1, len(plans)).mapInArrow(grown, GROWN).checkpoint()
    trees = {r["candidate"]: pickle.loads(r["trees"]) for r in found.where("trees is not null").select("candidate", "trees").collect()}
    shared.unpersist()
    return [trees[n] for n in range(len(plans))], found.where("trees is null").drop("trees")


def grow(table: DataFrame | AlikeSessions, candidates: list[Candidate], *args, **kw) -> list[BoostedTreesModel]:
    """The models of :func:`grow_and_score`."""
    return grow_and_score(table, candidates, *args, **kw)[0]


def grow_and_score(table: DataFrame | AlikeSessions, candidates: list[Candidate], rounds: int = 500, subsample: float = 0.8,
                   feature_fraction: float = 0.5, step: float = 0.1, bins: int = 32, seed: int = 7,
                   fold: str | None = None) -> tuple[list[BoostedTreesModel], DataFrame]:
    """Grow one model per candidate over ``table`` (session features and a 0/1 ``label``, or their counts).

    Also returns how each model scores the rows that it held out: (candidate, label, score, sessions),
    with the candidate's place in the list, and one row for alike sessions.

    All models draw the same rows and features in each round.  ``fold`` names the column that
    candidates hold rows out by.  Where many tasks share the counts, candidates of different
    depth grow side by side, and scores are cached, and checkpointed every so often, so a lost
    executor costs some rounds at most.
    """
    alike = table if isinstance(table, AlikeSessions) else AlikeSessions.of(table, bins, fold)
    edges, counts = alike.edges, alike.counts
    spark, size = counts.sparkSession, counts.count()
    plan = partial(_Plan, rounds=rounds, subsample=subsample, n_features=max(1, round(feature_fraction * len(SESSION_FEATURES))),
                   step=step, bins=bins, seed=seed)
    by_depth: dict[int, list[int]] = {}
    for i, c in enumerate(candidates):
        by_depth.setdefault(c.max_depth, []).append(i)
    groups, cores, scored = list(by_depth.values()), spark.sparkContext.defaultParallelism, None
    if size <= TASK_SCORES:
        # Models that share a task share its draws; all tasks run at once if the models' size allows.
        most = next(n for n in range(1, len(candidates) + 1) if n == len(candidates) or sum(-(-len(g) // n) for g in groups) <= cores)
        most = min(most, TASK_SCORES // max(size, 1))
        groups = [g[i:i + most] for g in reversed(groups) for i in range(0, len(g), most)]
        grown, scored = _by_single_tasks(alike, [plan([candidates[i] for i in g]) for g in groups], groups)
    else:
        parts = min(SLOTS, max(cores, size * len(candidates) // TASK_SCORES))
        dealt = counts.repartition(parts, "slot").rdd.mapPartitions(lambda rows: [_columns(rows)]).persist(StorageLevel.MEMORY_AND_DISK)
        with ThreadPoolExecutor(len(groups)) as pool:
            grown = list(pool.map(lambda group: plan([candidates[i] for i in group]).by_many_tasks(dealt), groups))
        dealt.unpersist()
    cuts = np.array([np.append(e, np.full(bins - len(e), np.inf)) for e in edges])
    models: list = [None] * len(candidates)
    for group, trees in zip(groups, grown):
        for m, i in enumerate(group):
            feature, cut, value = (np.stack([getattr(t, part)[m] for t in trees]) for part in ("feature", "cut", "value"))
            models[i] = BoostedTreesModel(feature, cuts[feature, cut], value)
    return models, _held_out(alike, candidates, models) if scored is None else scored


def _held_out(alike: AlikeSessions, candidates: list[Candidate], models: list[BoostedTreesModel]) -> DataFrame:
    """What ``grow_and_score`` tells of the rows held out, by scoring them again."""
    parts = [alike.counts.sparkSession.createDataFrame([], GROWN).drop("trees")]
    for f in sorted({c.held_out for c in candidates} - {None}):
        own = [i for i, c in enumerate(candidates) if c.held_out == f]
        parts.append(alike.features().where(F.col("fold") == f).repartition(SLOTS).select(
            "label", "sessions", F.posexplode(probabilities([models[i] for i in own])).alias("_at", "score")).select(
            F.get(F.lit(own), F.col("_at")).alias("candidate"), "label", "score", "sessions"))
    return reduce(DataFrame.union, parts)
