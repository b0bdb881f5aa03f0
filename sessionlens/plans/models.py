"""Purchase models: boosted trees and class-weighted random forests.

Model input is the eight session features with undefined values encoded
as the largest float32 value.
Training, scoring and cross-validation are Spark jobs; only the fitted models
and the metric rows reach the driver.

Boosted trees are grown by ``plans.boosting``, by default in 500 rounds of depth 4 with
row subsample 0.8, half the features per tree and minimum child weight 3.  Forests are
grown by ``plans.forests``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import evaluation
from ..operators.sampling import kfold_assignment, train_validation_split
from ..schemas import SESSION, SESSION_FEATURES
from ..session import ensure_checkpoint_dir
from .boosting import AlikeSessions, BoostedTreesModel, Candidate, grow_and_score
from .forests import ForestModel, Growth, grow_forest, held_out_scores

RF_NUM_TREES_GRID = tuple(range(5, 56, 5))
RF_MIN_SPLIT_GRID = (4, 8, 16, 32, 64, 128, 256)
GBT_DEPTH_GRID = (4, 5, 6)
GBT_MIN_CHILD_WEIGHT_GRID = (1, 2, 3)


@dataclass
class BoostedTreesParams:
    rounds: int = 500
    max_depth: int = 4
    subsample: float = 0.8
    feature_fraction: float = 0.5
    min_child_weight: float = 3.0
    step_size: float = 0.1
    max_bins: int = 32
    seed: int = 7

    def grow(self, table: DataFrame | AlikeSessions, candidates: list[Candidate],
             fold: str | None = None) -> tuple[list[BoostedTreesModel], DataFrame]:
        """Grow models that differ in nothing but what the candidates set, and score the rows that they hold out."""
        return grow_and_score(table, candidates, self.rounds, self.subsample, self.feature_fraction, self.step_size,
                              self.max_bins, self.seed, fold)


@dataclass
class RandomForestParams:
    num_trees: int = 10
    min_split: int = 2
    max_depth: int = 30
    # Coarse quantile bins keep deep, pure-leaf trees from fitting noise in
    # the long-tailed duration features.
    max_bins: int = 8
    seed: int = 7

    def growth(self, weighted: DataFrame) -> Growth:
        """How trees grow, with the class weights of ``weighted``."""
        weights = dict(map(tuple, weighted.groupBy("label").agg(F.max("weight")).collect()))
        return Growth(self.min_split, self.max_depth, self.max_bins, self.seed, (weights.get(0, 1.0), weights.get(1, 1.0)))


def with_split(table: DataFrame) -> DataFrame:
    """Training table with the seeded 80/20 ``split`` column."""
    return table.join(train_validation_split(table), SESSION)


def fit_boosted_trees(train: DataFrame, params: BoostedTreesParams | None = None) -> BoostedTreesModel:
    params = params or BoostedTreesParams()
    return params.grow(train, [Candidate(params.max_depth, params.min_child_weight)])[0][0]


def fit_random_forest(train: DataFrame, params: RandomForestParams | None = None) -> ForestModel:
    """Class-weighted forest; ``train`` must carry a ``weight`` column."""
    params = params or RandomForestParams()
    return grow_forest(AlikeSessions.of(train, params.max_bins), params.growth(train), params.num_trees)


def score(model: BoostedTreesModel | ForestModel, table: DataFrame) -> DataFrame:
    """``probability`` of buying and ``prediction`` (probability >= 0.5) per session."""
    keep = [c for c in table.columns if c not in SESSION_FEATURES]
    out = table.select(*keep, model.probability().alias("probability"))
    return out.withColumn("prediction", (F.col("probability") >= 0.5).cast("int"))


def holdout_report(scored: DataFrame) -> DataFrame:
    """Precision, recall, F1, accuracy and exact AUC of scored validation rows."""
    m = evaluation.binary_metrics(scored.withColumn("_g", F.lit(1)), ["_g"])
    a = evaluation.roc_auc(scored.withColumn("_g", F.lit(1)), ["_g"], score="probability")
    return m.join(a.select("_g", "auc"), "_g").drop("_g")


def train_boosted_trees(table: DataFrame, params: BoostedTreesParams | None = None):
    """Fit on the training 80% and report holdout metrics; returns (model, report, scored)."""
    ensure_checkpoint_dir(table.sparkSession)
    split = with_split(table).checkpoint()
    model = fit_boosted_trees(split.where(F.col("split") == "train").drop("split"), params)
    scored = score(model, split.where(F.col("split") == "validation").drop("split")).checkpoint()
    return model, holdout_report(scored), scored


def train_random_forest(table: DataFrame, params: RandomForestParams | None = None):
    """Fit a class-weighted forest on the training 80%; returns (model, report, scored).

    Class weights ``n / (2 n_c)`` are computed once over all labelled sessions.
    """
    ensure_checkpoint_dir(table.sparkSession)
    weighted = evaluation.balanced_class_weights(table)
    split = with_split(weighted).checkpoint()
    model = fit_random_forest(split.where(F.col("split") == "train").drop("split"), params)
    scored = score(model, split.where(F.col("split") == "validation").drop("split", "weight"))
    return model, holdout_report(scored), scored


def tune_random_forest(table: DataFrame, num_trees=RF_NUM_TREES_GRID, min_split=RF_MIN_SPLIT_GRID,
                       parallelism: int = 4, base: RandomForestParams | None = None):
    """Mean 4-fold AUC of every (num_trees, min_split) candidate, in grid order.

    The first n trees of a forest are a forest of n trees, and trees are cut back to need more
    rows to split, so one forest per fold serves every candidate.  ``parallelism`` folds grow at a time.
    """
    ensure_checkpoint_dir(table.sparkSession)
    params = base or RandomForestParams()
    weighted = evaluation.balanced_class_weights(table).checkpoint()
    alike = AlikeSessions.of(weighted.join(kfold_assignment(table), SESSION).checkpoint(), params.max_bins, "fold")
    scored = held_out_scores(alike, params.growth(weighted), tuple(num_trees), tuple(min_split), parallelism)
    total = {(n, s): 0.0 for n in num_trees for s in min_split}
    for r in evaluation.roc_auc(scored, ["fold", "num_trees", "min_split"], rows="sessions").collect():
        total[r["num_trees"], r["min_split"]] += r["auc"] or 0.0
    return [(int(n), int(s), auc / 4) for (n, s), auc in total.items()]


def tune_boosted_trees(table: DataFrame, depths=GBT_DEPTH_GRID, min_child_weights=GBT_MIN_CHILD_WEIGHT_GRID,
                       base: BoostedTreesParams | None = None) -> tuple[list[tuple], list[BoostedTreesModel]]:
    """Mean 4-fold AUC of every (max_depth, min_child_weight) candidate, in grid order, and
    each candidate's model of the whole table.

    All models of all folds grow together, those of the whole table among them, so the best
    candidate needs no further fit.  Growing a model also scores the sessions that it holds out.
    """
    ensure_checkpoint_dir(table.sparkSession)
    grid = [(d, w) for d in depths for w in min_child_weights]
    params = base or BoostedTreesParams()
    alike = AlikeSessions.of(table.join(kfold_assignment(table), SESSION).checkpoint(), params.max_bins, "fold")
    fitted, scored = params.grow(alike, [Candidate(d, w, f) for f in (None, 0, 1, 2, 3) for d, w in grid])
    total = [0.0] * len(grid)
    for r in evaluation.roc_auc(scored, ["candidate"], rows="sessions").collect():
        total[r["candidate"] % len(grid)] += r["auc"] or 0.0
    return [(int(d), int(w), auc / 4) for (d, w), auc in zip(grid, total)], fitted[:len(grid)]


def best_candidate(rows: list[tuple], names: tuple[str, str]) -> tuple[str, float]:
    """The first candidate in grid order with the highest mean AUC, as
    ``'name=value,name=value'`` and its mean."""
    best = None
    for r in rows:
        if best is None or r[-1] > best[-1]:
            best = r
    params = ",".join(f"{n}={v}" for n, v in zip(names, best[:-1]))
    return params, best[-1]
