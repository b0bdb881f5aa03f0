"""Models learn a planted signal; splits and scores have the promised shape."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sessionlens.operators import evaluation, labels
from sessionlens.operators.features import session_features
from sessionlens.plans import forests, jobs, models


@pytest.fixture(scope="module")
def planted(spark):
    """2,000 three-click sessions: even ones click A,A,B and buy, odd ones A,B,A."""
    ids = spark.range(6000)
    sid = (F.col("id") / 3).cast("bigint")
    pos = F.col("id") % 3
    even = sid % 2 == 0
    item = F.when(pos == 0, 1).when(pos == 1, F.when(even, 1).otherwise(2)).otherwise(
        F.when(even, 2).otherwise(1)).cast("bigint")
    step = (F.lit(1) + sid % 7) * pos
    ts = (F.lit("2025-01-01 00:00:00").cast("timestamp_ntz")
          + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), step.cast("decimal(10,6)")))
    clicks = ids.select(sid.alias("session_id"), ts.alias("ts"), item.alias("item_id"),
                        F.lit(None).cast("string").alias("category"), F.col("id").alias("line_no"))
    buys = clicks.where(even & (pos == 0)).select("session_id")
    return labels.training_table(session_features(clicks), buys).cache()


def test_boosted_trees_learn(planted):
    model, report, scored = models.train_boosted_trees(planted, models.BoostedTreesParams(rounds=10))
    r = report.collect()[0]
    assert r["auc"] > 0.95
    assert all(0 <= r[c] <= 1 for c in ("precision", "recall", "f1", "accuracy"))
    assert scored.count() == scored.select("session_id").distinct().count() == 400


def test_forest_learns(planted):
    _, report, _ = models.train_random_forest(planted, models.RandomForestParams(num_trees=10))
    assert report.collect()[0]["auc"] > 0.95


def test_forest_grows_on_counts_of_alike_sessions(planted, spark, scratch):
    """2,000 sessions of a few kinds are a few rows to the forest, which is kept as it is."""
    weighted = evaluation.balanced_class_weights(planted)
    model = models.fit_random_forest(weighted, models.RandomForestParams(num_trees=6, min_split=300))
    for tree in model.trees:
        assert 1500 < tree.rows[0] < 2500 and (tree.rows[tree.feature >= 0] >= 300).all()
        inner = np.flatnonzero(tree.feature >= 0)
        assert (tree.rows[tree.below[inner]] + tree.rows[tree.below[inner] + 1] == tree.rows[inner]).all()
    model.save(spark, f"{scratch}/forest")
    again = forests.ForestModel.load(spark, f"{scratch}/forest")
    scores = [models.score(m, planted).orderBy("session_id").collect() for m in (model, again)]
    assert scores[0] == scores[1]


def test_tree_cut_back_to_more_rows():
    """Shares where nodes of fewer than 200 rows are leaves: the right half stays whole."""
    tree = forests.Tree(*map(np.array, ([0, -1, 0, -1, -1], [1, 0, 2, 0, 0], [1, 0, 3, 0, 0], [.5, .1, .6, .2, .9], [300, 180, 120, 60, 60])))
    values = np.array([[1.0], [2.0], [3.0]])
    assert tree.shares(values, np.array([2, 200, 400])).tolist() == [[.1, .2, .9], [.1, .6, .6], [.5, .5, .5]]


def test_split_is_disjoint(planted):
    s = models.with_split(planted)
    counts = {r["split"]: r["n"] for r in s.groupBy("split").agg(F.count("*").alias("n")).collect()}
    assert counts == {"train": 1600, "validation": 400}


def test_small_searches(planted):
    rf_rows = models.tune_random_forest(planted, num_trees=(5,), min_split=(4, 8), parallelism=2)
    assert [r[:2] for r in rf_rows] == [(5, 4), (5, 8)] and all(0 <= r[2] <= 1 for r in rf_rows)
    gbt_rows, fitted = models.tune_boosted_trees(planted, depths=(2, 4), min_child_weights=(1,),
                                                 base=models.BoostedTreesParams(rounds=5))
    assert [r[:2] for r in gbt_rows] == [(2, 1), (4, 1)] and len(fitted) == 2 and all(r[2] > 0.9 for r in gbt_rows)


def test_best_candidate_ties_go_to_grid_order():
    rows = [(5, 4, 0.7), (5, 8, 0.8), (10, 4, 0.8)]
    assert models.best_candidate(rows, ("num_trees", "min_split")) == ("num_trees=5,min_split=8", 0.8)


def test_fitted_model_is_kept(planted, scratch):
    params = models.BoostedTreesParams(rounds=3)
    m1, r1 = jobs.fitted_boosted_trees(planted, scratch, params)
    m2, r2 = jobs.fitted_boosted_trees(planted, scratch, params)
    assert r1.collect() == r2.collect()
    a = models.score(m1, planted).orderBy("session_id").collect()
    b = models.score(m2, planted).orderBy("session_id").collect()
    assert a == b
