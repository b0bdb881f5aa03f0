import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from sessionlens import catalog
from sessionlens.operators import evaluation
from sessionlens.plans import boosting, models
from sessionlens.schemas import SESSION_FEATURES


def table_of(spark, rows):
    """Rows of (session, label, p1, p2); the other features are undefined."""
    df = spark.createDataFrame(rows, "session_id long, label int, p1 double, p2 double")
    return df.select("*", *[F.lit(None).cast("double").alias(c) for c in SESSION_FEATURES if c not in df.columns])


def test_one_tree_by_hand(spark):
    """Leaves hold -step * sum(p - y) / (sum(p (1 - p)) + 1) with p = 1/2."""
    rows = [(i, int(i >= 6), float(i), None) for i in range(10)]
    model, = boosting.grow(table_of(spark, rows), [boosting.Candidate(1, 0.5)], rounds=1, subsample=1.0, feature_fraction=1.0)
    assert model.feature[0, 0] == 0 and 5 <= model.cut[0, 0] < 6
    assert model.value[0, 1:] == pytest.approx([-0.1 * 3 / 2.5, 0.1 * 2 / 2])
    got = [r[0] for r in table_of(spark, rows).orderBy("session_id").select(model.probability()).collect()]
    assert got == pytest.approx([1 / (1 + np.exp(0.12))] * 6 + [1 / (1 + np.exp(-0.1))] * 4)


def test_child_weight_held_out_rows_and_undefined_values(spark):
    rows = [(i, int(i % 4 == 0), None if i % 4 == 0 else 1.0, float(i % 2)) for i in range(400)]
    table = table_of(spark, rows).withColumn("fold", (F.col("session_id") % 4 != 0).cast("int"))
    heavy, plain, blind = boosting.grow(table, [boosting.Candidate(2, 60), boosting.Candidate(2, 1), boosting.Candidate(2, 1, held_out=0)],
                                        rounds=4, feature_fraction=1.0, fold="fold")
    assert (heavy.feature == -1).all()  # 400 rows of weight 1/4 can't make two children of 60
    scored = table.select("label", boosting.probabilities([plain, blind]).alias("p")).groupBy("label").agg(
        F.avg(F.col("p")[0]), F.avg(F.col("p")[1])).orderBy("label").collect()
    assert scored[1][1] > 0.5 > scored[0][1]  # undefined values stand apart
    assert scored[1][2] == pytest.approx(scored[0][2]) and scored[0][2] < 0.5  # never saw a buyer


def test_saved_models_and_checkpointed_scores(spark, scratch, monkeypatch):
    rows = [(i, int(i % 3 == 0), float(i % 7), float(i % 3)) for i in range(300)]
    args = {"rounds": 5, "feature_fraction": 0.5, "seed": 3}
    model, = boosting.grow(table_of(spark, rows), [boosting.Candidate()], **args)
    monkeypatch.setattr(boosting, "CHECKPOINT_ROUNDS", 2)
    monkeypatch.setattr(boosting, "DIRECT_SUMS", 1)
    monkeypatch.setattr(boosting, "TASK_SCORES", 20)
    again, = boosting.grow(table_of(spark, rows), [boosting.Candidate()], **args)
    again.save(spark, os.path.join(scratch, "model"))
    loaded = boosting.BoostedTreesModel.load(spark, os.path.join(scratch, "model"))
    assert (loaded.feature == model.feature).all() and loaded.value == pytest.approx(model.value)


def test_trees_grow_on_counts_of_alike_sessions(spark, monkeypatch):
    """400 sessions of 7 kinds are a few counted rows, from which one task or many grow the same trees."""
    table = table_of(spark, [(i, int(i % 7 > 4), float(i % 7), None) for i in range(400)]).withColumn("fold", F.col("session_id") % 2)
    counts = boosting._counts(table, boosting._edges(table, 32), "fold").collect()
    assert len(counts) == 14 and sum(r["sessions"] for r in counts) == 400
    candidates = [boosting.Candidate(2, 1), boosting.Candidate(3, 1, held_out=0), boosting.Candidate(3, 2, held_out=1)]
    alone = boosting.grow(table, candidates, rounds=3, fold="fold")
    monkeypatch.setattr(boosting, "TASK_SCORES", 5)
    for a, b in zip(alone, boosting.grow(table, candidates, rounds=3, fold="fold")):
        assert (a.feature == b.feature).all() and a.value == pytest.approx(b.value)


def test_growing_scores_the_sessions_held_out(spark, monkeypatch):
    """Each model's scores of its own fold come with it, as if the sessions were scored by it again."""
    table = table_of(spark, [(i, int(i % 7 > 4), float(i % 7), None) for i in range(400)]).withColumn("fold", F.col("session_id") % 2)
    candidates = [boosting.Candidate(2, 1), boosting.Candidate(3, 1, held_out=0), boosting.Candidate(3, 2, held_out=1)]

    def scored():
        models, scores = boosting.grow_and_score(table, candidates, rounds=3, fold="fold")
        return models, sorted((r["candidate"], r["label"], round(r["score"], 9), r["sessions"]) for r in scores.collect())

    models, alone = scored()
    again = [(i, r["label"], round(r["p"], 9), r["n"]) for i in (1, 2) for r in table.where(F.col("fold") == i - 1).groupBy(
        "label", "p1", models[i].probability().alias("p")).agg(F.count("*").alias("n")).collect()]
    assert alone == sorted(again) and sum(r[3] for r in alone) == 400
    monkeypatch.setattr(boosting, "TASK_SCORES", 5)
    assert scored()[1] == alone


def test_levels_pass_over_rows_that_the_drawn_features_tell_apart():
    """6 x 5 cells are 6 rows to a tree that only sees the first feature, with the same sums."""
    cell = np.array([a + (b << 8) for a in range(6) for b in range(5)])
    counts = np.stack([cell % 3, cell, 0 * cell, cell % 2, 1 + cell % 4])
    cells = boosting._Cells(counts, np.array([-2, -2]))
    cells.draw(1, 1.0, np.array([0]))
    assert cells.node.shape == (2, 6)
    slope, curve = cells.sums(0, np.array([0]), 8)[:, 0, 0, 0]
    rows, buyers = (np.bincount(cell % 256, x, 8) for x in (counts[4], counts[4] * counts[3]))
    assert slope == pytest.approx(rows / 2 - buyers) and curve == pytest.approx(rows / 4)


def test_alike_sessions_are_scored_as_the_sessions_are(spark):
    table = table_of(spark, [(i, int(i % 7 > 4), float(i % 7), None if i % 3 else 2.0) for i in range(400)])
    alike = boosting.AlikeSessions.of(table, 32)
    model, = boosting.grow(alike, [boosting.Candidate(3, 1)], rounds=5)
    each = table.groupBy("label", model.probability().alias("p")).count().orderBy("label", "p").collect()
    counted = alike.features()
    assert counted.count() == 14
    summed = counted.groupBy("label", model.probability().alias("p")).agg(F.sum("sessions").alias("count"))
    assert summed.orderBy("label", "p").collect() == each
    auc = [evaluation.roc_auc(t.withColumn("run", F.lit(1)).withColumn("score", model.probability()), ["run"], rows=n).first()
           for t, n in ((table, None), (counted, "sessions"))]
    assert auc[0] == auc[1] and auc[0]["positives"] + auc[0]["negatives"] == 400


def test_rows_that_no_cut_tells_apart_are_scored_once():
    rows = np.array([[1.0, 5.0], [2.0, 5.0], [2.5, 5.0], [1.5, 9.0], [3.0, 9.0]])
    first, kind = boosting._alike(rows, [np.array([2.0]), np.array([6.0])])
    assert len(first) == 4 and kind[0] == kind[1] and len(set(kind)) == 4  # a value equal to a cut is not above it
    assert all(kind[f] == k for k, f in enumerate(first))


def test_session_models_rank_buyers_first(spark, data_root):
    table = catalog.training_table(spark, os.path.join(data_root, "sf0.01"))
    _, report, scored = models.train_boosted_trees(table, models.BoostedTreesParams(rounds=60))
    assert report.first()["auc"] >= 0.70
    again = evaluation.roc_auc(scored.withColumn("run", F.lit(1)), ["run"], score="probability").first()["auc"]
    assert again == pytest.approx(report.first()["auc"])
