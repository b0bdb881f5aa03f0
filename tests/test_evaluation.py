import pytest

from sessionlens.operators import evaluation, labels

from .fixtures import golden_clicks


def test_metrics_examples(spark):
    rows = [(1, 1, 1), (2, 1, 0), (3, 1, 0), (4, 0, 1), (5, 0, 0)]
    df = spark.createDataFrame(rows, "session_id long, label int, prediction int")
    m = evaluation.binary_metrics(df).collect()[0]
    assert (m["precision"], m["f1"], m["accuracy"]) == (0.5, pytest.approx(0.4), 0.4)
    assert m["recall"] == pytest.approx(1 / 3)
    zeros = spark.createDataFrame([(s, y, 0) for s, y, _ in rows], "session_id long, label int, prediction int")
    z = evaluation.binary_metrics(zeros).collect()[0]
    assert (z["precision"], z["recall"], z["f1"], z["accuracy"]) == (0.0, 0.0, 0.0, 0.4)


def test_auc_with_ties(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)], "label int, score double")
    r = evaluation.roc_auc(df).collect()[0]
    assert (r["auc"], r["positives"], r["negatives"]) == (0.875, 2, 2)


def test_auc_undefined_for_one_class(spark):
    df = spark.createDataFrame([(1, 0.1), (1, 0.5)], "label int, score double")
    assert evaluation.roc_auc(df).collect()[0]["auc"] is None


def test_auc_against_pairwise_count(spark):
    import random
    rnd = random.Random(5)
    rows = [(rnd.randint(0, 1), round(rnd.random(), 2)) for _ in range(300)]
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    brute = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg) / (len(pos) * len(neg))
    df = spark.createDataFrame(rows, "label int, score double")
    assert evaluation.roc_auc(df).collect()[0]["auc"] == pytest.approx(brute, rel=1e-12)


def test_labels_and_weights(spark):
    clicks = spark.createDataFrame([(1,), (2,), (3,)], "session_id long")
    buys = spark.createDataFrame([(2,), (2,), (9,)], "session_id long")
    got = sorted(tuple(r) for r in labels.session_labels(clicks, buys).collect())
    assert got == [(1, 0), (2, 1), (3, 0)]
    assert [tuple(r) for r in labels.unclicked_buy_sessions(clicks, buys).collect()] == [(9, 1)]
    six = spark.createDataFrame([(i, 1 if i < 2 else 0) for i in range(6)], "session_id long, label int")
    w = {r["label"]: r["weight"] for r in evaluation.balanced_class_weights(six).collect()}
    assert w == {1: 1.5, 0: 0.75}


def test_training_table_matches_by_key(spark):
    clicks = golden_clicks(spark)
    buys = spark.createDataFrame([(25,), (5,)], "session_id long")
    from sessionlens.operators.features import session_features
    t = {r["session_id"]: r["label"] for r in labels.training_table(session_features(clicks), buys).collect()}
    assert t == {5: 1, 10: 0, 15: 0, 20: 0, 25: 1, 30: 0}


def test_runs_without_usable_rows_are_reported(spark, scratch):
    from sessionlens import catalog
    golden_clicks(spark).write.parquet(f"{scratch}/click_log.parquet")
    spark.createDataFrame([(5,)], "session_id long").write.parquet(f"{scratch}/buy_log.parquet")
    spark.createDataFrame([("a", 5, 0.9, 1), ("a", 10, 0.1, 0), ("b", 5, None, None), ("c", -1, 0.5, 1)],
                          "run_id string, session_id long, score double, prediction int").write.parquet(
        f"{scratch}/session_scores.parquet")
    metrics = {r["run_id"]: tuple(r)[1:] for r in catalog.binary_metrics(spark, scratch).collect()}
    assert metrics["b"] == metrics["c"] == (0, 0, 0, 0) and metrics["a"] == (1, 1, 1, 1)
    aucs = {r["run_id"]: tuple(r)[1:] for r in catalog.roc_auc(spark, scratch).collect()}
    assert aucs == {"a": (1.0, 1, 1), "b": (None, 0, 0), "c": (None, 0, 0)}
    assert catalog.write_metrics(spark, scratch).count() == 12
