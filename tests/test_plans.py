"""The feature plan keeps one shuffle and stays in the JVM."""

from sessionlens.operators import ordering
from sessionlens.operators.features import session_features

from .fixtures import golden_clicks


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_features_use_one_exchange_and_no_python(spark):
    plan = _plan(session_features(golden_clicks(spark), rows_per_chunk=None))
    assert plan.count("Exchange") == 1
    assert "Python" not in plan and "ArrowEval" not in plan


def test_window_is_partitioned_by_session(spark):
    plan = _plan(session_features(golden_clicks(spark), rows_per_chunk=None))
    assert "SinglePartition" not in plan
    assert "hashpartitioning(session_id" in plan


def test_large_logs_are_dealt_to_more_tasks(spark, monkeypatch):
    """One shuffle still, but into as many parts as the number of clicks asks for."""
    clicks = golden_clicks(spark)
    expected = sorted(session_features(clicks).collect())
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", 1)
    features = session_features(clicks)
    assert _plan(features).count("Exchange") == 1
    assert f", {clicks.count()}), REPARTITION_BY_NUM" in _plan(features)
    assert sorted(features.collect()) == expected


def test_tasks_of_a_large_log_have_a_quarter_million_clicks(spark):
    """Eight million clicks are dealt out to 32 tasks, as many for each task as with any larger log."""
    assert ordering.dealt(spark.range(10), 1 << 23, "id").rdd.getNumPartitions() == 32


def test_few_parts_while_their_share_is_small(spark):
    """A hundred million clicks make 200 parts, which need no sort to be written; a billion make more."""
    assert ordering.dealt(spark.range(10), 100_000_000, "id").rdd.getNumPartitions() == 200
    assert ordering.dealt(spark.range(10), 1 << 30, "id").rdd.getNumPartitions() == 512
