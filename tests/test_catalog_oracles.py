"""Every report with a DuckDB statement returns the same rows on real and odd tables."""

import os

import pytest

from sessionlens import catalog, catalog_sql

from .oracle import compare, duck

CHECKED = [
    "ordered_clicks", "click_repeat_flags", "click_run_flags", "click_gaps",
    "item_features", "f3_item_clicks", "f6_sequent_clicks", "f7_max_repeat_gap",
    "defined_repeat_gaps", "session_features", "test_session_features", "session_clicks",
    "session_mean_item_clicks", "session_duration", "session_max_gap", "session_mean_gap",
    "session_max_item_clicks", "session_max_sequent_clicks", "session_max_repeat_gap",
    "sentinel_encoding", "feature_vectors", "feature_distribution", "session_keys",
    "ranked_session_items", "session_labels", "unclicked_buy_sessions", "training_table",
    "balanced_class_weights", "binary_metrics", "roc_auc", "timestamp_roundtrip",
    "head_partition", "write_event_log", "write_item_features", "read_item_features",
    "merge_item_features", "session_feature_store", "load_or_compute_features",
    "session_feature_upsert", "write_metrics", "write_predictions", "click_log_ingest",
    "buy_log_ingest", "item_training_table", "hot_sessions", "item_conversion_rates",
    "threshold_metrics", "feature_label_rates", "feature_shift",
]
ORDERED = {"session_keys", "feature_distribution"}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", CHECKED)
def test_report_matches_sql(spark, data_dir, name):
    sql = getattr(catalog_sql, name.upper() + "_SQL")
    df = getattr(catalog, name)(spark, data_dir)
    rel = 1e-6 if name == "feature_vectors" else 1e-9
    compare(df, duck(data_dir), sql, ordered=name in ORDERED, rel=rel)
