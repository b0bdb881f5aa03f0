import pytest
from pyspark.sql import functions as F

from sessionlens.operators import features as feat
from sessionlens.operators.ordering import click_annotations, sessions_to_split

from .fixtures import (EDGE_CASES, GOLDEN_ITEM_FEATURES, GOLDEN_SESSION_FEATURES,
                       clicks_from_spec, golden_clicks)

COLS = ["session_id", "p1", "p2", "p3", "p4", "p5", "p6", "p10", "p11"]


def _rows(df, cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy(*cols[:2]).collect()]


@pytest.mark.parametrize("rows_per_chunk", [None, 1, 2])
def test_golden_item_features(spark, rows_per_chunk):
    got = feat.item_features(golden_clicks(spark), rows_per_chunk=rows_per_chunk)
    assert _rows(got, ["session_id", "item_id", "f3", "f6", "f7"]) == GOLDEN_ITEM_FEATURES


@pytest.mark.parametrize("rows_per_chunk", [None, 1, 3])
def test_golden_session_features(spark, rows_per_chunk):
    got = feat.session_features(golden_clicks(spark), rows_per_chunk=rows_per_chunk)
    rows = sorted(tuple(r[c] for c in COLS) for r in got.collect())
    assert len(rows) == len(GOLDEN_SESSION_FEATURES)
    for g, e in zip(rows, GOLDEN_SESSION_FEATURES):
        assert g[:2] == e[:2] and g[3:5] == e[3:5] and g[6:] == e[6:]
        assert g[2] == pytest.approx(e[2]) and g[5] == pytest.approx(e[5])


@pytest.mark.parametrize("case", EDGE_CASES, ids=[c[0] for c in EDGE_CASES])
@pytest.mark.parametrize("rows_per_chunk", [None, 1])
def test_edge_cases(spark, case, rows_per_chunk):
    spec, f3, f6, f7, *p = case
    clicks = clicks_from_spec(spark, spec)
    items = {r["item_id"]: r for r in feat.item_features(clicks, rows_per_chunk=rows_per_chunk).collect()}
    a = items[ord("A")]
    assert (a["f3"], a["f6"], a["f7"]) == (f3, f6, f7)
    s = feat.session_features(clicks, rows_per_chunk=rows_per_chunk).collect()[0]
    assert tuple(s[c] for c in COLS[1:]) == tuple(p)


def test_single_feature_shortcuts_agree(spark):
    clicks = golden_clicks(spark)
    full = {r["session_id"]: r for r in feat.session_features(clicks).collect()}
    for r in feat.session_durations(clicks).collect():
        assert r["p3"] == full[r["session_id"]]["p3"]
    for r in feat.session_mean_gaps(clicks).collect():
        assert r["p5"] == full[r["session_id"]]["p5"]
    for r in feat.session_item_stats(clicks).collect():
        assert (r["p2"], r["p6"]) == (full[r["session_id"]]["p2"], full[r["session_id"]]["p6"])


def test_positions_and_flags_chunked_equal_plain(spark):
    clicks = golden_clicks(spark)
    cols = ["line_no", "position", "is_repeat", "in_run", "gap_ms"]
    plain = _rows(click_annotations(clicks, rows_per_chunk=None), cols)
    for k in (1, 2, 3):
        assert _rows(click_annotations(clicks, rows_per_chunk=k), cols) == plain


def test_custom_features_one_pass(spark):
    clicks = golden_clicks(spark)
    got = feat.session_features(clicks, names=["p1", "p11"],
                                extra={"items": F.count(F.lit(1)), "repeat_items": F.count("f7")})
    by = {r["session_id"]: r for r in got.collect()}
    assert by[20]["items"] == 3 and by[20]["repeat_items"] == 0 and by[25]["repeat_items"] == 1
    assert by[25]["p1"] == 6 and by[30]["p11"] == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_split_hot_sessions_equal_plain_on_tables(spark, data_root, folder):
    clicks = spark.read.parquet(f"{data_root}/{folder}/click_log.parquet")
    cols = ["line_no", "position", "is_repeat", "in_run", "gap_ms"]
    plain = click_annotations(clicks, rows_per_chunk=None).select(*cols)
    split = click_annotations(clicks, rows_per_chunk=40).select(*cols)
    assert plain.exceptAll(split).count() == 0 and split.exceptAll(plain).count() == 0
    a = feat.session_features(clicks, rows_per_chunk=None)
    b = feat.session_features(clicks, rows_per_chunk=40)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_split_session_clicked_at_one_instant(spark):
    from datetime import datetime

    from .fixtures import CLICK_ROWS_SCHEMA
    t = datetime(2025, 1, 1)
    rows = [(7, t, [1, 1, 2, 1, 3, 3, 1, 2, 2, 2][i], None, i + 1) for i in range(10)]
    clicks = spark.createDataFrame(rows, CLICK_ROWS_SCHEMA)
    cols = ["line_no", "position", "is_repeat", "in_run", "gap_ms"]
    plain = _rows(click_annotations(clicks, rows_per_chunk=None), cols)
    assert _rows(click_annotations(clicks, rows_per_chunk=3), cols) == plain


def test_split_session_over_years_and_in_a_burst(spark):
    from datetime import datetime, timedelta

    from .fixtures import CLICK_ROWS_SCHEMA
    start = datetime(1900, 1, 1)
    spread = [(7, start + timedelta(days=36 * i), i % 5 // 2, None, i * 2**40) for i in range(2000)]
    burst = [(8, start + timedelta(days=0 if i < 1900 else i), i % 3, None, -i) for i in range(2000)]
    rest = [(i, start, 1, None, 2**50 + i) for i in range(100, 400)]
    clicks = spark.createDataFrame(spread + burst + rest, CLICK_ROWS_SCHEMA)
    cols = ["line_no", "position", "is_repeat", "in_run", "gap_ms"]
    plain = _rows(click_annotations(clicks, rows_per_chunk=None), cols)
    assert _rows(click_annotations(clicks, rows_per_chunk=1600), cols) == plain
    assert _rows(click_annotations(clicks, rows_per_chunk=100), cols) == plain


def test_sessions_to_split_are_those_with_most_clicks(spark):
    # Session n of 200 has n clicks.
    clicks = spark.range(1, 201).selectExpr("id AS session_id", "explode(sequence(1, id)) AS click")
    for most in (1, 150, 199, 200):
        got = sessions_to_split(clicks, 20_100, most).collect()
        assert sorted(map(tuple, got)) == [(n, n) for n in range(most + 1, 201)]
