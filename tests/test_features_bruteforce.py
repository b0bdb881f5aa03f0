"""Features of random sessions equal a direct Python reading of their definitions."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from sessionlens.operators import features as feat

from .fixtures import CLICK_ROWS_SCHEMA


def _random_clicks(seed=11, sessions=150):
    rnd = random.Random(seed)
    rows, line = [], 0
    base = datetime(2025, 3, 9, 23, 0)
    for s in range(sessions):
        n = rnd.choice([1, 1, 2, 3, 5, 8, 13])
        t = base + timedelta(seconds=rnd.randint(0, 86400))
        for _ in range(n):
            # Ties, sub-millisecond steps and exact repeats of the previous row.
            step = rnd.choice([0, 0, 0.0004, 1.5, 7, 60, 3600])
            t = t + timedelta(seconds=step)
            line += rnd.randint(1, 3)
            rows.append((s, t, rnd.choice([1, 2, 3]), None, line))
            if rnd.random() < 0.1:
                line += 1
                rows.append((s, t, rows[-1][2], None, line))
    rnd.shuffle(rows)
    return rows


def _ms(a, b):
    d = b - a
    return (d.days * 86400 * 10**6 + d.seconds * 10**6 + d.microseconds) // 1000


def _brute(rows):
    by_session = defaultdict(list)
    for r in rows:
        by_session[r[0]].append(r)
    items, sessions = {}, {}
    for s, rs in by_session.items():
        rs.sort(key=lambda r: (r[1], r[4]))
        it = [r[2] for r in rs]
        ts = [r[1] for r in rs]
        per = defaultdict(lambda: [0, 0, None])
        gaps = []
        for i, r in enumerate(rs):
            p = per[it[i]]
            p[0] += 1
            prev_same = i > 0 and it[i - 1] == it[i]
            next_same = i + 1 < len(rs) and it[i + 1] == it[i]
            if prev_same or next_same:
                p[1] += 1
            if i > 0:
                g = _ms(ts[i - 1], ts[i])
                gaps.append(g)
                if prev_same:
                    p[2] = g if p[2] is None else max(p[2], g)
        for item, (f3, runs, f7) in per.items():
            items[(s, item)] = (f3, max(runs, 1), f7)
        p1 = len(rs)
        p3 = _ms(ts[0], ts[-1])
        f7s = [v[2] for v in per.values() if v[2] is not None]
        sessions[s] = (p1, p1 / len(per), p3, max(gaps) if gaps else 0,
                       p3 / (p1 - 1) if p1 > 1 else None, max(v[0] for v in per.values()),
                       max(max(v[1], 1) for v in per.values()), max(f7s) if f7s else None)
    return items, sessions


@pytest.mark.parametrize("rows_per_chunk", [None, 4])
def test_random_sessions(spark, rows_per_chunk):
    rows = _random_clicks()
    items, sessions = _brute(rows)
    clicks = spark.createDataFrame(rows, CLICK_ROWS_SCHEMA).repartition(3)
    got_items = {(r["session_id"], r["item_id"]): (r["f3"], r["f6"], r["f7"])
                 for r in feat.item_features(clicks, rows_per_chunk=rows_per_chunk).collect()}
    assert got_items == items
    cols = ["p1", "p2", "p3", "p4", "p5", "p6", "p10", "p11"]
    got = {r["session_id"]: tuple(r[c] for c in cols)
           for r in feat.session_features(clicks, rows_per_chunk=rows_per_chunk).collect()}
    assert got.keys() == sessions.keys()
    for s, exp in sessions.items():
        g = got[s]
        assert g[0] == exp[0] and g[2:4] == exp[2:4] and g[5:] == exp[5:]
        assert g[1] == pytest.approx(exp[1]) and (g[4] == exp[4] or g[4] == pytest.approx(exp[4]))


def test_laws_on_tables(spark, data_root):
    from pyspark.sql import functions as F
    for folder in ("sf0.01", "odd"):
        clicks = spark.read.parquet(f"{data_root}/{folder}/click_log.parquet")
        items = feat.item_features(clicks)
        assert items.where((F.col("f6") < 1) | (F.col("f6") > F.col("f3"))).count() == 0
        assert items.where(F.col("f7").isNull() != (F.col("f6") == 1)).count() == 0
        s = feat.session_features(clicks)
        bad = s.where((F.col("p10") > F.col("p6")) | (F.col("p6") > F.col("p1"))
                      | (F.col("p11") > F.col("p4")) | (F.col("p4") > F.col("p3")))
        assert bad.count() == 0
        sums = items.groupBy("session_id").agg(F.sum("f3").alias("n")).join(s, "session_id")
        assert sums.where(F.col("n") != F.col("p1")).count() == 0
