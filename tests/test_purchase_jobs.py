"""Jobs on top of the session and item models keep their rules on a small shop log."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from sessionlens.operators import sampling
from sessionlens.plans import items, jobs, models

PARAMS = models.BoostedTreesParams(rounds=15)


@pytest.fixture(scope="module")
def logs(spark, data_root):
    return [spark.read.parquet(f"{data_root}/sf0.001/{t}.parquet") for t in ("click_log", "buy_log", "test_click_log")]


def test_baskets_hold_likely_items_or_the_best_one(spark):
    rows = [(1, 5, 0.7, 1), (1, 4, 0.5, 0), (1, 3, 0.1, 0), (2, 9, 0.2, 0), (2, 8, 0.2, 1), (3, 1, 0.0, 0)]
    scored = spark.createDataFrame(rows, "session_id long, item_id long, item_probability double, bought int")
    chosen = items.with_baskets(scored).where("chosen").select("session_id", "item_id").collect()
    assert sorted(map(tuple, chosen)) == [(1, 4), (1, 5), (2, 8), (3, 1)]
    buys = spark.createDataFrame([(1, 5), (1, 5), (2, 8), (3, 77), (4, 1)], "session_id long, item_id long")
    assert items.basket_metrics(scored, buys) == (2 / 4, 2 / 3)


def test_purchased_items_of_unseen_sessions(spark, logs, scratch):
    clicks, buys, unseen = logs
    out = os.path.join(scratch, "out")
    found = jobs.purchased_items_job(clicks, buys, unseen, out, os.path.join(scratch, "models"), PARAMS)
    assert found.count() == unseen.select("session_id", "item_id").distinct().count() == found.select("session_id", "item_id").distinct().count()
    by_session = found.groupBy("session_id").agg(
        F.count_distinct("session_probability").alias("n"), F.first("session_probability").alias("p"), F.max("predicted").alias("any"))
    assert by_session.where("n != 1 or (p >= 0.5) != (any = 1)").isEmpty()
    assert spark.read.csv(f"{out}/items", header=True).count() == found.where("predicted = 1").count()
    assert len(open(f"{out}/metrics/holdout.txt").read().split("\n")) == 4
    values = [float(line.split(": ")[1]) for line in open(f"{out}/item_metrics/holdout.txt").read().split("\n")]
    assert len(values) == 2 and all(0 < v <= 1 for v in values)


def test_backtest_holds_out_the_latest_sessions(spark, logs):
    clicks, buys, _ = logs
    report = jobs.purchase_backtest_job(clicks, buys, PARAMS).orderBy("week_start").collect()
    starts = sorted((r.start, r.session_id) for r in clicks.groupBy("session_id").agg(F.min("ts").alias("start")).collect())
    late = starts[len(starts) - -(-len(starts) // 5):]
    monday = lambda t: t.date() - datetime.timedelta(days=t.weekday())
    bought = {r[0] for r in buys.select("session_id").distinct().collect()}
    weeks = {}
    for start, session in late:
        n, b = weeks.get(monday(start), (0, 0))
        weeks[monday(start)] = n + 1, b + (session in bought)
    assert {r.week_start: (r.sessions, r.buyers) for r in report} == weeks
    assert all((r.auc is None) == (r.buyers in (0, r.sessions)) for r in report)


def test_buys_of_sampled_sessions(spark, logs):
    clicks, buys, _ = logs
    sample = {r[0] for r in sampling.draw_sessions_fraction(clicks, 0.3, 5).collect()}
    buyers = [r[0] for r in buys.select("session_id").collect()]
    got = [r[0] for r in sampling.sampled_buys(clicks, buys, 0.3, 5).select("session_id").collect()]
    assert sorted(got) == sorted(s for s in buyers if s in sample) and got
    both = [r[0] for r in sampling.sampled_buying_sessions(clicks, buys, 0.3, 5).collect()]
    assert sorted(both) == sorted(sample & set(buyers))
