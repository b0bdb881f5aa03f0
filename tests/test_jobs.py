import os

import pytest
from pyspark.sql import functions as F

from sessionlens.plans import jobs, models
from sessionlens.sources import csv_logs

from .fixtures import golden_clicks


@pytest.fixture()
def logs(spark):
    clicks = golden_clicks(spark)
    buys = spark.createDataFrame(
        [(5, clicks.first()["ts"], 214530776, 100, 1, 1), (25, clicks.first()["ts"], 214839313, 0, 0, 2),
         (25, clicks.first()["ts"], 214839313, 0, 0, 3), (99, clicks.first()["ts"], 1, 5, 1, 4)],
        "session_id long, ts timestamp_ntz, item_id long, price int, quantity int, line_no long")
    return clicks, buys


def test_subset_job_rules(spark, logs, scratch):
    clicks, buys = logs
    with pytest.raises(ValueError):
        jobs.subset_sessions_job(clicks, buys, 0, os.path.join(scratch, "a"))
    assert jobs.subset_sessions_job(clicks, buys, 1.5, os.path.join(scratch, "b")).count() == 0
    assert not os.path.exists(os.path.join(scratch, "b"))
    out = jobs.subset_sessions_job(clicks, buys, 4, os.path.join(scratch, "c"), seed=5)
    drawn = {r[0] for r in out.where("log = 'clicks'").select("session_id").distinct().collect()}
    assert len(drawn) == 4
    bought = {r[0] for r in out.where("log = 'buys'").select("session_id").collect()}
    assert bought <= drawn and 99 not in bought
    back = csv_logs.read_clicks(spark, os.path.join(scratch, "c", "clicks"))
    assert back.count() == out.where("log = 'clicks'").count()
    with pytest.raises(Exception):
        jobs.subset_sessions_job(clicks, buys, 7, os.path.join(scratch, "d")).collect()


def test_head_partition_job(spark, logs, scratch):
    clicks, buys = logs
    out = jobs.head_partition_job(clicks, buys, os.path.join(scratch, "h"))
    c = out.where("log = 'clicks'")
    assert sorted(r[0] for r in c.select("row_index").collect()) == [0, 1, 2, 3, 4]
    b = out.where("log = 'buys'")
    assert [r["session_id"] for r in b.collect()] == [5]
    written = spark.read.options(header=True).csv(os.path.join(scratch, "h", "clicks"))
    assert written.columns[0] == "row_index" and written.count() == 5


def test_purchase_job_writes_its_outputs(spark, logs, scratch):
    clicks, buys = logs
    test = clicks.withColumn("session_id", F.col("session_id") + 1000)
    out = os.path.join(scratch, "job")
    params = models.BoostedTreesParams(rounds=2, min_child_weight=0.25)
    preds = jobs.purchase_prediction_job(clicks, buys, test, out, os.path.join(scratch, "models"),
                                         params=params)
    assert preds.count() == 6 and set(preds.columns) == {"session_id", "prediction"}
    item_csv = [f for f in os.listdir(os.path.join(out, "item_features")) if f.startswith("part-")]
    assert len(item_csv) == 1
    lines = open(os.path.join(out, "metrics", "holdout.txt")).read().split("\n")
    assert [x.split(":")[0] for x in lines] == ["Precision", "Recall", "F1-Score", "Accuracy"]
    unkeyed = spark.read.text(os.path.join(out, "predictions", "predictions")).collect()
    assert len(unkeyed) == 6 and {r[0] for r in unkeyed} <= {"0", "1"}
    again = jobs.purchase_prediction_job(clicks, buys, test, os.path.join(scratch, "job2"),
                                         os.path.join(scratch, "models"), params=params)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, preds.collect()))
