import os

import pytest
from pyspark.sql import functions as F

from sessionlens import catalog
from sessionlens.plans import items

from .fixtures import golden_clicks


def test_inputs_place_the_item_in_its_session(spark):
    clicks = golden_clicks(spark)
    rows = items.item_inputs(clicks).collect()
    assert len(rows) == clicks.select("session_id", "item_id").distinct().count()
    for session in {r["session_id"] for r in rows}:
        own = [r for r in rows if r["session_id"] == session]
        assert sum(r["is_first"] for r in own) == sum(r["is_last"] for r in own) == 1
        assert sum(r["click_share"] for r in own) == pytest.approx(1) and own[0]["session_items"] == len(own)


def test_predicted_items_beat_the_bought_share(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    clicks, buys = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("click_log", "buy_log"))
    report = catalog.item_purchase_prediction(spark, data_dir).checkpoint()
    n = clicks.join(buys, "session_id", "left_semi").select("session_id").distinct().count()
    assert report.count() == -(-n // 5)
    share = report.select("session_id").join(items.candidates(clicks, buys), "session_id").agg(F.avg("bought")).first()[0]
    hits, predicted = report.agg(F.sum("hits"), F.sum("predicted_items")).first()
    assert predicted > 100 and hits / predicted >= share + 0.03, (hits, predicted, share)
    assert report.where("hits > least(predicted_items, bought_items) or predicted_items > clicked_items").isEmpty()
