import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from sessionlens.functions.timefmt import elapsed_ms, format_log_ts, parse_log_ts
from sessionlens.operators import ordering
from sessionlens.operators.features import item_features, session_features
from sessionlens.plans import feature_store
from sessionlens.plans.feature_store import FeatureStore, load_or_compute_features
from sessionlens.sources import csv_logs, exports, ingest, store

from .fixtures import CLICK_ROWS_SCHEMA, golden_clicks


def test_timestamp_text_roundtrip(spark):
    df = spark.createDataFrame([(datetime(2025, 4, 7, 17, 13, 46, 713000),),
                                (datetime(2024, 3, 10, 2, 30, 0, 5),)], "ts timestamp_ntz")
    out = df.select("ts", format_log_ts("ts").alias("t")).select("ts", "t", parse_log_ts("t").alias("back"))
    rows = out.collect()
    assert rows[0]["t"] == "2025-04-07T17:13:46.713000Z"
    assert all(r["ts"] == r["back"] for r in rows)


def test_parse_rules(spark):
    texts = ["2014-04-07T17:13:46.7Z", "2014-04-07T17:13:46.123456Z", "2014-04-07T17:13:46Z",
             "2014-02-30T10:00:00.000Z", "2014-04-07 17:13:46.713Z"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_log_ts("t")).collect()]
    assert got[0] == datetime(2014, 4, 7, 17, 13, 46, 700000)
    assert got[1] == datetime(2014, 4, 7, 17, 13, 46, 123456)
    assert got[2:] == [None, None, None]


def test_zone_free_gap(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(datetime(2024, 3, 10, 1, 0), datetime(2024, 3, 10, 2, 30))],
                                   "a timestamp_ntz, b timestamp_ntz")
        assert df.select(elapsed_ms("a", "b")).collect()[0][0] == 5400000
        t = df.select(format_log_ts("b")).collect()[0][0]
        assert t == "2024-03-10T02:30:00.000000Z"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_event_log_roundtrip(spark, scratch):
    rows = [(1, datetime(2025, 1, 1, 0, 0, 0, 1), 10, None, 1),
            (1, datetime(2025, 1, 1, 0, 0, 1), 11, " s", 2),
            (2, datetime(2025, 1, 2), 12, 'a,"b"', 3),
            (2, datetime(2025, 1, 2), 12, "NULL", 4)]
    clicks = spark.createDataFrame(rows, CLICK_ROWS_SCHEMA)
    path = os.path.join(scratch, "log")
    lines = {r["line_no"]: r["line"] for r in exports.write_event_log(clicks, path).collect()}
    assert lines[1] == "1,2025-01-01T00:00:00.000001Z,10,NA"
    assert lines[3] == '2,2025-01-02T00:00:00.000000Z,12,"a,""b"""'
    back = csv_logs.read_clicks(spark, path)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r[:4]) for r in rows)


def test_reader_rejects_bad_keys(spark, scratch):
    path = os.path.join(scratch, "bad")
    spark.createDataFrame([("1,2025-01-01T00:00:00Z,5,0",)], "v string").write.text(path)
    with pytest.raises(Exception):
        csv_logs.read_clicks(spark, path).collect()
    path2 = os.path.join(scratch, "bad2")
    spark.createDataFrame([(",2025-01-01T00:00:00.1Z,5,0",)], "v string").write.text(path2)
    with pytest.raises(Exception):
        csv_logs.read_clicks(spark, path2).collect()


def test_item_feature_csv_roundtrip(spark, scratch):
    items = item_features(golden_clicks(spark))
    path = os.path.join(scratch, "items")
    lines = exports.write_item_features(items, path)
    files = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(files) == 1
    text = open(os.path.join(path, files[0])).read().splitlines()
    assert text[0] == "Session ID,Item ID,Counts,Sequent Clicks,Time Difference"
    assert text[2] == "10,214820942,1,1,3.4028234663852886e+38"
    assert len(text) == lines.count()
    back = exports.read_item_features(spark, path)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in items.collect())


def test_metric_report_text(spark, scratch):
    m = spark.createDataFrame([("r1", 0.5, 1 / 3, 0.4, 1.0)],
                              "run_id string, precision double, recall double, f1 double, accuracy double")
    path = os.path.join(scratch, "metrics")
    exports.write_metrics(m, path)
    body = open(os.path.join(path, "r1.txt")).read()
    assert body == "Precision: 0.5\nRecall: 0.3333333333333333\nF1-Score: 0.4\nAccuracy: 1.0"


def test_store_commits(spark, scratch):
    root = os.path.join(scratch, "store")
    assert store.read_latest(spark, root) is None
    a = spark.createDataFrame([(1, 1.0)], "session_id long, v double")
    b = spark.createDataFrame([(1, 2.0)], "session_id long, v double")
    store.write_version(a, root)
    store.write_version(b, root)
    assert [tuple(r) for r in store.read_latest(spark, root).collect()] == [(1, 2.0)]
    # A version written without a commit (an interrupted write) is never read.
    _, path = store.new_version_path(root)
    a.write.parquet(path)
    assert [tuple(r) for r in store.read_latest(spark, root).collect()] == [(1, 2.0)]


def test_load_or_compute(spark, scratch):
    clicks = golden_clicks(spark)
    root = os.path.join(scratch, "fs")
    first = load_or_compute_features(clicks, root)
    other = clicks.where("session_id = 5")
    assert first.count() == 6 and load_or_compute_features(other, root).count() == 1
    stored = load_or_compute_features(clicks.orderBy("item_id"), root)
    assert stored.inputFiles() == first.inputFiles()
    assert load_or_compute_features(clicks, root, refresh=True).inputFiles() != first.inputFiles()


def test_feature_upsert_equals_full(spark, scratch):
    clicks = golden_clicks(spark)
    fs = FeatureStore(spark, os.path.join(scratch, "up"))
    first, later = clicks.where("line_no <= 10"), clicks.where("line_no > 10")
    fs.merge(first)
    fs.compact()
    fs.merge(later)
    fs.merge(later)
    cols = ["session_id", "p1", "p2", "p3", "p4", "p5", "p6", "p10", "p11"]
    got = sorted(tuple(r[c] for c in cols) for r in fs.features().collect())
    exp = sorted(tuple(r[c] for c in cols) for r in session_features(clicks).collect())
    assert got == exp


def test_ingest_quarantine(spark):
    # Made-up log lines with the defects raw files carry.
    lines = [("clicks-1.dat", 1, "clicks", "session_id,timestamp,item_id,category"),
             ("clicks-1.dat", 2, "clicks", "5,2014-04-07T17:13:46.713Z,214530776,0\r"),
             ("clicks-1.dat", 3, "clicks", ""),
             ("clicks-1.dat", 4, "clicks", ",2014-04-07T17:13:46.713Z,214530776,0"),
             ("clicks-1.dat", 5, "clicks", "5,2014-04-07T17:13:46Z,214530776,0"),
             ("clicks-1.dat", 6, "clicks", "5,2014-04-07T17:13:46.1Z,x2145,0"),
             ("clicks-1.dat", 7, "clicks", "5,2014-04-07T17:13:46.1Z,2145,NA"),
             ("clicks-1.dat", 8, "clicks", "5,2014-04-07T17:13:46.1Z,2145,NULL"),
             ("clicks-1.dat", 9, "clicks", "5,2014-04-07T17:13:46.1Z,2145,1,extra"),
             ("buys-1.dat", 1, "buys", "5,2014-04-07T17:13:46.713Z,214530776,100,2"),
             ("buys-1.dat", 2, "buys", "5,2014-04-07T17:13:46.713Z,214530776,100,"),
             ("buys-1.dat", 3, "buys", "5,2014-04-07T17:13:46.713Z,214530776,99999999999,1")]
    df = spark.createDataFrame(lines, "file_name string, line_no long, log string, line string")
    p = ingest.parse_click_lines(df)
    valid = {r["line_no"]: r for r in p.valid.collect()}
    assert sorted(valid) == [2, 7, 8]
    assert valid[7]["category"] is None and valid[8]["category"] == "NULL"
    assert sorted(r["line_no"] for r in p.quarantine.collect()) == [1, 4, 5, 6, 9]
    counts = ingest.ingest_counts(df.where("log = 'clicks'"), p).collect()[0]
    assert (counts["read"], counts["valid"], counts["quarantined"]) == (8, 3, 5)
    b = ingest.parse_buy_lines(df)
    assert [r["line_no"] for r in b.valid.collect()] == [1]
    assert sorted(r["reason"] for r in b.quarantine.collect()) == ["bad price", "empty field"]


def test_ingest_takes_whole_fields_only(spark):
    # Made-up lines: a second carriage return, and a second that no clock shows.
    lines = [(1, "5,2014-04-07T17:13:46.1Z,7,100,2\r"), (2, "5,2014-04-07T17:13:46.1Z,7,100,2\r\r"),
             (3, "5\r,2014-04-07T17:13:46.1Z,7,100,2"), (4, "5,2014-04-07T17:13:60.0Z,7,100,2"),
             (5, "5,2014-04-07T17:13:46.1Z\r,7,100,2")]
    df = spark.createDataFrame([("b.dat", n, "buys", line) for n, line in lines],
                               "file_name string, line_no long, log string, line string")
    p = ingest.parse_buy_lines(df)
    assert [r["line_no"] for r in p.valid.collect()] == [1] and p.quarantine.count() == 4


def test_written_log_reads_back_with_line_breaks(spark, scratch):
    rows = golden_clicks(spark).limit(3).withColumn("category", F.lit(' a\n"b", '))
    path = os.path.join(scratch, "breaks")
    csv_logs.write_clicks(rows, path)
    back = csv_logs.read_clicks(spark, path, multi_line=True)
    same = rows.select(back.columns)
    assert same.exceptAll(back).count() == 0 and back.count() == 3


def test_records_with_line_breaks_span_file_splits(spark, scratch):
    texts = ["plain", "a\nb", "\n\n", 'say ""x""\r\n, twice' , "c" * 300 + "\n" * 40 + "d", ""]
    fields = [texts[i * i % 7 % len(texts)] for i in range(400)]
    for name, end in (("a", "\n"), ("b", "\r\n")):
        with open(os.path.join(scratch, name), "w", newline="") as f:
            f.write("".join(f'{i},2025-01-01T00:00:00.5Z,7,"{t}"{end}' for i, t in enumerate(fields)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        assert spark.read.text(scratch).rdd.getNumPartitions() > 20
        got = csv_logs.read_clicks(spark, scratch, multi_line=True).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = [(i, t.replace('""', '"') or None) for i, t in enumerate(fields)] * 2
    assert sorted(((r["session_id"], r["category"] or None) for r in got), key=str) == sorted(want, key=str)


def test_read_inferred_keeps_ts_text(spark, scratch):
    path = os.path.join(scratch, "raw")
    spark.createDataFrame([("5,2014-04-07T17:13:46.713Z,214530776,0",),
                           ("6,2014-04-07T17:13:47.713Z,214530777,S",)], "v string").write.text(path)
    df = csv_logs.read_inferred(spark, path)
    types = dict(df.dtypes)
    assert types["ts"] == "string" and types["session_id"] in ("int", "bigint")
    assert df.where(F.col("category") == "S").count() == 1


def test_compacted_store_reads_the_same(spark, scratch):
    clicks = golden_clicks(spark)
    fs = FeatureStore(spark, os.path.join(scratch, "compact"))
    fs.merge(clicks.where("line_no <= 7"), batch_id=0)
    fs.merge(clicks.where("line_no > 7 and line_no <= 14"), batch_id=1)
    before = fs.features()
    fs.compact()
    assert before.exceptAll(fs.features()).count() == 0 and fs.features().count() == before.count()
    assert store.last_batch(spark, fs.root) == 1 and fs.clicks().count() == 14
    fs.merge(clicks.where("line_no > 14"), batch_id=2)
    assert fs.features().exceptAll(session_features(clicks)).count() == 0


def test_merges_read_only_the_slices_that_they_touch(spark, scratch):
    clicks = golden_clicks(spark)
    fs = FeatureStore(spark, os.path.join(scratch, "slices"))
    fs.merge(clicks)
    one = clicks.where("session_id = 5")
    touched = [r[0] for r in one.select(fs._slice()).distinct().collect()]
    read = fs.clicks(touched)
    assert "PartitionFilters: [isnotnull(slice" in read._jdf.queryExecution().toString() or "PartitionFilters: [(slice" in read._jdf.queryExecution().toString()
    assert len(read.inputFiles()) <= len(fs.clicks().inputFiles()) and read.where("session_id = 5").count() == one.count()
    assert all(f"slice={touched[0]}/" in r[0] for r in read.select(F.input_file_name()).collect())
    fs.merge(clicks.limit(0), batch_id=3)  # nothing new: remembered, but not read again
    assert fs.parts() == 1 and store.last_batch(spark, fs.root) == 3


def test_each_stream_counts_its_own_batches(spark, scratch):
    from sessionlens.streaming.features import merge_batches_into
    clicks = golden_clicks(spark)
    fs = FeatureStore(spark, os.path.join(scratch, "streams"))
    first, second = (merge_batches_into(fs, name, most_parts=2) for name in ("one", "two"))
    first(clicks.where("line_no <= 7"), 0)
    first(clicks.where("line_no > 14"), 0)  # a replay
    assert fs.clicks().count() == 7
    second(clicks.where("line_no > 7"), 0)
    assert fs.parts() == 1 and store.last_batch(spark, fs.root, "two") == 0
    assert sorted(fs.features().collect()) == sorted(session_features(clicks).collect())


def test_large_versions_are_written_by_more_tasks(spark, scratch):
    """A version's parts have a bounded size, whatever the number of shuffle partitions."""
    names = {"spark.sql.shuffle.partitions": "2", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}
    before = {n: spark.conf.get(n) for n in names}
    try:
        for n, v in names.items():
            spark.conf.set(n, v)
        path = store.write_version(spark.range(200_000).select(F.col("id").alias("session_id"), F.rand(1).alias("x")), scratch)
    finally:
        for n, v in before.items():
            spark.conf.set(n, v)
    written = spark.read.parquet(path)
    assert written.count() == 200_000
    assert written.select(F.input_file_name()).distinct().count() > 4


def test_merges_are_dealt_out_by_their_rows(spark, scratch, monkeypatch):
    """However few shuffle partitions the session has, a large store is read and merged by many tasks."""
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", 1)
    clicks = golden_clicks(spark)
    fs = FeatureStore(spark, os.path.join(scratch, "dealt"))
    fs.merge(clicks.where("line_no % 2 = 0"))
    fs.merge(clicks)
    features = fs.features()
    assert "REPARTITION_BY_NUM" in features._jdf.queryExecution().executedPlan().toString()
    assert sorted(features.collect()) == sorted(session_features(clicks).collect())


def test_merges_join_only_line_numbers_that_may_be_stored(spark, scratch, monkeypatch):
    joined = []
    monkeypatch.setattr(feature_store, "dealt", lambda df, rows, key: joined.append(key) or ordering.dealt(df, rows, key))
    clicks = golden_clicks(spark)
    unnumbered = clicks.where("session_id = 5").withColumn("line_no", F.lit(None).cast("long"))
    nobody = clicks.where("line_no > 12").withColumns({"session_id": F.lit(None).cast("long"), "line_no": F.col("line_no") + 100})
    fs = FeatureStore(spark, os.path.join(scratch, "lines"))
    fs.merge(clicks.where("line_no <= 7"))
    later = clicks.where("line_no > 7 and line_no <= 12")
    fs.merge(later.unionByName(later))  # repeated rows of one batch are separate clicks
    fs.merge(unnumbered)  # clicks without a line number are always new
    fs.merge(nobody)
    assert "line_no" not in joined
    fs.merge(clicks.where("line_no > 3 and line_no <= 12"))  # stored already
    assert joined.count("line_no") == 1
    want = clicks.where("line_no <= 7").unionByName(later).unionByName(later).unionByName(unnumbered).unionByName(nobody)
    assert sorted(map(str, fs.clicks().select(want.columns).collect())) == sorted(map(str, want.collect()))
    assert sorted(map(str, fs.features().collect())) == sorted(map(str, session_features(want).collect()))


def test_merges_find_the_stored_clicks_of_touched_sessions_once(spark, scratch, monkeypatch):
    plans = []

    def planned(clicks):
        plans.append(clicks._jdf.queryExecution().executedPlan().toString())
        return session_features(clicks)

    monkeypatch.setattr(feature_store, "session_features", planned)
    clicks = golden_clicks(spark)
    nobody = clicks.where("line_no > 12").withColumns({"session_id": F.lit(None).cast("long"), "line_no": F.col("line_no") + 100})
    fs = FeatureStore(spark, os.path.join(scratch, "once"))
    fs.merge(clicks.where("line_no <= 10").unionByName(nobody.where("line_no <= 115")))
    fs.merge(clicks.where("line_no > 10").unionByName(nobody.where("line_no > 115")))
    assert ["InMemoryTableScan" in p for p in plans] == [False, True]
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()
    # Clicks without a session aren't matched with stored ones.
    want = clicks.unionByName(nobody.where("line_no > 115"))
    assert sorted(map(str, fs.features().collect())) == sorted(map(str, session_features(want).collect()))
