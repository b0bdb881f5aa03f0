import random

import pytest
from pyspark.sql import functions as F

from sessionlens.operators import evaluation, profile
from sessionlens.operators.ranges import global_rank, group_running, nth_smallest, running_totals, with_line_positions


def test_nth_smallest_with_copies_and_a_far_off_value(spark, monkeypatch):
    rng = random.Random(3)
    values = [rng.randrange(5000) for _ in range(3000)] + [7] * 500 + [-(1 << 62), (1 << 62)]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    for few in (100_000, 10):
        monkeypatch.setattr("sessionlens.operators.ranges.FEW_VALUES", few)
        for k in (1, 2, 600, 1750, len(values)):
            assert nth_smallest(df, F.col("v"), lambda n: k) == sorted(values)[k - 1]
    assert nth_smallest(df, F.col("v"), lambda n: n // 2, -1 << 63, (1 << 63) - 1) == sorted(values)[len(values) // 2 - 1]
    assert nth_smallest(df, F.col("v"), lambda n: 0) is None
    assert nth_smallest(df.limit(0), F.col("v"), lambda n: n) is None


def test_ranks_run_over_all_ranges(spark):
    keys = random.Random(4).sample(range(10_000), 2000) + [1 << 60]
    ranked = global_rank(spark.createDataFrame([(k,) for k in keys], "k long").repartition(5), ["k"], "r", "n").collect()
    assert [tuple(r) for r in sorted(ranked)] == [(k, i + 1, 2001) for i, k in enumerate(sorted(keys))]


def test_one_far_off_key_leaves_the_others_spread(spark):
    df = spark.range(20_000).union(spark.range(1 << 60, (1 << 60) + 1)).select("id", F.lit(1).alias("n"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        plan = df.repartitionByRange("id").withColumn("part", F.spark_partition_id())
        assert plan.groupBy("part").count().agg(F.max("count")).first()[0] < 10_000
        assert running_totals(df, [], "id", ["n"]).where("n_below = 20000").first()["id"] == 1 << 60
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_running_values_of_a_group_that_spans_many_ranges(spark):
    rng = random.Random(5)
    rows = [(g, v, rng.getrandbits(40)) for g, n in ((None, 3), (1, 3000), (2, 1), (3, 40)) for v in rng.sample(range(10_000), n)]
    df = spark.createDataFrame(rows, "g int, v int, x long").repartition(7)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {(r.g, r.v): (r.at, r.digest) for r in group_running(
            df, ["g"], [F.desc("v")], sums={"at": F.lit(1)}, xors={"digest": F.col("x")}).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    expected = {}
    for g in (None, 1, 2, 3):
        digest = 0
        for at, (_, v, x) in enumerate(sorted((r for r in rows if r[0] == g), key=lambda r: -r[1]), 1):
            digest ^= x
            expected[g, v] = (at, digest)
    assert got == expected
    assert group_running(df.limit(0), [], ["v"], sums={"at": F.lit(1)}).count() == 0


def test_line_positions_count_all_lines_before(spark):
    lines = random.Random(6).sample(range(200_000), 5000) + [1 << 50, 0, 32_767, 32_768]
    lines = sorted(set(lines))
    log = spark.createDataFrame([(n,) for n in lines], "n long").repartition(6)
    some = log.where("n % 3 = 0").union(spark.createDataFrame([(None,), (0,)], "n long"))
    got = with_line_positions(some, log, "n", "at").collect()
    want = [(n, i) for i, n in enumerate(lines) if n % 3 == 0] + [(None, None), (0, 0)]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_threshold_example(spark):
    rows = [("a", y, s) for y, s in zip((0, 0, 1, 1, 1), (0.1, 0.5, 0.5, 0.9, float("nan")))]
    df = spark.createDataFrame(rows, "run string, label int, score double")
    got = {r["threshold"]: r for r in evaluation.threshold_metrics(df, ["run"]).collect()}
    assert sorted(got) == [0.1, 0.5, 0.9]
    assert tuple(got[0.5])[2:] == pytest.approx((3, 2 / 3, 1.0, 0.8))


def test_decile_and_shift_examples(spark):
    table = lambda values: spark.createDataFrame([(v, 1) for v in values], "x long, label int")
    rates = profile.feature_label_rates(table([1, 1, 1, 2, 5, None]), ["x"]).collect()
    assert {(r["decile"], r["sessions"]) for r in rates} == {(1, 3), (7, 1), (9, 1), (None, 1)}
    shift = lambda a, b: tuple(profile.feature_shift(table(a), table(b), ["x"]).first())[1:]
    assert shift([1, 1, 2], [1, 2, 2, 2, None]) == pytest.approx((1.0, 0.8, 5 / 12))
    assert shift([1, None], [None]) == (0.5, 0.0, None)
    assert shift([1, 2], [3])[2] == 1.0
