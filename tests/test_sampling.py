import pytest
from pyspark.sql import functions as F

from sessionlens.operators import sampling

from .fixtures import golden_clicks


def _sessions(df):
    return sorted(r["session_id"] for r in df.select("session_id").distinct().collect())


def test_fraction_exact_and_whole(spark):
    clicks = golden_clicks(spark)
    assert len(_sessions(sampling.sample_sessions_fraction(clicks, 0.5, seed=1))) == 3
    assert sampling.sample_sessions_fraction(clicks, 0.1, seed=1).count() == 0
    s = sampling.sample_sessions_fraction(clicks, 0.5, seed=1)
    per = {r["session_id"]: r["n"] for r in clicks.groupBy("session_id").agg(F.count("*").alias("n")).collect()}
    got = {r["session_id"]: r["n"] for r in s.groupBy("session_id").agg(F.count("*").alias("n")).collect()}
    assert all(per[k] == v for k, v in got.items())


def test_count_exact_and_error(spark):
    clicks = golden_clicks(spark)
    assert len(_sessions(sampling.sample_sessions_count(clicks, 4, seed=3))) == 4
    with pytest.raises(Exception):
        sampling.sample_sessions_count(clicks, 7, seed=3).collect()


def test_draw_independent_of_partitioning(spark):
    clicks = golden_clicks(spark)
    a = _sessions(sampling.sample_sessions_fraction(clicks, 0.5, seed=9))
    b = _sessions(sampling.sample_sessions_fraction(clicks.repartition(5).orderBy(F.rand(3)), 0.5, seed=9))
    assert a == b


def test_seeds_change_the_draw(spark, data_root):
    clicks = spark.read.parquet(f"{data_root}/sf0.01/click_log.parquet")
    s = clicks.select("session_id").distinct().count()
    a = sampling.draw_sessions_fraction(clicks, 0.3, seed=1)
    b = sampling.draw_sessions_fraction(clicks, 0.3, seed=2)
    assert a.count() == b.count() == int(0.3 * s)
    assert a.intersect(b).count() < a.count()


def test_bernoulli_within_bound(spark, data_root):
    clicks = spark.read.parquet(f"{data_root}/sf0.01/click_log.parquet")
    s = clicks.select("session_id").distinct().count()
    kept = sampling.bernoulli_sessions(clicks, 0.25, seed=4).select("session_id").distinct().count()
    assert abs(kept - 0.25 * s) <= 4 * (s * 0.25 * 0.75) ** 0.5


def test_head_partition_golden(spark):
    clicks = golden_clicks(spark)
    assert sampling.head_partition(clicks, 0.25).count() == 5
    assert sampling.head_partition(clicks, 0.3).count() == 8
    idx = sampling.head_partition_indexed(clicks, 0.25)
    assert sorted(r["row_index"] for r in idx.collect()) == [0, 1, 2, 3, 4]


def test_head_partition_keeps_late_rows(spark):
    clicks = golden_clicks(spark)
    late = clicks.where("line_no = 1").withColumn("line_no", F.lit(100).cast("bigint"))
    both = clicks.unionByName(late)
    assert sampling.head_partition(both, 0.25).count() == 6


def test_split_and_folds(spark):
    keys = golden_clicks(spark)
    split = {r["split"]: r["n"] for r in sampling.train_validation_split(keys)
             .groupBy("split").agg(F.count("*").alias("n")).collect()}
    assert split == {"validation": 2, "train": 4}
    folds = sorted(r["n"] for r in sampling.kfold_assignment(keys).groupBy("fold")
                   .agg(F.count("*").alias("n")).collect())
    assert folds == [1, 1, 2, 2]


def test_fold_sizes_rule(spark, data_root):
    clicks = spark.read.parquet(f"{data_root}/sf0.01/click_log.parquet")
    n = clicks.select("session_id").distinct().count()
    sizes = {r["fold"]: r["n"] for r in sampling.kfold_assignment(clicks).groupBy("fold")
             .agg(F.count("*").alias("n")).collect()}
    assert all(sizes[f] == n // 4 + (1 if f < n % 4 else 0) for f in range(4))
