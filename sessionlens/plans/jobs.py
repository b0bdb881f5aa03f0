"""End-to-end jobs: predict purchases, score unseen sessions, subset and cut logs,
select models.

Jobs take DataFrames and output folders.  Fitted models and small result
tables are kept in a store (see ``sources.store``) so that a rerun, or a
second job over the same input, reuses them instead of fitting again.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import __version__
from ..functions.timefmt import format_log_ts
from ..operators import evaluation, labels, sampling
from ..operators.features import item_features, session_features
from ..operators.ranges import global_rank
from ..schemas import ITEM, SESSION, TS
from ..sources import csv_logs, exports, files, store
from ..session import ensure_checkpoint_dir
from . import items, models
from .boosting import BoostedTreesModel
from .feature_store import load_or_compute_features


def _key(*parts) -> str:
    """Key of a stored result: its parameters and the library version that made it."""
    payload = json.dumps([__version__, *parts], sort_keys=True, default=str)
    return hashlib.sha1(payload.encode()).hexdigest()[:16]


def fitted_boosted_trees(table: DataFrame, root: str,
                         params: models.BoostedTreesParams | None = None,
                         refresh: bool = False) -> tuple[BoostedTreesModel, DataFrame]:
    """The boosted-tree model fitted on the training 80% of ``table`` and its
    holdout report, fitted once and kept under ``root``."""
    spark = table.sparkSession
    params = params or models.BoostedTreesParams()
    tag = "gbt-" + _key(store.fingerprint(table), asdict(params))
    path = None if refresh else store.latest_version(spark, root, tag)
    if path is None:
        model, report, _ = models.train_boosted_trees(table, params)
        version, path = store.new_version_path(root)
        model.save(spark, f"{path}/model")
        report.write.mode("errorifexists").parquet(f"{path}/report")
        store.commit(spark, root, version, tag=tag)
    return BoostedTreesModel.load(spark, f"{path}/model"), spark.read.parquet(f"{path}/report")


def cached_rows(spark: SparkSession, root: str, tag: str, schema: str, compute) -> DataFrame:
    """A small result table computed once by ``compute() -> list[tuple]`` and kept."""
    path = store.latest_version(spark, root, tag)
    if path is None:
        rows = compute()
        version, path = store.new_version_path(root)
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{path}/rows")
        store.commit(spark, root, version, tag=tag)
    return spark.read.parquet(f"{path}/rows")


RF_ROWS = "num_trees int, min_split int, mean_auc double"
GBT_ROWS = "max_depth int, min_child_weight int, mean_auc double"


def tuned_random_forest(table: DataFrame, root: str, parallelism: int = 8, key=None) -> DataFrame:
    """Mean cross-validated AUC of every forest candidate, computed once per ``key``."""
    tag = "tune-rf-" + _key(store.fingerprint(table), key, models.RF_NUM_TREES_GRID, models.RF_MIN_SPLIT_GRID)
    return cached_rows(table.sparkSession, root, tag, RF_ROWS,
                       lambda: models.tune_random_forest(table, parallelism=parallelism))


def searched_boosted_trees(table: DataFrame, root: str, key=None,
                           params: models.BoostedTreesParams | None = None) -> tuple[DataFrame, str]:
    """Mean cross-validated AUC of every boosted-tree candidate, and the folder of the best
    one's model of the whole table, computed once per ``key``."""
    spark, params = table.sparkSession, params or models.BoostedTreesParams()
    tag = "tune-gbt-" + _key(store.fingerprint(table), key, models.GBT_DEPTH_GRID, models.GBT_MIN_CHILD_WEIGHT_GRID, asdict(params))
    path = store.latest_version(spark, root, tag)
    if path is None:
        rows, fitted = models.tune_boosted_trees(table, base=params)
        version, path = store.new_version_path(root)
        fitted[max(range(len(rows)), key=lambda i: rows[i][-1])].save(spark, f"{path}/model")
        spark.createDataFrame(rows, GBT_ROWS).coalesce(1).write.parquet(f"{path}/rows")
        store.commit(spark, root, version, tag=tag)
    return spark.read.parquet(f"{path}/rows"), f"{path}/model"


def best_parameters(rf_rows: DataFrame, gbt_rows: DataFrame) -> DataFrame:
    """The best candidate of each family (ties: first in grid order)."""
    spark = rf_rows.sparkSession
    rf = [tuple(r) for r in rf_rows.orderBy("num_trees", "min_split").collect()]
    gbt = [tuple(r) for r in gbt_rows.orderBy("max_depth", "min_child_weight").collect()]
    rows = [("random_forest", *models.best_candidate(rf, ("num_trees", "min_split"))),
            ("boosted_trees", *models.best_candidate(gbt, ("max_depth", "min_child_weight")))]
    return spark.createDataFrame(rows, "model string, params string, mean_auc double")


def keep_best_forest(best: DataFrame, table: DataFrame, root: str) -> str:
    """Fit the best forest candidate on the whole table, once, and return its folder under ``root``."""
    spark = table.sparkSession
    params = best.where("model = 'random_forest'").first()["params"]
    tag = "best-random_forest-" + _key(store.fingerprint(table), params)
    path = store.latest_version(spark, root, tag)
    if path is None:
        chosen = {k: int(v) for k, v in (p.split("=") for p in params.split(","))}
        model = models.fit_random_forest(evaluation.balanced_class_weights(table), models.RandomForestParams(**chosen))
        version, path = store.new_version_path(root)
        model.save(spark, f"{path}/model")
        store.commit(spark, root, version, tag=tag)
    return f"{path}/model"


def purchase_prediction_job(clicks: DataFrame, buys: DataFrame, test_clicks: DataFrame, out: str,
                            model_root: str, refresh: bool = False,
                            params: models.BoostedTreesParams | None = None) -> DataFrame:
    """Build features and labels, fit boosted trees on 80%, report the 20%
    holdout, and predict every unseen test session.

    Writes ``out/item_features`` (one CSV with a header), ``out/metrics`` (four
    ``Name: value`` lines) and ``out/predictions`` (one 0/1 per line in ascending
    session order).  Session features and the model are kept below ``model_root``
    and reused when the job runs again on the same logs, unless ``refresh``.
    """
    exports.write_item_features(item_features(clicks), f"{out}/item_features")
    features = load_or_compute_features(clicks, f"{model_root}/session_features", refresh)
    ensure_checkpoint_dir(clicks.sparkSession)
    table = labels.training_table(features, buys).checkpoint()
    model, report = fitted_boosted_trees(table, model_root, params, refresh)
    exports.write_metrics(report.withColumn("run_id", F.lit("holdout")), f"{out}/metrics")
    scored = models.score(model, session_features(test_clicks))
    exports.write_predictions(scored, f"{out}/predictions")
    return scored.select(SESSION, "prediction")


def purchased_items_job(clicks: DataFrame, buys: DataFrame, test_clicks: DataFrame, out: str, model_root: str,
                        params: models.BoostedTreesParams | None = None) -> DataFrame:
    """Predict what every unseen session will buy: whether it buys, and which of its clicked items.

    Returns, per unseen session and clicked item, ``session_probability`` (the session buys
    anything), ``item_probability`` (it buys this item, if it buys) and ``predicted``.  Writes
    ``out/items`` (the predicted items of each session predicted to buy, as CSV) and two reports
    on the held-out fifth of sessions: ``out/metrics`` for the session model, and
    ``out/item_metrics`` for the items, by an item model that didn't see these sessions.
    """
    spark = clicks.sparkSession
    ensure_checkpoint_dir(spark)
    features = load_or_compute_features(clicks, f"{model_root}/session_features")
    table = labels.training_table(features, buys).checkpoint()
    model, report = fitted_boosted_trees(table, model_root, params)
    exports.write_metrics(report.withColumn("run_id", F.lit("holdout")), f"{out}/metrics")

    pairs = items.candidates(clicks, buys).join(sampling.train_validation_split(table), SESSION).checkpoint()
    held_out = items.item_probabilities(items.fit_item_model(pairs.where("split = 'train'")), pairs.where("split = 'validation'"))
    precision, recall = items.basket_metrics(held_out, buys)
    files.write_small_texts(spark, {f"{out}/item_metrics/holdout.txt": f"Precision: {precision}\nRecall: {recall}"})

    baskets = items.with_baskets(items.item_probabilities(items.fit_item_model(pairs), items.item_inputs(test_clicks)))
    sessions = models.score(model, session_features(test_clicks)).withColumnRenamed("probability", "session_probability")
    found = baskets.join(sessions, SESSION).select(
        SESSION, ITEM, "session_probability", "item_probability",
        ((F.col("prediction") == 1) & F.col("chosen")).cast("int").alias("predicted")).checkpoint()
    found.where("predicted = 1").select(SESSION, ITEM).sort(SESSION, ITEM).write.mode("errorifexists").option("header", True).csv(f"{out}/items")
    return found


def purchase_backtest_job(clicks: DataFrame, buys: DataFrame, params: models.BoostedTreesParams | None = None) -> DataFrame:
    """Fit on the sessions that started first and report, week by week, how well the model predicts the last fifth.

    Sessions are in order of their earliest click, then id.  ``week_start`` is the Monday of the
    week in which a held-out session started.  ``auc`` is null for weeks without a buyer, or with buyers only.
    """
    ensure_checkpoint_dir(clicks.sparkSession)
    starts = global_rank(clicks.groupBy(SESSION).agg(F.min(TS).alias("start")), ["start", SESSION], "at", "total")
    table = labels.training_table(session_features(clicks), buys).join(starts, SESSION).withColumn(
        "held_out", F.col("at") > F.col("total") - F.ceil(F.col("total") / 5)).drop("at", "total").checkpoint()
    model = models.fit_boosted_trees(table.where("not held_out").drop("start", "held_out"), params)
    scored = models.score(model, table.where("held_out")).withColumn("week_start", F.date_trunc("week", "start").cast("date")).checkpoint()
    sizes = scored.groupBy("week_start").agg(F.count(F.lit(1)).alias("sessions"), F.sum(F.col("label").cast("long")).alias("buyers"))
    return (sizes.join(evaluation.binary_metrics(scored, ["week_start"]), "week_start")
            .join(evaluation.roc_auc(scored, ["week_start"], score="probability"), "week_start")
            .select("week_start", "sessions", "buyers", "precision", "recall", "f1", "accuracy", "auc"))


def score_unseen_sessions(model: BoostedTreesModel, test_clicks: DataFrame, out: str) -> DataFrame:
    """Apply a fitted model to unseen sessions and write their predictions."""
    scored = models.score(model, session_features(test_clicks))
    exports.write_predictions(scored, out)
    return scored.select(SESSION, "probability", "prediction")


SUBSET_SCHEMA = T.StructType([
    T.StructField("log", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("session_id", T.LongType()), T.StructField("ts", T.TimestampNTZType()),
    T.StructField("item_id", T.LongType()), T.StructField("category", T.StringType()),
    T.StructField("price", T.IntegerType()), T.StructField("quantity", T.IntegerType()),
])


def _as_subset_rows(df: DataFrame, log: str) -> DataFrame:
    cols = []
    for f in SUBSET_SCHEMA.fields:
        if f.name == "log":
            cols.append(F.lit(log).alias("log"))
        elif f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def subset_sessions_job(clicks: DataFrame, buys: DataFrame, frac: float, out: str,
                        seed: int = sampling.SAMPLE_SEED) -> DataFrame:
    """Write a matching subset of both logs as headerless CSV.

    ``frac`` below 1 draws ``floor(frac * S)`` sessions; ``frac`` of 2 or more
    draws ``int(frac)`` sessions (more than S fails); ``frac`` in [1, 2)
    writes nothing.  ``frac <= 0`` fails.
    """
    spark = clicks.sparkSession
    if frac <= 0:
        raise ValueError("frac must be positive")
    if 1 <= frac < 2:
        return spark.createDataFrame([], SUBSET_SCHEMA)
    if frac < 1:
        drawn = sampling.draw_sessions_fraction(clicks, frac, seed)
    else:
        drawn = sampling.draw_sessions_count(clicks, int(frac), seed)
    ensure_checkpoint_dir(spark)
    drawn = drawn.checkpoint()
    sub_clicks = sampling.rows_of_sessions(clicks, drawn)
    sub_buys = sampling.rows_of_sessions(buys, drawn)
    csv_logs.write_clicks(sub_clicks, f"{out}/clicks")
    csv_logs.write_buys(sub_buys, f"{out}/buys")
    return _as_subset_rows(sub_clicks, "clicks").unionByName(_as_subset_rows(sub_buys, "buys"))


HEAD_COLUMNS = ("row_index", "session_id", "ts", "item_id", "category", "price", "quantity")


def head_partition_job(clicks: DataFrame, buys: DataFrame, out: str, frac: float = 0.25) -> DataFrame:
    """Cut each log on its own to the sessions of its first ``frac`` of rows, and
    write each cut as CSV with a header and the 0-based row index."""
    parts = []
    for name, log in (("clicks", clicks), ("buys", buys)):
        cut = sampling.head_partition_indexed(log, frac)
        cols = ["row_index"] + [c for c in log.columns if c != "line_no"]
        cut.select(*cols).withColumn("ts", format_log_ts("ts")).write.mode("errorifexists").options(
            header=True, nullValue="NA", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
            escape='"').csv(f"{out}/{name}")
        row = [F.lit(name).alias("log")]
        for c in HEAD_COLUMNS:
            row.append(F.col(c) if c in cut.columns else F.lit(None).alias(c))
        parts.append(cut.select(*row))
    out_df = parts[0].unionByName(parts[1])
    return out_df.select("log", F.col("row_index").cast("bigint"), F.col("session_id").cast("bigint"),
                         F.col("ts").cast("timestamp_ntz"), F.col("item_id").cast("bigint"),
                         F.col("category").cast("string"), F.col("price").cast("int"),
                         F.col("quantity").cast("int"))


def model_selection_job(clicks: DataFrame, buys: DataFrame, root: str, frac: float = 0.25,
                        seed: int = sampling.SAMPLE_SEED, parallelism: int = 8) -> DataFrame:
    """Grid-search both model families on a seeded session subset by 4-fold
    cross-validated AUC and report each family's best candidate."""
    ensure_checkpoint_dir(clicks.sparkSession)
    drawn = sampling.draw_sessions_fraction(clicks, frac, seed).checkpoint()
    sub_clicks = sampling.rows_of_sessions(clicks, drawn)
    sub_buys = sampling.rows_of_sessions(buys, drawn)
    table = labels.training_table(session_features(sub_clicks), sub_buys).checkpoint()
    rf = tuned_random_forest(table, root, parallelism, key=["subset", frac, seed])
    gbt, _ = searched_boosted_trees(table, root, key=["subset", frac, seed])
    return best_parameters(rf, gbt)
