"""Named reports over a folder of input tables.

Each function takes a Spark session and the folder that holds the
``click_log``, ``buy_log``, ``test_click_log``, ``log_lines`` and
``session_scores`` Parquet tables, and returns a lazy DataFrame.  Reports
that write files put them in a fresh folder below the session's checkpoint
root (see :func:`sessionlens.session.work_dir`) and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.encoding import encode, float_vector
from .functions.timefmt import format_log_ts
from .operators import evaluation, features, labels, profile, sampling
from .operators.ordering import click_annotations
from .plans import feature_store, items, jobs, models
from .schemas import SESSION_FEATURES
from .session import checkpoint_root, ensure_checkpoint_dir, work_dir
from .sources import exports, ingest, store, tables

# ---------------------------------------------------------------- ordering


def ordered_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click's 1-based position in its session's time order."""
    a = click_annotations(tables.click_log(spark, data_dir))
    return a.select("line_no", "session_id", "item_id", "ts", "position")


def click_repeat_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks whose previous click in the session is on the same item."""
    a = click_annotations(tables.click_log(spark, data_dir))
    return a.select("line_no", "session_id", "item_id", "is_repeat")


def click_run_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks inside a run of back-to-back clicks on one item."""
    a = click_annotations(tables.click_log(spark, data_dir))
    return a.select("line_no", "session_id", "item_id", "in_run")


def click_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole milliseconds since the previous click of the session."""
    a = click_annotations(tables.click_log(spark, data_dir))
    return a.select("line_no", "session_id", "gap_ms")


# ----------------------------------------------------------- item features


def item_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """f3, f6 and f7 per session and item."""
    return features.item_features(tables.click_log(spark, data_dir))


def f3_item_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per session and item."""
    return features.item_click_counts(tables.click_log(spark, data_dir))


def f6_sequent_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks inside back-to-back runs per session and item; 1 if none."""
    return item_features(spark, data_dir).select("session_id", "item_id", "f6")


def f7_max_repeat_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest back-to-back repeat gap per session and item."""
    return item_features(spark, data_dir).select("session_id", "item_id", "f7")


def defined_repeat_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session items with a defined largest repeat gap."""
    return f7_max_repeat_gap(spark, data_dir).where(F.col("f7").isNotNull())


def ranked_session_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each session's items from most to least clicked."""
    return profile.ranked_session_items(tables.click_log(spark, data_dir))


# -------------------------------------------------------- session features


def session_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight session features of the training clicks."""
    return features.session_features(tables.click_log(spark, data_dir))


def test_session_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight session features of the unseen test sessions."""
    return features.session_features(tables.test_click_log(spark, data_dir))


def session_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """p1: clicks per session."""
    return features.session_click_counts(tables.click_log(spark, data_dir))


def session_mean_item_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """p2: clicks per distinct item of each session."""
    return features.session_item_stats(tables.click_log(spark, data_dir)).select("session_id", "p2")


def session_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """p3: first-to-last duration of each session in whole milliseconds."""
    return features.session_durations(tables.click_log(spark, data_dir))


def session_max_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """p4: largest gap between consecutive clicks; 0 for one click."""
    return features.session_features(tables.click_log(spark, data_dir), names=["p4"])


def session_mean_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """p5: mean gap, duration over clicks minus one; NULL for one click."""
    return features.session_mean_gaps(tables.click_log(spark, data_dir))


def session_max_item_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """p6: clicks on the session's most-clicked item."""
    return features.session_item_stats(tables.click_log(spark, data_dir)).select("session_id", "p6")


def session_max_sequent_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """p10: largest per-item count of clicks inside back-to-back runs."""
    return features.session_features(tables.click_log(spark, data_dir), names=["p10"])


def session_max_repeat_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """p11: largest gap between back-to-back clicks on one item; NULL if none."""
    return features.session_features(tables.click_log(spark, data_dir), names=["p11"])


def custom_session_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """A chosen set of built-in features plus two added ones, in one pass:
    ``distinct_items`` (items clicked) and ``repeat_items`` (items clicked
    back to back at least once)."""
    return features.session_features(
        tables.click_log(spark, data_dir), names=["p1", "p3", "p6", "p11"],
        extra={"distinct_items": lambda: F.count(F.lit(1)),
               "repeat_items": lambda: F.count("f7")})


def session_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct training sessions in ascending order."""
    return profile.session_keys(tables.click_log(spark, data_dir))


# ------------------------------------------------------- encoding, profile


def sentinel_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session features as doubles with undefined values as the float32 maximum."""
    sf = session_features(spark, data_dir)
    return sf.select("session_id", *[encode(c).alias(c) for c in SESSION_FEATURES])


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One float32 model input vector per session, in feature order."""
    sf = session_features(spark, data_dir)
    return sf.select("session_id", float_vector().alias("features"))


def feature_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions at each distinct value of each session feature."""
    return profile.feature_distribution(session_features(spark, data_dir))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of each session feature."""
    return profile.feature_quantiles(session_features(spark, data_dir))


def approx_session_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct sessions of each log."""
    return profile.approx_distinct_sessions({
        "click_log": tables.click_log(spark, data_dir),
        "buy_log": tables.buy_log(spark, data_dir),
        "test_click_log": tables.test_click_log(spark, data_dir)})


def timestamp_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click times in the log's text form; parsing the text gives them back."""
    clicks = tables.click_log(spark, data_dir)
    return clicks.select("line_no", "ts", format_log_ts("ts").alias("ts_text"))


# ------------------------------------------------------------------ labels


def session_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 for each click session with a buy, else 0."""
    return labels.session_labels(tables.click_log(spark, data_dir), tables.buy_log(spark, data_dir))


def unclicked_buy_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions that bought without a recorded click, with their buy lines."""
    return labels.unclicked_buy_sessions(tables.click_log(spark, data_dir),
                                         tables.buy_log(spark, data_dir))


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session features and bought-or-not label per click session."""
    return labels.training_table(session_features(spark, data_dir), tables.buy_log(spark, data_dir))


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and class weight n / (2 n_c) of each click session."""
    return evaluation.balanced_class_weights(session_labels(spark, data_dir))


# ---------------------------------------------------------------- sampling


def sample_sessions_fraction(spark: SparkSession, data_dir: str, frac: float = 0.25,
                             seed: int = sampling.SAMPLE_SEED) -> DataFrame:
    """All rows of an exact, seeded fraction of whole click sessions."""
    clicks = tables.click_log(spark, data_dir)
    return sampling.sample_sessions_fraction(clicks, frac, seed).select(
        "line_no", "session_id", "ts", "item_id", "category")


def sample_sessions_count(spark: SparkSession, data_dir: str, n: int = 1000,
                          seed: int = sampling.SAMPLE_SEED) -> DataFrame:
    """All rows of an exact, seeded number of whole click sessions."""
    clicks = tables.click_log(spark, data_dir)
    return sampling.sample_sessions_count(clicks, n, seed).select(
        "line_no", "session_id", "ts", "item_id", "category")


def bernoulli_session_sample(spark: SparkSession, data_dir: str, frac: float = 0.25,
                             seed: int = sampling.SAMPLE_SEED) -> DataFrame:
    """Whole click sessions kept independently at a rate, in one pass."""
    clicks = tables.click_log(spark, data_dir)
    return sampling.bernoulli_sessions(clicks, frac, seed).select(
        "line_no", "session_id", "ts", "item_id", "category")


def sampled_buys(spark: SparkSession, data_dir: str, frac: float = 0.25,
                 seed: int = sampling.SAMPLE_SEED) -> DataFrame:
    """Buy rows of the sessions of a click sample."""
    out = sampling.sampled_buys(tables.click_log(spark, data_dir), tables.buy_log(spark, data_dir),
                                frac, seed)
    return out.select("line_no", "session_id", "ts", "item_id", "price", "quantity")


def sampled_buying_sessions(spark: SparkSession, data_dir: str, frac: float = 0.25,
                            seed: int = sampling.SAMPLE_SEED) -> DataFrame:
    """Sampled click sessions that also bought."""
    return sampling.sampled_buying_sessions(tables.click_log(spark, data_dir),
                                            tables.buy_log(spark, data_dir), frac, seed)


def head_partition(spark: SparkSession, data_dir: str, frac: float = 0.25) -> DataFrame:
    """Rows of the sessions seen in the first quarter of the click log."""
    clicks = tables.click_log(spark, data_dir)
    return sampling.head_partition(clicks, frac).select(
        "line_no", "session_id", "ts", "item_id", "category")


def train_validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split of the click sessions."""
    return sampling.train_validation_split(tables.click_log(spark, data_dir))


def kfold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four shuffled folds of near-equal size over the click sessions."""
    return sampling.kfold_assignment(tables.click_log(spark, data_dir))


# -------------------------------------------------------------- evaluation


def _scored_runs(spark: SparkSession, data_dir: str, value: str) -> DataFrame:
    """Distinct (run, session, value) rows of sessions in the click log, labelled."""
    scores = (tables.session_scores(spark, data_dir).where(F.col(value).isNotNull())
              .select("run_id", "session_id", value).distinct())
    clicks = tables.click_log(spark, data_dir).select("session_id").distinct()
    known = scores.join(clicks, "session_id", "left_semi")
    return labels.attach_labels(known, tables.buy_log(spark, data_dir))


def _every_run(spark: SparkSession, data_dir: str, measured: DataFrame, counts: list[str]) -> DataFrame:
    """Add the runs that have no usable row, with 0 in the columns ``counts``."""
    runs = tables.session_scores(spark, data_dir).select("run_id").distinct()
    return runs.join(measured, "run_id", "left").fillna(0, counts)


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and accuracy of each model run's predictions."""
    measured = evaluation.binary_metrics(_scored_runs(spark, data_dir, "prediction"), ["run_id"])
    return _every_run(spark, data_dir, measured, ["precision", "recall", "f1", "accuracy"])


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of each model run's scores."""
    measured = evaluation.roc_auc(_scored_runs(spark, data_dir, "score"), ["run_id"])
    return _every_run(spark, data_dir, measured, ["positives", "negatives"])


def threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 of each model run at every score as the threshold."""
    return evaluation.threshold_metrics(_scored_runs(spark, data_dir, "score"), ["run_id"])


def feature_label_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions and share of buyers per feature and value decile."""
    return profile.feature_label_rates(training_table(spark, data_dir))


def feature_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance of each feature's distribution between training and unseen sessions."""
    return profile.feature_shift(session_features(spark, data_dir), test_session_features(spark, data_dir))


# ------------------------------------------------------------ exports, I/O


def _run_root(spark: SparkSession) -> str:
    """Where stored features, fitted models and search results are kept for
    reuse, each under a fingerprint of the rows that it was made from."""
    return f"{checkpoint_root(spark)}/sessionlens/runs"


def write_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the click log back as headerless CSV and return its lines."""
    return exports.write_event_log(tables.click_log(spark, data_dir),
                                   work_dir(spark, "event_log"))


def write_item_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export item features as one CSV with a header; return its numbered lines."""
    return exports.write_item_features(item_features(spark, data_dir),
                                       work_dir(spark, "item_features"))


def read_item_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export item features, then read the CSV back into a typed table."""
    path = work_dir(spark, "item_features")
    exports.write_item_features(item_features(spark, data_dir), path)
    return exports.read_item_features(spark, path)


def merge_item_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join separately computed f3, f6 and f7 tables on both keys."""
    keys = ["session_id", "item_id"]
    f3 = f3_item_clicks(spark, data_dir)
    f6 = f6_sequent_clicks(spark, data_dir)
    f7 = f7_max_repeat_gap(spark, data_dir)
    return f3.join(f6, keys, "left").join(f7, keys, "left").select(*keys, "f3", "f6", "f7")


def session_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store session features keyed by session and return what is read back."""
    root = work_dir(spark, "session_store")
    return store.store_table(session_features(spark, data_dir), root)


def load_or_compute_features(spark: SparkSession, data_dir: str, refresh: bool = False) -> DataFrame:
    """Session features from the store if a completed write exists, else computed and stored."""
    root = f"{_run_root(spark)}/session_features"
    return feature_store.load_or_compute_features(tables.click_log(spark, data_dir), root, refresh)


def session_feature_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the store from the first half of the log by line number, then merge the rest."""
    ensure_checkpoint_dir(spark)
    cut = sampling.median_line_cut(tables.click_log(spark, data_dir)).checkpoint()
    first = cut.where(F.col("first_half")).drop("first_half")
    later = cut.where(~F.col("first_half")).drop("first_half")
    fs = feature_store.FeatureStore(spark, work_dir(spark, "feature_upsert"))
    fs.merge(first)
    fs.merge(later)
    return fs.features()


def write_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each run's four-line metric report; return the lines."""
    return exports.write_metrics(binary_metrics(spark, data_dir), work_dir(spark, "metrics"))


def write_predictions(spark: SparkSession, data_dir: str, run_id: str = "gbt-500-d4-0915") -> DataFrame:
    """Write one run's predictions, unkeyed and keyed; return the numbered lines."""
    scores = tables.session_scores(spark, data_dir).where(F.col("run_id") == run_id)
    return exports.write_predictions(scores, work_dir(spark, "predictions"))


def click_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw click and test lines; write typed rows, quarantine and counts."""
    lines = tables.log_lines(spark, data_dir)
    parsed = ingest.parse_click_lines(lines)
    out = work_dir(spark, "click_ingest")
    ingest.write_ingest(parsed, out)
    ingest.ingest_counts(lines.where(F.col("log").isin("clicks", "test")), ingest.Parsed(spark.read.parquet(f"{out}/valid"),
                                              spark.read.parquet(f"{out}/quarantine"))) \
        .write.mode("errorifexists").json(f"{out}/counts")
    return spark.read.parquet(f"{out}/valid")


def buy_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw buy lines; write typed rows and the quarantine."""
    parsed = ingest.parse_buy_lines(tables.log_lines(spark, data_dir))
    out = work_dir(spark, "buy_ingest")
    ingest.write_ingest(parsed, out)
    return spark.read.parquet(f"{out}/valid")


# ------------------------------------------------------------------ models


def _training(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training table, computed once for all steps of a report."""
    ensure_checkpoint_dir(spark)
    return training_table(spark, data_dir).checkpoint()


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout precision, recall, F1, accuracy and AUC of the boosted-tree model."""
    _, report = jobs.fitted_boosted_trees(_training(spark, data_dir), _run_root(spark))
    return report.select("precision", "recall", "f1", "accuracy", "auc")


def predict_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability and 0/1 prediction of every validation session, with its label."""
    table = _training(spark, data_dir)
    model, _ = jobs.fitted_boosted_trees(table, _run_root(spark))
    validation = models.with_split(table).where(F.col("split") == "validation").drop("split")
    return models.score(model, validation).select("session_id", "label", "probability", "prediction")


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout metrics of the class-weighted random forest."""
    _, report, _ = models.train_random_forest(_training(spark, data_dir))
    return report.select("precision", "recall", "f1", "accuracy", "auc")


def tune_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean 4-fold AUC of each of the 77 forest candidates."""
    return jobs.tuned_random_forest(_training(spark, data_dir), _run_root(spark))


def tune_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean 4-fold AUC of each of the 9 boosted-tree candidates."""
    return jobs.searched_boosted_trees(_training(spark, data_dir), _run_root(spark))[0]


def best_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best candidate of each model family, whose model of all sessions is kept."""
    table, root = _training(spark, data_dir), _run_root(spark)
    best = jobs.best_parameters(jobs.tuned_random_forest(table, root), jobs.searched_boosted_trees(table, root)[0])
    jobs.keep_best_forest(best, table, root)
    return best


def purchase_prediction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The end-to-end job; returns one 0/1 prediction per unseen test session."""
    return jobs.purchase_prediction_job(
        tables.click_log(spark, data_dir), tables.buy_log(spark, data_dir),
        tables.test_click_log(spark, data_dir), work_dir(spark, "purchase_job"),
        _run_root(spark))


def purchased_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which clicked items each unseen test session will buy, if any."""
    return jobs.purchased_items_job(
        tables.click_log(spark, data_dir), tables.buy_log(spark, data_dir), tables.test_click_log(spark, data_dir),
        work_dir(spark, "purchased_items"), _run_root(spark))


def purchase_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly quality of purchase predictions for the latest sessions, by a model of the earlier ones."""
    return jobs.purchase_backtest_job(tables.click_log(spark, data_dir), tables.buy_log(spark, data_dir))


def score_unseen_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the fitted model to the test log and write its predictions."""
    model, _ = jobs.fitted_boosted_trees(_training(spark, data_dir), _run_root(spark))
    return jobs.score_unseen_sessions(model, tables.test_click_log(spark, data_dir),
                                      work_dir(spark, "scores"))


def subset_sessions_job(spark: SparkSession, data_dir: str, frac: float = 0.25,
                        seed: int = sampling.SAMPLE_SEED) -> DataFrame:
    """Write a matching subset of both logs; return the rows written."""
    return jobs.subset_sessions_job(tables.click_log(spark, data_dir), tables.buy_log(spark, data_dir),
                                    frac, work_dir(spark, "subset"), seed)


def head_partition_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut each log to the sessions of its first quarter of rows; return the cut rows."""
    return jobs.head_partition_job(tables.click_log(spark, data_dir), tables.buy_log(spark, data_dir),
                                   work_dir(spark, "head_partition"))


def model_selection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best forest and boosted-tree candidates on a 25% session subset."""
    return jobs.model_selection_job(tables.click_log(spark, data_dir), tables.buy_log(spark, data_dir),
                                    _run_root(spark))


def item_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item features of every clicked (session, item) with ``bought`` = 1 when
    the session bought that item: the training rows for predicting which
    clicked items a buying session buys."""
    clicked = item_features(spark, data_dir)
    bought = (tables.buy_log(spark, data_dir).select("session_id", "item_id").distinct()
              .withColumn("bought", F.lit(1)))
    return (clicked.join(bought, ["session_id", "item_id"], "left")
            .withColumn("bought", F.coalesce(F.col("bought"), F.lit(0)).cast("int")))


def item_purchase_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of the items predicted to be bought, per held-out buying session."""
    return items.item_purchase_report(tables.click_log(spark, data_dir), tables.buy_log(spark, data_dir))


def hot_sessions(spark: SparkSession, data_dir: str, threshold: int = 100) -> DataFrame:
    """Sessions with more clicks than ``threshold``, to watch crawler skew."""
    return profile.hot_sessions(tables.click_log(spark, data_dir), threshold)


def item_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicking, buying and converted sessions of every item."""
    return profile.item_conversion_rates(tables.click_log(spark, data_dir), tables.buy_log(spark, data_dir))
