"""Exports of item features, event logs, predictions and metrics, and their readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.encoding import SENTINEL
from ..functions.text import click_line, shortest_decimal
from ..operators.ranges import global_rank
from ..schemas import ITEM_FEATURE_HEADER, SESSION
from .files import write_ordered_text, write_small_texts

#: An undefined f7 as written in the item feature CSV.
SENTINEL_TEXT = "3.4028234663852886e+38"

ITEM_FEATURE_CSV_SCHEMA = T.StructType([
    T.StructField("session_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("f3", T.LongType()),
    T.StructField("f6", T.LongType()),
    T.StructField("f7", T.DoubleType()),
])


def item_feature_lines(items: DataFrame) -> DataFrame:
    """``row_no`` and ``line`` of the item feature CSV: the header as row 0,
    then one line per (session, item) in ascending order."""
    f7 = F.coalesce(F.col("f7").cast("string"), F.lit(SENTINEL_TEXT))
    body = items.select(
        "session_id", "item_id",
        F.concat_ws(",", F.col("session_id").cast("string"), F.col("item_id").cast("string"),
                    F.col("f3").cast("string"), F.col("f6").cast("string"), f7).alias("line"))
    body = global_rank(body, ["session_id", "item_id"], "row_no").select("row_no", "line")
    header = items.sparkSession.createDataFrame([(0, ",".join(ITEM_FEATURE_HEADER))],
                                                "row_no bigint, line string")
    return header.unionByName(body)


def write_item_features(items: DataFrame, path: str) -> DataFrame:
    """Write item features as one CSV file with a header, sorted by session and
    item, and return its numbered lines."""
    lines = item_feature_lines(items)
    write_ordered_text(lines, ["row_no"], path)
    return lines


def read_item_features(spark: SparkSession, path: str) -> DataFrame:
    """Read an item feature CSV back; the undefined-value marker becomes NULL."""
    raw = spark.read.schema(ITEM_FEATURE_CSV_SCHEMA).options(header=True, mode="FAILFAST").csv(path)
    return raw.select("session_id", "item_id", "f3", "f6",
                      F.when(F.col("f7") < F.lit(SENTINEL), F.col("f7").cast("bigint")).alias("f7"))


def event_log_lines(clicks: DataFrame) -> DataFrame:
    """``line_no`` and the click's line in the log's text format."""
    return clicks.select("line_no", click_line().alias("line"))


def write_event_log(clicks: DataFrame, path: str) -> DataFrame:
    """Write clicks as headerless CSV text files and return the lines written."""
    lines = event_log_lines(clicks)
    lines.select("line").write.mode("errorifexists").text(path)
    return lines


METRIC_NAMES = (("precision", "Precision"), ("recall", "Recall"), ("f1", "F1-Score"),
                ("accuracy", "Accuracy"))


def metric_lines(metrics: DataFrame, key: str = "run_id") -> DataFrame:
    """Four numbered lines ``Name: value`` per run."""
    parts = F.array(*[F.struct(F.lit(i + 1).alias("line_no"), F.lit(label).alias("name"),
                               F.col(c).alias("value")) for i, (c, label) in enumerate(METRIC_NAMES)])
    rows = metrics.select(key, F.inline(parts))
    return rows.select(key, F.col("line_no").cast("int"),
                       F.concat(F.col("name"), F.lit(": "), shortest_decimal("value")).alias("line"))


def write_metrics(metrics: DataFrame, path: str, key: str = "run_id") -> DataFrame:
    """One four-line text report per run, ``path/<run>.txt``, with no line
    break after the last line.  There are four short lines per run, so the
    reports are gathered and written as small files."""
    lines = metric_lines(metrics, key)
    reports: dict[str, list[tuple[int, str]]] = {}
    for r in lines.collect():
        reports.setdefault(r[key], []).append((r["line_no"], r["line"]))
    write_small_texts(metrics.sparkSession, {
        f"{path}/{run}.txt": "\n".join(text for _, text in sorted(rows))
        for run, rows in reports.items()})
    return lines


def prediction_lines(predictions: DataFrame, session: str = SESSION,
                     prediction: str = "prediction") -> DataFrame:
    """Distinct (session, prediction) rows numbered in ascending order, the
    prediction as text."""
    rows = predictions.where(F.col(prediction).isNotNull()).select(session, prediction).distinct()
    n = global_rank(rows, [session, prediction], "row_no")
    return n.select("row_no", session, F.col(prediction).cast("string").alias("line"))


def write_predictions(predictions: DataFrame, path: str, session: str = SESSION,
                      prediction: str = "prediction") -> DataFrame:
    """Write ``path/predictions``: one 0/1 per line in ascending session order,
    without ids; and ``path/keyed``: CSV with session_id and prediction."""
    lines = prediction_lines(predictions, session, prediction)
    write_ordered_text(lines, ["row_no"], f"{path}/predictions")
    (lines.select(session, F.col("line").cast("int").alias(prediction))
     .write.mode("errorifexists").option("header", True).csv(f"{path}/keyed"))
    return lines
