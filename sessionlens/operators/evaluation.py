"""Evaluation of purchase predictions: class weights, confusion metrics, ROC AUC.

All metrics are aggregates over (run, session) rows, so many model runs
are scored in one pass.  Division by an empty denominator gives 0 for the
confusion metrics and NULL for AUC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import SESSION
from .ranges import running_totals


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def binary_metrics(scored: DataFrame, group: list[str] | None = None, label: str = "label",
                   prediction: str = "prediction") -> DataFrame:
    """Precision, recall and F1 of class 1, and accuracy, per group."""
    group = group or []
    y, p = F.col(label) == 1, F.col(prediction) == 1
    counts = scored.groupBy(*group).agg(
        F.count(F.when(y & p, 1)).alias("tp"), F.count(F.when(~y & p, 1)).alias("fp"),
        F.count(F.when(y & ~p, 1)).alias("fn"), F.count(F.lit(1)).alias("n"),
        F.count(F.when(y == p, 1)).alias("correct"))
    precision = _ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = _ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    return counts.select(
        *group, precision.alias("precision"), recall.alias("recall"),
        _ratio(2 * precision * recall, precision + recall).alias("f1"),
        _ratio(F.col("correct"), F.col("n")).alias("accuracy"))


def roc_auc(scored: DataFrame, group: list[str] | None = None, label: str = "label",
            score: str = "score", rows: str | None = None) -> DataFrame:
    """Exact, tie-aware area under the ROC curve per group.

    AUC is the chance that a positive row outscores a negative row, ties
    counting one half.  Rows are reduced to (group, score) counts before the
    negatives below each score are summed up.  The sum is kept in exact decimals
    and divided once.  Also returns ``positives`` and ``negatives``.  ``rows`` names a
    column that tells how many alike rows each row stands for.
    """
    group = group or []
    n = F.lit(1) if rows is None else F.col(rows)
    per_score = scored.groupBy(*group, F.col(score).cast("double").alias("_s")).agg(
        F.sum(F.when(F.col(label) == 1, n).otherwise(0)).alias("_pos"), F.sum(F.when(F.col(label) != 1, n).otherwise(0)).alias("_neg"))
    joined = running_totals(per_score, group, "_s", ["_neg"])
    below = F.col("_neg_below")
    totals = joined.groupBy(*group).agg(
        F.sum(F.col("_pos").cast("decimal(18,0)") * (2 * below + F.col("_neg")).cast("decimal(19,0)")).alias("_twice_wins"),
        F.sum("_pos").alias("positives"), F.sum("_neg").alias("negatives"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_twice_wins").cast("double")
                 / (F.lit(2.0) * F.col("positives").cast("double") * F.col("negatives").cast("double")))
    return totals.select(*group, auc.alias("auc"), F.col("positives").cast("bigint"),
                         F.col("negatives").cast("bigint"))


def threshold_metrics(scored: DataFrame, group: list[str], label: str = "label", score: str = "score") -> DataFrame:
    """Precision, recall and F1 of each group at every score as the threshold
    from which rows are predicted to be of class 1.  Null and NaN scores are left out."""
    s = F.col(score).cast("double")
    rows = scored.where(s.isNotNull() & ~F.isnan(s))
    # Totals run over falling scores: all rows at or above the threshold are predicted.
    counts = rows.groupBy(*group, (-s).alias("_falling")).agg(
        F.count(F.lit(1)).alias("_n"), F.count(F.when(F.col(label) == 1, 1)).alias("_pos"))
    actual = rows.groupBy(*group).agg(F.count(F.when(F.col(label) == 1, 1)).alias("_actual"))
    found = running_totals(counts, group, "_falling", ["_n", "_pos"]).join(actual, group)
    predicted, hits = F.col("_n_below") + F.col("_n"), F.col("_pos_below") + F.col("_pos")
    return found.select(
        *group, (F.lit(0.0) - F.col("_falling")).alias("threshold"), predicted.alias("predicted"),
        _ratio(hits, predicted).alias("precision"), _ratio(hits, F.col("_actual")).alias("recall"),
        _ratio(2 * hits, predicted + F.col("_actual")).alias("f1"))


def balanced_class_weights(labelled: DataFrame, label: str = "label",
                           session: str = SESSION) -> DataFrame:
    """``weight = n / (2 * n_c)``, with n_c the rows of the row's class.

    The class table has at most two rows, so it is broadcast.
    """
    classes = labelled.groupBy(label).agg(F.count(F.lit(1)).alias("_nc"))
    classes = classes.withColumn("_n", F.sum("_nc").over(Window.partitionBy(F.lit(0))))
    weights = classes.select(label, (F.col("_n") / (F.lit(2.0) * F.col("_nc"))).alias("weight"))
    return labelled.join(F.broadcast(weights), label).select(*labelled.columns, "weight")
