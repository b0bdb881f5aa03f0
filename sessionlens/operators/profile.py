"""Profiles of session features and logs: distributions, quantiles, counts, rankings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timefmt import elapsed_ms
from ..schemas import ITEM, SESSION, SESSION_FEATURES, TS
from .features import item_click_counts
from .ranges import group_running, running_totals

QUANTILE_PROBABILITIES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def _long_form(features: DataFrame, names: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """(feature index, feature, value as double) per session and feature, and the columns ``keep``."""
    pairs = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(n).alias("feature"),
                               F.col(n).cast("double").alias("value"))
                      for i, n in enumerate(names)])
    return features.select(*keep, F.inline(pairs))


def feature_distribution(features: DataFrame, names: Sequence[str] = SESSION_FEATURES) -> DataFrame:
    """Sessions at each distinct value of each feature; NULL forms its own row.

    Rows are ordered by feature in ``names`` order, then value ascending, NULL last.
    """
    counts = (_long_form(features, names).groupBy("i", "feature", "value")
              .agg(F.count(F.lit(1)).alias("sessions")))
    return counts.orderBy("i", F.col("value").asc_nulls_last()).drop("i")


def feature_quantiles(features: DataFrame, names: Sequence[str] = SESSION_FEATURES,
                      probabilities: Sequence[float] = QUANTILE_PROBABILITIES,
                      accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of each feature, NULLs ignored.

    One aggregate with a bounded-size sketch per feature; the rank error is
    at most ``rows / accuracy``.
    """
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    row = features.agg(*[
        F.percentile_approx(F.col(n).cast("double"), probs, accuracy).alias(n) for n in names])
    blocks = F.array(*[
        F.struct(F.lit(i).alias("i"), F.lit(n).alias("feature"), F.col(n).alias("values"))
        for i, n in enumerate(names)])
    plist = F.array(*[F.lit(float(p)) for p in probabilities])
    per_feature = row.select(F.inline(blocks))
    return (per_feature
            .select("i", "feature", F.posexplode(plist).alias("j", "probability"), "values")
            .select("i", "j", "feature", "probability",
                    F.try_element_at("values", F.col("j") + 1).alias("value"))
            .orderBy("i", "j").drop("i", "j"))


def feature_label_rates(table: DataFrame, names: Sequence[str] = SESSION_FEATURES, label: str = "label") -> DataFrame:
    """Sessions and the share of buyers per feature and decile of its values.

    A value's decile follows from the share of defined values that are smaller,
    so equal values stay together; undefined values have decile NULL.
    """
    counts = _long_form(table, names, [label]).groupBy("feature", "value").agg(
        F.count(F.lit(1)).alias("n"), F.sum(label).alias("buyers"))
    defined = counts.where("value is not null")
    total = defined.groupBy("feature").agg(F.sum("n").alias("total"))
    placed = running_totals(defined, ["feature"], "value", ["n"]).join(F.broadcast(total), "feature").select(
        "feature", F.expr("cast(1 + 10 * n_below div total as int)").alias("decile"), "value", "n", "buyers")
    undefined = counts.where("value is null").select("feature", F.lit(None).cast("int").alias("decile"), "value", "n", "buyers")
    return placed.unionByName(undefined).groupBy("feature", "decile").agg(
        F.min("value").alias("min_value"), F.max("value").alias("max_value"), F.sum("n").alias("sessions"),
        (F.sum("buyers") / F.sum("n")).alias("buy_share"))


def feature_shift(train: DataFrame, test: DataFrame, names: Sequence[str] = SESSION_FEATURES) -> DataFrame:
    """How far each feature's distribution differs between two sets of sessions.

    ``distance`` is the largest difference between the two cumulative shares
    (the two-sample Kolmogorov-Smirnov statistic) over defined values.
    """
    sides = _long_form(train, names).withColumn("a", F.lit(1)).withColumn("b", F.lit(0)).unionByName(
        _long_form(test, names).withColumn("a", F.lit(0)).withColumn("b", F.lit(1)))
    counts = sides.groupBy("feature", "value").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    known = F.col("value").isNotNull()
    totals = counts.groupBy("feature").agg(
        F.sum("a").alias("all_a"), F.sum("b").alias("all_b"),
        F.sum(F.when(known, F.col("a"))).alias("total_a"), F.sum(F.when(known, F.col("b"))).alias("total_b"))
    up_to = lambda side: F.try_divide(F.col(f"{side}_below") + F.col(side), F.col(f"total_{side}"))
    distances = (running_totals(counts.where(known), ["feature"], "value", ["a", "b"])
                 .join(F.broadcast(totals), "feature")
                 .groupBy("feature").agg(F.max(F.abs(up_to("a") - up_to("b"))).alias("distance")))
    share = lambda side: F.try_divide(F.coalesce(f"total_{side}", F.lit(0)), F.col(f"all_{side}"))
    every = train.sparkSession.createDataFrame([(n,) for n in names], "feature string")
    return every.join(totals, "feature", "left").join(distances, "feature", "left").select(
        "feature", share("a").alias("train_defined"), share("b").alias("test_defined"), "distance")


def approx_distinct_sessions(logs: dict[str, DataFrame], session: str = SESSION,
                             rsd: float = 0.01) -> DataFrame:
    """Approximate distinct sessions of each named log (HyperLogLog++)."""
    parts = [df.agg(F.approx_count_distinct(session, rsd).cast("bigint").alias("sessions"))
             .select(F.lit(name).alias("log"), "sessions") for name, df in logs.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ranked_session_items(clicks: DataFrame, session: str = SESSION, item: str = ITEM) -> DataFrame:
    """Each session's items ranked by clicks descending, then item id.

    The items are dealt out by ranges of that order, so a session with millions
    of items is ranked by many tasks.
    """
    items = item_click_counts(clicks, session, item).select(session, item, F.col("f3").alias("clicks"))
    ranked = group_running(items, [session], [F.desc("clicks"), item], sums={"item_rank": F.lit(1)})
    return ranked.withColumn("item_rank", F.col("item_rank").cast("int"))


def session_keys(clicks: DataFrame, session: str = SESSION) -> DataFrame:
    """Distinct sessions in ascending order."""
    return clicks.select(session).distinct().orderBy(session)


def hot_sessions(clicks: DataFrame, threshold: int = 100) -> DataFrame:
    """Sessions with more than ``threshold`` clicks, their clicks and time span."""
    return (clicks.groupBy(SESSION).agg(F.count(F.lit(1)).alias("clicks"), elapsed_ms(F.min(TS), F.max(TS)).alias("span_ms"))
            .where(F.col("clicks") > threshold))


def item_conversion_rates(clicks: DataFrame, buys: DataFrame) -> DataFrame:
    """Per item: sessions that clicked it, bought it, and did both, and the share
    of clicking sessions that bought; NULL if none clicked.

    Both logs are reduced to one row per item and session before items are
    counted, so an item that most sessions click costs no more than others.
    """
    pairs = (clicks.select(ITEM, SESSION, F.lit(1).alias("c"), F.lit(0).alias("b"))
             .unionByName(buys.select(ITEM, SESSION, F.lit(0).alias("c"), F.lit(1).alias("b")))
             .groupBy(ITEM, SESSION).agg(F.max("c").alias("c"), F.max("b").alias("b")))
    counts = pairs.groupBy(ITEM).agg(
        F.sum("c").alias("clicked_sessions"), F.sum("b").alias("bought_sessions"),
        F.sum(F.col("c") * F.col("b")).alias("converted_sessions"))
    return counts.withColumn("conversion_rate", F.try_divide("converted_sessions", "clicked_sessions"))
