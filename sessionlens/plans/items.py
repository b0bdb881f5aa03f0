"""Which of its clicked items a buying session buys.

A candidate is an item that a buying session clicked.  A random forest over
click features of the item, and of its place in the session, gives the
probability that the session buys it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.encoding import encode
from ..operators.features import item_features
from ..operators.sampling import train_validation_split
from ..schemas import ITEM, SEQ, SESSION, TS
from ..session import ensure_checkpoint_dir

ITEM_INPUTS = ("f3", "f6", "f7", "click_share", "session_items", "is_first", "is_last")


def item_inputs(clicks: DataFrame) -> DataFrame:
    """Per session and item: f3, f6 and f7, the item's share of the session's clicks,
    the session's items, and whether its first and its last click are on the item."""
    click = F.struct(TS, SEQ)
    ends = clicks.groupBy(SESSION, ITEM).agg(F.min(click).alias("first"), F.max(click).alias("last"), F.count(F.lit(1)).alias("n"))
    sessions = ends.groupBy(SESSION).agg(F.min("first").alias("_first"), F.max("last").alias("_last"),
                                         F.sum("n").alias("_clicks"), F.count(F.lit(1)).alias("session_items"))
    return item_features(clicks).join(ends, [SESSION, ITEM]).join(sessions, SESSION).select(
        SESSION, ITEM, "f3", "f6", "f7", (F.col("f3") / F.col("_clicks")).alias("click_share"), "session_items",
        (F.col("first") == F.col("_first")).cast("int").alias("is_first"),
        (F.col("last") == F.col("_last")).cast("int").alias("is_last"))


def candidates(clicks: DataFrame, buys: DataFrame) -> DataFrame:
    """The items that buying sessions clicked, with ``bought`` = 1 where they bought them."""
    own = clicks.join(buys.select(SESSION).distinct(), SESSION, "left_semi")
    bought = buys.select(SESSION, ITEM, F.lit(1).alias("bought")).distinct()
    return item_inputs(own).join(bought, [SESSION, ITEM], "left").fillna(0, ["bought"])


def _encoded(table: DataFrame) -> DataFrame:
    return table.withColumns({c: encode(c) for c in ITEM_INPUTS})


def fit_item_model(table: DataFrame, trees: int = 40, depth: int = 8, seed: int = 7) -> PipelineModel:
    forest = RandomForestClassifier(featuresCol="inputs", labelCol="bought", numTrees=trees, maxDepth=depth,
                                    minInstancesPerNode=10, seed=seed)
    return Pipeline(stages=[VectorAssembler(inputCols=list(ITEM_INPUTS), outputCol="inputs"), forest]).fit(_encoded(table))


def item_probabilities(model: PipelineModel, table: DataFrame) -> DataFrame:
    """Add ``item_probability``: that the session, if it buys, buys the item."""
    return model.transform(_encoded(table)).select(
        *[c for c in table.columns if c not in ITEM_INPUTS], vector_to_array("probability")[1].alias("item_probability"))


def with_baskets(scored: DataFrame) -> DataFrame:
    """Add ``chosen``: whether the item is in the basket that its session would buy.

    A basket has the items of at least even probability, and the session's most probable
    one in any case (ties: the lowest id).
    """
    best = scored.groupBy(SESSION).agg(F.min(F.struct((-F.col("item_probability")).alias("p"), ITEM)).alias("_best"))
    return scored.join(best, SESSION).withColumn(
        "chosen", (F.col("item_probability") >= 0.5) | (F.col(ITEM) == F.col(f"_best.{ITEM}"))).drop("_best")


def basket_metrics(scored: DataFrame, buys: DataFrame) -> tuple[float, float]:
    """Precision and recall of the baskets of buying sessions, over all their bought items, clicked or not."""
    bought = buys.select(SESSION, ITEM).distinct().join(scored.select(SESSION).distinct(), SESSION, "left_semi").count()
    chosen, hits = with_baskets(scored).agg(F.count_if("chosen"), F.count_if(F.col("chosen") & (F.col("bought") == 1))).first()
    return hits / max(1, chosen), hits / max(1, bought)


def item_purchase_report(clicks: DataFrame, buys: DataFrame) -> DataFrame:
    """Fit on four fifths of the buying sessions; precision and recall of the
    predicted items for each of the others."""
    ensure_checkpoint_dir(clicks.sparkSession)
    table = candidates(clicks, buys).checkpoint()
    split = table.join(train_validation_split(table), SESSION)
    model = fit_item_model(split.where("split = 'train'"))
    predicted = F.col("item_probability") >= 0.5
    found = item_probabilities(model, split.where("split = 'validation'")).groupBy(SESSION).agg(
        F.count(F.lit(1)).alias("clicked_items"), F.count_if(predicted).alias("predicted_items"),
        F.count_if(predicted & (F.col("bought") == 1)).alias("hits"))
    bought = buys.select(SESSION, ITEM).distinct().groupBy(SESSION).agg(F.count(F.lit(1)).alias("bought_items"))
    return found.join(bought, SESSION).select(
        SESSION, "clicked_items", "predicted_items", "bought_items", "hits",
        F.coalesce(F.try_divide("hits", "predicted_items"), F.lit(0.0)).alias("precision"),
        (F.col("hits") / F.col("bought_items")).alias("recall"))
