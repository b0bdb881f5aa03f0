"""Connected components of a distributed link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.session import ensure_checkpoint_dir


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Each linked node with the smallest node that it can reach.

    Returns (node, component).  Rounds of large-star and small-star steps turn
    every component into a star around its smallest node, in a number of rounds
    that grows with the logarithm of the longest chain.  A node's links are
    reduced to their minimum before the shuffle, so hubs stay cheap, and each
    round's links are checkpointed.  Nulls and self-links link nothing.
    """
    ensure_checkpoint_dir(links.sparkSession)
    pairs = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct().checkpoint()
    seen = None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return (pairs.select(F.col("u").alias("node"), F.col("v").alias("component"))
                    .union(pairs.select("v", "v")).distinct())
        seen = state
        both = pairs.union(pairs.select("v", "u"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u")
        pairs = (small.select("u", F.col("m").alias("v"))
                 .union(small.where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v")))
                 .distinct().checkpoint())
