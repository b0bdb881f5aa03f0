"""Session features kept in a store: reuse, recompute, and merge later clicks.

``load_or_compute_features`` returns stored features when a completed
write was made from the same clicks, and otherwise computes, stores and returns them.

``FeatureStore`` keeps session features together with the clicks needed
to recompute them.  Merging a batch of clicks recomputes only the
sessions the batch touches, from their stored and new clicks, and commits
the batch's new clicks and the recomputed sessions' features as one
version.  Clicks are stored in slices by a hash of their session, and a merge
reads only the slices that the batch touches.  Readers take each session's features from its newest version.  A
batch merged twice adds nothing the second time, because clicks already
stored (same ``line_no``) are left out.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.features import session_features
from ..operators.ordering import dealt
from ..schemas import ITEM, SEQ, SESSION, SESSION_FEATURE_SCHEMA, TS
from ..sources import store

FEATURES_TAG = "session_features"
MERGE_TAG = "merge"
EMPTY_TAG = "empty merge"
BASE_TAG = "base"


def load_or_compute_features(clicks: DataFrame, root: str, refresh: bool = False) -> DataFrame:
    """Session features of ``clicks``: stored ones if a completed write was made from
    the same rows (and not ``refresh``), else computed, stored, and read back."""
    spark = clicks.sparkSession
    tag = f"{FEATURES_TAG}-{hashlib.sha1(store.fingerprint(clicks).encode()).hexdigest()[:16]}"
    if not refresh:
        path = store.latest_version(spark, root, tag)
        if path is not None:
            return spark.read.parquet(path)
    path = store.write_version(session_features(clicks), root, SESSION, tag=tag)
    return spark.read.parquet(path)


class FeatureStore:
    """Session features plus the clicks behind them, under one folder."""

    def __init__(self, spark: SparkSession, root: str, slices: int = 64):
        """``slices`` has to stay the same for the life of a store."""
        self.spark = spark
        self.root = root
        self.slices = slices

    def _versions(self) -> list[str]:
        """Versions to read: the newest compacted base, then every merge after it."""
        records = store.committed_records(self.spark, self.root, (MERGE_TAG, BASE_TAG))
        start = max((i for i, r in enumerate(records) if r["tag"] == BASE_TAG), default=0)
        return [f"{self.root}/versions/{r['version']}" for r in records[start:]]

    def _sliced_clicks(self) -> DataFrame | None:
        parts = [self.spark.read.parquet(f"{v}/clicks") for v in self._versions()]
        return reduce(DataFrame.unionByName, parts) if parts else None

    def clicks(self, slices: list[int] | None = None) -> DataFrame | None:
        """All stored clicks, or those of some slices."""
        stored = self._sliced_clicks()
        if stored is None:
            return None
        return (stored if slices is None else stored.where(F.col("slice").isin(slices))).drop("slice")

    def _write_clicks(self, clicks: DataFrame, path: str) -> None:
        # Rebalancing makes few files per slice and still splits that of a hot session.
        (clicks.withColumn("slice", self._slice()).hint("rebalance", "slice")
         .write.mode("errorifexists").partitionBy("slice").parquet(f"{path}/clicks"))

    def _slice(self) -> Column:
        return F.pmod(F.xxhash64(SESSION), F.lit(self.slices)).cast("int")

    def features(self) -> DataFrame:
        """Each session's features from the newest version that holds it."""
        versions = self._versions()
        if not versions:
            return self.spark.createDataFrame([], SESSION_FEATURE_SCHEMA)
        parts = None
        for i, v in enumerate(versions):
            part = self.spark.read.parquet(f"{v}/features").withColumn("_part", F.lit(i))
            parts = part if parts is None else parts.unionByName(part)
        names = [c for c in SESSION_FEATURE_SCHEMA.fieldNames() if c != SESSION]
        newest = F.max_by(F.struct(*names), F.col("_part")).alias("_f")
        return dealt(parts, parts.count(), SESSION).groupBy(SESSION).agg(newest).select(SESSION, *[F.col(f"_f.{c}").alias(c) for c in names])

    def compact(self) -> None:
        """Fold every part into one base version (all clicks, newest features);
        later reads start from it.  Earlier parts stay on disk untouched."""
        clicks, features = self.clicks(), self.features()
        if clicks is None:
            return
        version, path = store.new_version_path(self.root)
        self._write_clicks(clicks, path)
        (features.hint("rebalance", SESSION).sortWithinPartitions(SESSION)
         .write.mode("errorifexists").parquet(f"{path}/features"))
        store.commit(self.spark, self.root, version, tag=BASE_TAG)

    def parts(self) -> int:
        """How many versions readers have to combine."""
        return len(self._versions())

    def merge(self, batch: DataFrame, batch_id: int | None = None, stream: str | None = None) -> None:
        """Merge a batch of clicks: touched sessions are recomputed from all
        their clicks, untouched ones kept, new ones inserted."""
        new, rows, stored = batch, 0, self._sliced_clicks()
        if stored is not None:
            # One pass over the batch tells its size, its slices and the line numbers that they span.
            spans = batch.groupBy(self._slice().alias("slice")).agg(
                F.count(F.lit(1)).alias("rows"), F.min(SEQ).alias("first"), F.max(SEQ).alias("last")).collect()
            stored = stored.where(F.col("slice").isin([r["slice"] for r in spans])).drop("slice")
            # Both joins are dealt out by the rows that they read, however many a batch has.
            rows = stored.count() + sum(r["rows"] for r in spans)
            # Logs arrive in file order, so mostly no stored click is among the batch's line numbers:
            # then the scan skips the stored files by their statistics, and the batch needs no join.
            lines = [n for r in spans for n in (r["first"], r["last"]) if n is not None]
            near = stored.where(F.col(SEQ).between(min(lines, default=None), max(lines, default=None))).select(SEQ)
            if not near.isEmpty():
                new = batch.join(dealt(near, rows, SEQ), SEQ, "left_anti").select(*batch.columns)
        version, path = store.new_version_path(self.root)
        self._write_clicks(new, path)
        new = self.spark.read.schema(new.schema).parquet(f"{path}/clicks").select(*batch.columns)
        if new.isEmpty():
            store.commit(self.spark, self.root, version, batch_id, EMPTY_TAG, stream)
            return
        names = [SESSION, ITEM, TS, SEQ]
        clicks, earlier = new.select(names), None
        if stored is not None:
            # Features take several passes over their clicks; the join for the stored ones runs once.
            touched = dealt(new.select(SESSION), rows, SESSION).distinct()
            earlier = stored.select(names).join(touched, SESSION, "left_semi").persist(StorageLevel.DISK_ONLY)
            clicks = earlier.unionByName(clicks)
        try:
            (session_features(clicks).hint("rebalance", SESSION).sortWithinPartitions(SESSION)
             .write.mode("errorifexists").parquet(f"{path}/features"))
        finally:
            if earlier is not None:
                earlier.unpersist()
        store.commit(self.spark, self.root, version, batch_id, MERGE_TAG, stream)
