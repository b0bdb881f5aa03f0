"""A keyed table store with atomic, append-only commits.

A store is a folder.  Every write puts a complete copy of the table in a
new folder ``versions/<id>`` and only then appends a commit record to
``commits/``.  Readers take the newest commit.  A write that fails or is
cut short leaves a version without a commit, which readers never see, so
"the write completed" is exactly "a commit exists".  Nothing is deleted
or overwritten: a later write replaces an earlier one by committing after
it.  Superseded versions stay on disk until an operator prunes them.

Commits can carry a stream's name and ``batch`` number, so that a streaming job
can tell which of its micro-batches are already in the table and skip them on
replay.  Each stream counts its own batches.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..schemas import SESSION

COMMIT_SCHEMA = "seq long, version string, batch long, tag string, stream string"


def _latest(spark: SparkSession, root: str, tag: str | None = None):
    try:
        commits = spark.read.schema(COMMIT_SCHEMA).json(f"{root}/commits")
    except AnalysisException:
        return None
    if tag is not None:
        commits = commits.where(F.col("tag") == tag)
    rows = commits.orderBy(F.col("seq").desc(), F.col("version").desc()).limit(1).collect()
    return rows[0] if rows else None


def latest_version(spark: SparkSession, root: str, tag: str | None = None) -> str | None:
    """Folder of the newest committed version, or None if nothing was committed."""
    row = _latest(spark, root, tag)
    return f"{root}/versions/{row['version']}" if row else None


def commit(spark: SparkSession, root: str, version: str, batch: int | None = None,
           tag: str | None = None, stream: str | None = None) -> None:
    record = [(time.time_ns(), version, batch, tag, stream)]
    (spark.createDataFrame(record, COMMIT_SCHEMA).coalesce(1)
     .write.mode("append").json(f"{root}/commits"))


def write_version(df: DataFrame, root: str, key: str | None = SESSION,
                  batch: int | None = None, tag: str | None = None, stream: str | None = None) -> str:
    """Write ``df`` as a new version, clustered and sorted by ``key``, then commit it."""
    version = uuid.uuid4().hex
    out = df
    if key:
        # Rebalancing splits large partitions, so a task's share doesn't grow with the table.
        out = df.hint("rebalance", key).sortWithinPartitions(key)
    out.write.mode("errorifexists").parquet(f"{root}/versions/{version}")
    commit(df.sparkSession, root, version, batch, tag, stream)
    return f"{root}/versions/{version}"


def read_latest(spark: SparkSession, root: str, tag: str | None = None) -> DataFrame | None:
    path = latest_version(spark, root, tag)
    return spark.read.parquet(path) if path else None


def store_table(df: DataFrame, root: str, key: str = SESSION) -> DataFrame:
    """Write ``df`` to the store and return what is read back from it."""
    path = write_version(df, root, key)
    return df.sparkSession.read.parquet(path)


def new_version_path(root: str) -> tuple[str, str]:
    """A fresh version id and its folder, for writers that fill it themselves."""
    version = uuid.uuid4().hex
    return version, f"{root}/versions/{version}"


def committed_records(spark: SparkSession, root: str, tags: tuple[str, ...]) -> list:
    """Commit records with one of ``tags``, oldest first."""
    try:
        commits = spark.read.schema(COMMIT_SCHEMA).json(f"{root}/commits")
    except AnalysisException:
        return []
    return (commits.where(F.col("tag").isin(*tags)).distinct()
            .orderBy("seq", "version").collect())


def last_batch(spark: SparkSession, root: str, stream: str | None = None) -> int:
    """Number of the last micro-batch of ``stream`` that is in the table, or -1."""
    try:
        commits = spark.read.schema(COMMIT_SCHEMA).json(f"{root}/commits")
    except AnalysisException:
        return -1
    return commits.where(F.col("stream").eqNullSafe(F.lit(stream))).agg(F.coalesce(F.max("batch"), F.lit(-1))).first()[0]


def fingerprint(df: DataFrame) -> str:
    """A key of a table's rows, whatever their order: equal rows give equal keys."""
    names = sorted(df.columns)
    total = F.sum(F.xxhash64(*names).cast("decimal(38,0)"))
    rows, content = df.agg(F.count(F.lit(1)), total).first()
    return f"{rows}-{content or 0}-{'-'.join(names)}"
