"""Bought-or-not labels kept current while clicks and buys stream in.

Both streams are reduced to ``(session_id, clicked, bought)`` flags and
merged by a streaming aggregation of ``max`` per session, whose state
store remembers a buy whose session has not clicked yet.  In update mode
each micro-batch emits the sessions whose flags changed, and
``foreachBatch`` commits just those rows as a new part of the label table,
so a batch costs what it changed, not the size of the table.  Readers take
the ``max`` of each session's flags over all committed parts; ``max``
never decreases, so a label never goes back from 1 to 0.  A replayed batch, whose
id is already committed for this stream, is skipped; a stream is known by its
checkpoint folder.  Once a table has many parts, they are folded into one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..schemas import SESSION
from ..sources import store

FLAGS_SCHEMA = "session_id bigint, clicked boolean, bought boolean"
TAG = "labels"
BASE_TAG = "labels-base"
#: Parts of a label table from which they are folded into one.
MOST_PARTS = 50


def _flags(df: DataFrame, clicked: bool) -> DataFrame:
    return df.select(SESSION, F.lit(clicked).alias("clicked"), F.lit(not clicked).alias("bought"))


def upsert_flags(root: str, stream: str | None = None, most_parts: int = MOST_PARTS):
    def upsert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id <= store.last_batch(spark, root, stream):
            return
        store.write_version(batch.select(SESSION, "clicked", "bought"), root, SESSION,
                            batch=batch_id, tag=TAG, stream=stream)
        if len(_parts(spark, root)) >= most_parts:
            compact_labels(spark, root)
    return upsert


def start_session_labels(spark: SparkSession, click_source: str, buy_source: str, click_schema,
                         buy_schema, root: str, checkpoint: str,
                         max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    def stream(path, schema):
        r = spark.readStream.schema(schema).format("parquet")
        if max_files_per_trigger:
            r = r.option("maxFilesPerTrigger", max_files_per_trigger)
        return r.load(path)

    flags = _flags(stream(click_source, click_schema), True).unionByName(
        _flags(stream(buy_source, buy_schema), False))
    state = flags.groupBy(SESSION).agg(F.max("clicked").alias("clicked"), F.max("bought").alias("bought"))
    writer = (state.writeStream.outputMode("update").foreachBatch(upsert_flags(root, checkpoint))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _parts(spark: SparkSession, root: str) -> list[str]:
    records = store.committed_records(spark, root, (TAG, BASE_TAG))
    start = max((i for i, r in enumerate(records) if r["tag"] == BASE_TAG), default=0)
    return [f"{root}/versions/{r['version']}" for r in records[start:]]


def current_flags(spark: SparkSession, root: str) -> DataFrame:
    """Each session's flags: the ``max`` over the newest base and later parts."""
    parts = _parts(spark, root)
    if not parts:
        return spark.createDataFrame([], FLAGS_SCHEMA)
    return (spark.read.parquet(*parts).groupBy(SESSION)
            .agg(F.max("clicked").alias("clicked"), F.max("bought").alias("bought")))


def compact_labels(spark: SparkSession, root: str) -> None:
    """Fold the label table's parts into one base version; later reads start there.

    Earlier parts stay on disk, and their commits still tell replayed batches.
    """
    if not _parts(spark, root):
        return
    store.write_version(current_flags(spark, root), root, SESSION, tag=BASE_TAG)


def current_labels(spark: SparkSession, root: str) -> DataFrame:
    """Labels of sessions with a click: 1 if they bought, else 0."""
    flags = current_flags(spark, root)
    return flags.where("clicked").select(SESSION, F.col("bought").cast("int").alias("label"))
