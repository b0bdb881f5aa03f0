"""Session features kept current while clicks stream in.

Each micro-batch is merged into a :class:`~sessionlens.plans.feature_store.FeatureStore`:
the sessions it touches are recomputed from all their clicks, late ones
included, so no row is ever dropped for lateness and sessions that never
end are simply updated again.  Progress lives in the stream checkpoint and
the per-session state (clicks and features) in the store.  A micro-batch
replayed after a restart carries a batch id that the store has already
committed for this stream, and is skipped.  A stream is known by its checkpoint
folder, so a new stream into an old store loses nothing.  Once a store has many
parts, they are folded into one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..plans.feature_store import FeatureStore
from ..sources.store import last_batch

#: Parts of a store from which they are folded into one.
MOST_PARTS = 50


def merge_batches_into(store: FeatureStore, stream: str | None = None, most_parts: int = MOST_PARTS):
    def merge(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= last_batch(store.spark, store.root, stream):
            return
        store.merge(batch, batch_id, stream)
        if store.parts() >= most_parts:
            store.compact()
    return merge


def start_session_features(spark: SparkSession, source: str, schema, store_root: str,
                           checkpoint: str, max_files_per_trigger: int | None = None,
                           available_now: bool = True) -> StreamingQuery:
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    clicks = reader.load(source)
    store = FeatureStore(spark, store_root)
    writer = (clicks.writeStream.foreachBatch(merge_batches_into(store, checkpoint))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_features(spark: SparkSession, store_root: str) -> DataFrame:
    return FeatureStore(spark, store_root).features()
