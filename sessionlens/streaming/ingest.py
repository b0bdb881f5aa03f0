"""Continuous ingest of raw click log files.

Files of raw lines (``file_name, line_no, log, line``) are picked up as
they arrive.  Each micro-batch is parsed with the batch ingest rules; typed
clicks and quarantined lines go to two file sinks, each with its own
checkpoint, so every line is written exactly once however often the job
is stopped and restarted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..sources import ingest

LINE_SCHEMA = "file_name string, line_no bigint, log string, line string"


def click_line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
                      fmt: str = "parquet") -> DataFrame:
    reader = spark.readStream.schema(LINE_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source)


def start_click_ingest(spark: SparkSession, source: str, out: str, checkpoint: str,
                       max_files_per_trigger: int | None = None,
                       available_now: bool = True, processing_time: str | None = None
                       ) -> list[StreamingQuery]:
    """Start the two sink queries: ``out/clicks`` (typed) and ``out/quarantine``."""
    lines = click_line_stream(spark, source, max_files_per_trigger)
    parsed = ingest.parse_click_lines(lines, logs=("clicks",))
    queries = []
    for name, df in (("clicks", parsed.valid.drop("log")), ("quarantine", parsed.quarantine)):
        writer = (df.writeStream.format("parquet").outputMode("append")
                  .option("path", f"{out}/{name}")
                  .option("checkpointLocation", f"{checkpoint}/{name}"))
        writer = writer.trigger(availableNow=True) if available_now else \
            writer.trigger(processingTime=processing_time or "10 seconds")
        queries.append(writer.start())
    return queries


def read_ingested(spark: SparkSession, out: str, name: str = "clicks") -> DataFrame:
    """What the file sink committed so far (its metadata log hides partial files)."""
    return spark.read.parquet(f"{out}/{name}")
