"""Readers and writers of headerless CSV click and buy logs.

The logs' timestamps read ``2014-04-07T17:13:46.713Z``: zone-less, with a
literal ``Z`` and a required fraction.  They are read as text and parsed
with :func:`sessionlens.functions.timefmt.parse_log_ts`, which no session
time zone can shift; a missing or malformed key field fails the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import buy_line, click_line
from ..functions.timefmt import parse_log_ts
from ..operators.ranges import group_running
from ..schemas import BUY_SCHEMA, CLICK_SCHEMA

NULL_TEXT = "NA"


def _text_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType() if f.name == "ts" else f.dataType)
                         for f in schema.fields])


def read_records(spark: SparkSession, path) -> DataFrame:
    """One row (``record``) per CSV record, quoted line breaks included.

    A line belongs to the record of the line before if an odd number of quotes
    stands before it in the file.  Quotes are counted per line and added up across
    the file's ranges, so many tasks read one file.  Quotes may stand only in quoted fields, doubled.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), "value",
        ((F.length("value") - F.length(F.translate("value", '"', ""))) % 2).alias("odd"))
    lines = group_running(lines, ["file"], ["block", "place"], sums={"toggles": F.col("odd")})
    broken = (F.col("odd") == 1) | (F.col("toggles") % 2 == 1)
    parts = F.array_sort(F.collect_list(F.struct("block", "place", "value")))
    joined = lines.where(broken).groupBy("file", F.expr("(toggles + 1) div 2")).agg(
        F.array_join(F.transform(parts, lambda part: part["value"]), "\n").alias("record"))
    records = lines.where(~broken).select(F.col("value").alias("record")).unionByName(joined.select("record"))
    return records.select(F.rtrim("record", F.lit("\r")).alias("record")).where(F.trim("record") != "")


def read_event_log(spark: SparkSession, path, schema: T.StructType,
                   keys=("session_id", "ts", "item_id"), multi_line: bool = False) -> DataFrame:
    """Scan a headerless CSV log with a fixed schema.

    ``NA`` and the empty field are NULL; other text (``NULL``, ``NaN``) is
    kept.  A NULL or unparsable key field raises when the row is read.
    ``multi_line`` is for files whose quoted text may hold line breaks; it
    costs a shuffle of the log.
    """
    text = _text_schema(schema)
    options = {"header": False, "nullValue": NULL_TEXT, "mode": "FAILFAST", "quote": '"', "escape": '"',
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    if multi_line:
        fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in text.fields)
        parsed = F.from_csv("record", fields, {**options, "multiLine": True})
        raw = read_records(spark, path).select(parsed.alias("row")).select("row.*")
    else:
        raw = spark.read.schema(text).options(**options).csv(path)
    bad_ts = F.col("ts").isNotNull() & parse_log_ts("ts").isNull()
    parsed = raw.withColumn("ts", F.when(bad_ts, F.raise_error(F.lit("malformed timestamp in log")))
                            .otherwise(parse_log_ts("ts")))
    return parsed.select(*[
        (F.coalesce(F.col(c), F.raise_error(F.lit(f"missing or malformed {c} in log"))).alias(c)
         if c in keys else F.col(c)) for c in parsed.columns])


def read_clicks(spark: SparkSession, path, multi_line: bool = False) -> DataFrame:
    return read_event_log(spark, path, CLICK_SCHEMA, multi_line=multi_line)


def read_buys(spark: SparkSession, path) -> DataFrame:
    return read_event_log(spark, path, BUY_SCHEMA)


def write_clicks(clicks: DataFrame, path: str) -> None:
    """Headerless click CSV, nulls as ``NA``, six fraction digits and ``Z``."""
    clicks.select(click_line().alias("line")).write.mode("errorifexists").text(path)


def write_buys(buys: DataFrame, path: str) -> None:
    """Headerless buy CSV in the buy log's text format."""
    buys.select(buy_line().alias("line")).write.mode("errorifexists").text(path)


CLICK_NAMES = ("session_id", "ts", "item_id", "category")


def read_inferred(spark: SparkSession, path, names=CLICK_NAMES) -> DataFrame:
    """Read a headerless log with column types inferred from its content,
    the timestamp kept as text.

    Inference is one pass over the files; the read then uses the inferred
    types with ``ts`` declared a string.
    """
    inferred = (spark.read.options(header=False, inferSchema=True, nullValue=NULL_TEXT)
                .csv(path).schema)
    fields = []
    for i, f in enumerate(inferred.fields):
        name = names[i] if i < len(names) else f"_c{i}"
        dtype = T.StringType() if name == "ts" else f.dataType
        fields.append(T.StructField(name, dtype))
    return (spark.read.schema(T.StructType(fields))
            .options(header=False, nullValue=NULL_TEXT, mode="PERMISSIVE").csv(path))
