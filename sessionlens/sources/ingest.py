"""Parsing of raw headerless CSV log lines, with a quarantine for bad lines.

Input rows are ``(file_name, line_no, log, line)``.  One trailing carriage
return is dropped and empty lines are skipped.  Every other line either
parses into a typed row or goes to the quarantine with a reason; it never
does both, so valid + quarantined = read.  Validation is column
expressions only, so it runs inside whole-stage code generation.

Click and test lines: ``session_id,timestamp,item_id,category``.
Buy lines: ``session_id,timestamp,item_id,price,quantity``.
Ids are base-10 integers that fit 64 bits, price and quantity fit 32 bits,
timestamps read ``YYYY-MM-DDTHH:MM:SS.f`` with one to six fraction digits
and a literal ``Z``.  A click category of ``NA`` or empty is NULL; any
other text is kept exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.timefmt import parse_log_ts

_INT = r"\A[+-]?[0-9]+\z"


def _cleaned(lines: DataFrame) -> DataFrame:
    text = F.regexp_replace(F.col("line"), "\r\\z", "")
    return (lines.withColumn("text", text).where(F.col("text") != "")
            .withColumn("_fields", F.split(F.col("text"), ",", -1)))


def _field(i: int) -> Column:
    return F.get(F.col("_fields"), i)


def _try_long(i: int) -> Column:
    f = _field(i)
    return F.when(f.rlike(_INT), f.try_cast("bigint"))


def _try_int(i: int) -> Column:
    f = _field(i)
    return F.when(f.rlike(_INT), f.try_cast("int"))


@dataclass
class Parsed:
    """Result of parsing a set of lines."""

    valid: DataFrame
    quarantine: DataFrame


def _split(parsed: DataFrame, reason: Column, out_cols: list[Column]) -> Parsed:
    tagged = parsed.withColumn("reason", reason)
    valid = tagged.where(F.col("reason").isNull()).select(*out_cols)
    quarantine = tagged.where(F.col("reason").isNotNull()).select(
        "log", "file_name", "line_no", "text", "reason")
    return Parsed(valid, quarantine)


def parse_click_lines(lines: DataFrame, logs=("clicks", "test")) -> Parsed:
    """Typed clicks ``(log, file_name, line_no, session_id, ts, item_id, category)``."""
    df = _cleaned(lines.where(F.col("log").isin(*logs)))
    df = df.select("*", _try_long(0).alias("session_id"), parse_log_ts(_field(1)).alias("ts"),
                   _try_long(2).alias("item_id"), _field(3).alias("_cat"))
    n = F.size("_fields")
    reason = (F.when(n != 4, F.lit("expected 4 fields"))
              .when(_field(0) == "", F.lit("missing session_id"))
              .when(F.col("session_id").isNull(), F.lit("bad session_id"))
              .when(F.col("ts").isNull(), F.lit("bad timestamp"))
              .when(_field(2) == "", F.lit("missing item_id"))
              .when(F.col("item_id").isNull(), F.lit("bad item_id")))
    category = F.when(F.col("_cat").isin("NA", ""), F.lit(None).cast("string")).otherwise(F.col("_cat"))
    return _split(df, reason, [F.col("log"), F.col("file_name"), F.col("line_no"), F.col("session_id"),
                               F.col("ts"), F.col("item_id"), category.alias("category")])


def parse_buy_lines(lines: DataFrame) -> Parsed:
    """Typed buys ``(file_name, line_no, session_id, ts, item_id, price, quantity)``."""
    df = _cleaned(lines.where(F.col("log") == "buys"))
    df = df.select("*", _try_long(0).alias("session_id"), parse_log_ts(_field(1)).alias("ts"),
                   _try_long(2).alias("item_id"), _try_int(3).alias("price"),
                   _try_int(4).alias("quantity"))
    n = F.size("_fields")
    empty = F.exists("_fields", lambda f: f == "")
    reason = (F.when(n != 5, F.lit("expected 5 fields"))
              .when(empty, F.lit("empty field"))
              .when(F.col("session_id").isNull(), F.lit("bad session_id"))
              .when(F.col("ts").isNull(), F.lit("bad timestamp"))
              .when(F.col("item_id").isNull(), F.lit("bad item_id"))
              .when(F.col("price").isNull(), F.lit("bad price"))
              .when(F.col("quantity").isNull(), F.lit("bad quantity")))
    return _split(df, reason, [F.col(c) for c in ("file_name", "line_no", "session_id", "ts",
                                                  "item_id", "price", "quantity")])


def ingest_counts(lines: DataFrame, parsed: Parsed) -> DataFrame:
    """One row: non-empty ``lines``, valid and quarantined rows, each counted on its own,
    so that a lost line shows."""
    parts = {"read": _cleaned(lines), "valid": parsed.valid, "quarantined": parsed.quarantine}
    kinds = [df.select(F.lit(name).alias("kind")) for name, df in parts.items()]
    return kinds[0].unionByName(kinds[1]).unionByName(kinds[2]).agg(
        *[F.count_if(F.col("kind") == name).alias(name) for name in parts])


def write_ingest(parsed: Parsed, path: str) -> None:
    """Write typed rows to ``path/valid`` and bad lines to ``path/quarantine``."""
    parsed.valid.write.mode("errorifexists").parquet(f"{path}/valid")
    parsed.quarantine.write.mode("errorifexists").parquet(f"{path}/quarantine")

