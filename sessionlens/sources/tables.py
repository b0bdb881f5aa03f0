"""Readers of the Parquet tables that hold the logs.

Each reader takes the folder that holds ``<name>.parquet`` and returns a
lazy DataFrame; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def click_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training clicks: session_id, ts, item_id, category, line_no."""
    return read_table(spark, data_dir, "click_log")


def buy_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase lines: session_id, ts, item_id, price, quantity, line_no."""
    return read_table(spark, data_dir, "buy_log")


def test_click_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks of unseen sessions to score; same columns as the click log."""
    return read_table(spark, data_dir, "test_click_log")


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of headerless CSV log files: file_name, line_no, log, line."""
    return read_table(spark, data_dir, "log_lines")


def session_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out scores of earlier model runs: run_id, session_id, score, prediction."""
    return read_table(spark, data_dir, "session_scores")
