"""Prepares a document corpus for language-model training.

The stages run in order.  Each takes (spark, docs, data_dir) and returns the
documents that go on, in the columns they came with; the last returns token ids.
``run`` writes each stage's documents as Parquet below the shared checkpoint
folder and reads them again, so that a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.llm import bpe, chunks, decontamination, quality, simhash
from sessionlens.llm.reports import rank_path
from sessionlens.llm.texts import put_back, set_aside
from sessionlens.session import work_dir
from sessionlens.sources.tables import read_table


def reject_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop what the quality rules reject, with cutoffs calibrated on the labelled documents."""
    return quality.accepted(docs, read_table(spark, data_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.one_per_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; drop documents that consisted of them."""
    own, given = set_aside(docs)
    own = own.withColumn("was_empty", F.coalesce(F.length(given["text"]), F.lit(0)) == 0)
    cut = chunks.without_repeats(own, id=given["doc_id"], text=given["text"])
    rest = put_back(cut.where(F.col("was_empty") | (F.length(given["text"]) > 0)), given)
    return rest.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return decontamination.decontaminated(docs, read_table(spark, data_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids (little-endian unsigned 32-bit integers) of each document, instead of its text."""
    return bpe.encode(docs, rank_path()).drop("text", "n_chars").withColumn("n_tokens", F.expr("length(ids) div 4"))


STAGES = [
    ("quality rules", reject_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the whole ``documents`` table through all stages."""
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = work_dir(spark, f"corpus-stage-{number}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
