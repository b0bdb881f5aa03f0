"""Reports of the corpus operators over a folder of tables.

Each function takes a session and the folder that holds ``documents.parquet``
and the other tables, and covers the whole tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.llm import bpe, chunks, decontamination, language_id, language_model, lines, quality, simhash, suffixes, toxicity, url_filter
from sessionlens.llm.texts import stored
from sessionlens.session import ensure_checkpoint_dir
from sessionlens.sources.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
#: URL rules: a host with its subdomains, and what the path starts with.
ALLOWED_URLS = ["org/", "com/fr/"]
BLOCKED_URLS = ["example.org/es/", "example.org/en/1", "com/de/"]
#: Probability from which a text counts as toxic.
TOXIC_FROM = 0.3


def rank_path(folder: str | None = None) -> str:
    """The byte-level BPE rank file in ``folder``, by default in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words that also stand in benchmark items, and those items."""
    docs = read_table(spark, data_dir, "documents")
    found = decontamination.contamination(docs, read_table(spark, data_dir, "benchmark"), keep=["doc_id"])
    return found.select(
        "doc_id", F.col("n_words").cast("long"), decontamination.hit_words().cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"), F.transform("hits", lambda h: F.struct(h["start"], h["stop"])).alias("spans"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: SimHash fingerprint and smallest document of its near-duplicate group."""
    groups = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that earlier documents, or the same one, already hold: their bytes
    [start, stop) in the document and the documents with the first copies."""
    return chunks.repeated_passages(read_table(spark, data_dir, "documents"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: number of byte-level BPE tokens, and digests of the ids and of the text decoded from them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    ids = bpe.encode(docs, rank_path()).drop("text")
    return bpe.decode(ids, rank_path()).select(
        "doc_id", F.expr("cast(length(ids) div 4 as bigint)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: counts behind the quality rules, and whether the document is kept."""
    ensure_checkpoint_dir(spark)
    docs = read_table(spark, data_dir, "documents")
    measures = quality.measured(docs, keep=["doc_id", "lang"]).checkpoint()
    cutoffs = stored(quality.calibrate(measures, read_table(spark, data_dir, "labels")), "quality-cutoffs")
    return quality.judged(measures, cutoffs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def fold(parts: int) -> F.Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``parts``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def text_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: log10 probability under a language model that every seventh document is held out of."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scores = language_model.score(docs, docs.where(fold(7) != 2))
    return scores.select("doc_id", (fold(7) == 2).alias("held_out"), *scores.columns[1:])


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: host, path, the URL rule that fits, and whether the page is allowed or blocked."""
    return url_filter.judged(read_table(spark, data_dir, "pages"), ALLOWED_URLS, BLOCKED_URLS, keep=["page_id"])


def text_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the language that most of its words are in, by a model that every fourth document is held out of."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    found = language_id.identify(docs, language_id.learn(docs.where(fold(4) != 2)), keep=["doc_id"])
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score")


def text_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the probability that it is toxic, by a model that every fourth document is held out of."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.learn(docs.where(fold(4) != 2), read_table(spark, data_dir, "labels").where(fold(4) != 2))
    return toxicity.rated(docs, model, keep=["doc_id"]).select(
        "doc_id", (fold(4) == 2).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: bytes covered by 100-byte strings that also start earlier in the corpus, and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents")
    cut = suffixes.without_repeats(docs, suffixes.SuffixLevels(length=100).add(docs))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: lines, lines dropped because a later document holds them too, and a digest of the rest."""
    rest = lines.without_common_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return rest.select("doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))
