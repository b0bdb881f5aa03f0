"""The corpus pipeline as wired, and the reports, on small tables with odd rows."""

import os
import random

import pytest

import corpus_pipeline
from sessionlens.llm import reports

FIELDS = ("doc_id long, text string, lang string, source string, n_chars long, "
          "_spans string, was_empty string, spans int, id string, given_text string, dropped int")


def folder_of(spark, scratch, texts):
    """A folder of invented documents with columns whose names the operators use too, and their labels and benchmark."""
    rows = [(i, t, "en", "web", None if t is None else len(t), "s", "w", i % 3, "i", None, None) for i, t in texts]
    tables = {
        "documents": spark.createDataFrame(rows, FIELDS),
        "labels": spark.createDataFrame([(i, 1, 0) for i, _ in texts[::3]], "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([("b1", "what is the boiling point of pure water at the level of the sea")], "item_id string, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(os.path.join(scratch, f"{name}.parquet"))
    return scratch


def prose(rng, n=90):
    return " ".join("".join(rng.choices("aeioulnrst", k=rng.randint(3, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(6)
    clean = [prose(rng) for _ in range(40)]
    passage = prose(rng, 120)
    leak = " what is the boiling point of pure water at the level of the sea "
    return [*enumerate(clean), (100, clean[0]), (101, clean[1] + " x"), (102, prose(rng) + " " + passage + " " + prose(rng)),
            (103, prose(rng) + " " + passage), (104, prose(rng) + leak + prose(rng)), (105, "too short"), (106, None), (107, "")]


def test_planted_cases_go_and_clean_documents_stay(spark, scratch, texts):
    folder = folder_of(spark, scratch, texts)
    out = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(range(2, 40)) | {102, 103} <= set(out) and not {104, 105, 106, 107} & set(out)
    assert len({0, 100} & set(out)) == len({1, 101} & set(out)) == 1
    assert out[103].n_tokens < out[102].n_tokens / 2  # only its own part is left
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).schema.names == docs.schema.names


def test_pipeline_and_reports_of_no_documents(spark, scratch):
    folder = folder_of(spark, scratch, [(1, "x")])
    for name in ("documents", "labels"):
        table = spark.read.parquet(f"{folder}/{name}.parquet")
        table.limit(0).write.parquet(f"{folder}/none/{name}.parquet")
    spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(f"{folder}/none/benchmark.parquet")
    assert corpus_pipeline.run(spark, f"{folder}/none").count() == 0
    for report in (reports.common_lines, reports.text_quality, reports.near_duplicate_groups, reports.repeated_passages):
        assert report(spark, f"{folder}/none").count() == 0


def test_every_document_report_has_one_row_per_document(spark, scratch, texts):
    folder = folder_of(spark, scratch, texts)
    for report in (reports.benchmark_contamination, reports.near_duplicate_groups, reports.repeated_bytes, reports.text_language,
                   reports.text_toxicity, reports.text_probability, reports.token_round_trip, reports.text_quality, reports.common_lines):
        assert sorted(r.doc_id for r in report(spark, folder).select("doc_id").collect()) == sorted(i for i, _ in texts), report.__name__
