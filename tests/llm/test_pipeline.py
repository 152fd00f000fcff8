"""Test pipeline stages on targeted cases, and every stage and job on edge-case and empty tables."""

from __future__ import annotations

import inspect

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marketlake.llm import queries
from marketlake.llm.corpus import TABLE_SCHEMAS, read_corpus
from marketlake.session import stage
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    replace_random_words,
    make_df,
    generate_text,
)

JOBS = [
    job
    for _, job in inspect.getmembers(queries, inspect.isfunction)
    if job.__module__ == queries.__name__
]
CONFLICTING_COLUMNS = "id root row kept count keys doc cell rate copy topic n_tokens leaks spans measures unwanted a.b".split()


def edge_case_documents(spark):
    rows = [
        (i, text, None if i % 2 else "en", "web", None)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(50, generate_text(50, 90), "en", "web", 1)] * 2 + [
        (None, generate_text(51, 90), "en", "web", 1),
        (None,) * 5,
    ]
    return make_df(spark, TABLE_SCHEMAS["documents"], rows).withColumns(
        {name: F.lit("clash") for name in CONFLICTING_COLUMNS}
    )


def test_each_stage_filters_or_redacts_its_target_document(spark, sample):
    benchmark_text = read_corpus(spark, sample, "benchmark").first().text
    # The password is a dummy value.
    texts = [
        generate_text(0, 300),
        "too short",
        replace_random_words(generate_text(0, 300), 0, 2),
        f"{generate_text(3, 90)} {benchmark_text}",
        f"{generate_text(4, 90)} password=hunter22",
    ]
    docs = make_df(
        spark,
        TABLE_SCHEMAS["documents"],
        ((i, text, "en", "web", len(text)) for i, text in enumerate(texts)),
    )
    for (_, stage_fn), expected_ids in zip(
        corpus_pipeline.STAGES, ([0, 2, 3, 4], [0, 3, 4], [0, 4], [0, 4])
    ):
        input_dtypes, docs = docs.dtypes, stage(stage_fn(spark, docs, sample))
        assert (docs.dtypes, [row.doc_id for row in collect_by_doc_id(docs)]) == (
            input_dtypes,
            expected_ids,
        )
    expected_texts = [texts[0], f"{generate_text(4, 90)} password=<SECRET>"]
    assert [(row.text, row.n_chars) for row in collect_by_doc_id(docs)] == [
        (text, len(text)) for text in expected_texts
    ]


def test_full_pipeline_produces_clean_mixture(spark, sample):
    mixture_df = corpus_pipeline.run(spark, sample).where("copy = 1")
    assert (
        200 < mixture_df.count() == mixture_df.select("text").distinct().count() < 600
    )
    assert mixture_df.where("n_tokens < 50 OR text RLIKE '[0-9a-f]{24}'").isEmpty()
    assert mixture_df.join(
        queries.benchmark_leaks(spark, sample).where("contaminated"), "doc_id"
    ).isEmpty()


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_case_and_empty_input(spark, sample, name):
    stage_fn = dict(corpus_pipeline.STAGES)[name]
    docs = edge_case_documents(spark)
    result = stage(stage_fn(spark, docs, sample))
    assert set(docs.columns) == set(result.columns)
    assert {row.root for row in result.collect()} == {"clash"}
    assert stage_fn(spark, stage(docs.limit(0)), sample).count() == 0


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory) -> dict[str, str]:
    corpus_dirs = {
        kind: str(tmp_path_factory.mktemp(kind)) for kind in ("odd", "empty")
    }
    tables = {
        "documents": edge_case_documents(spark),
        "benchmark": make_df(
            spark,
            TABLE_SCHEMAS["benchmark"],
            [(None, generate_text(50, 30)), (1, None), (1, None), (2, "")],
        ),
        "labels": make_df(
            spark,
            TABLE_SCHEMAS["labels"],
            [(50, 1, 0), (50, 1, 0), (0, 1, None), (None, 0, 0), (3, None, None)],
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dirs['odd']}/{name}.parquet")
        df.limit(0).write.parquet(f"{corpus_dirs['empty']}/{name}.parquet")
    return corpus_dirs


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_reports_all_edge_case_documents_and_handles_empty_input(
    spark, folders, job
):
    expected_ids = {
        row.doc_id for row in edge_case_documents(spark).select("doc_id").collect()
    }
    assert {row.doc_id for row in job(spark, folders["odd"]).collect()} == expected_ids
    assert job(spark, folders["empty"]).collect() == []
