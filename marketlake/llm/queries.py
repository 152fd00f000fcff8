"""Predefined corpus jobs that read the ``documents``, ``benchmark`` and ``labels`` tables from a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.corpus import read_corpus
from marketlake.llm.decontamination import to_completion_items, find_leaks
from marketlake.llm.importance import fit_log_ratios, resample
from marketlake.llm.minhash import MinHash
from marketlake.llm.mixing import (
    DEFAULT_MIXTURE_TARGETS,
    sample_mixture,
    with_tokens_and_topic,
)
from marketlake.llm.near_duplicates import cluster_near_duplicates
from marketlake.llm.passages import remove_repeated_passages
from marketlake.llm.quality_rules import assess_quality
from marketlake.llm.scoring import score_documents
from marketlake.llm.secret_scan import NOVEL_KIND, SECRET_PATTERNS, find_secrets
from marketlake.operators.lookup import LookupTable
from marketlake.session import stage


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Report which benchmark items each document leaks."""
    return find_leaks(
        read_corpus(spark, folder),
        to_completion_items(read_corpus(spark, folder, "benchmark")),
    )


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count and locate the secrets in each document without exposing their values.

    ``spans`` lists the full matches as ``kind:start:end``, so the span of an assignment starts at the variable name.
    ``base_sha256`` is the digest of that list, restricted to the fixed patterns.
    """
    kinds = F.lit([*(kind for kind, *_ in SECRET_PATTERNS), NOVEL_KIND])

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def to_sortable_entry(span: Column) -> Column:
        text = F.concat_ws(":", span.kind, span.match_start, span.end)
        return F.struct(
            span.match_start, F.array_position(kinds, span.kind), text.alias("text")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(spans, to_sortable_entry))["text"], ","
        )

    return find_secrets(read_corpus(spark, folder)).select(
        "doc_id",
        *(count_spans(kind) for kind, *_ in SECRET_PATTERNS),
        F.sha2(
            format_spans(F.filter("spans", lambda span: span["kind"] != NOVEL_KIND)),
            256,
        ).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        count_spans(NOVEL_KIND),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a byte-level context-tree model trained on 90% of the corpus."""
    return score_documents(read_corpus(spark, folder))


def quality_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """Importance-resample documents resembling those labelled good, sizing the sample by the positive label rate."""
    docs = read_corpus(spark, folder)
    labels = read_corpus(spark, folder, "labels")
    positive_ids = LookupTable(labels.where("quality = 1").select("doc_id"))
    positive_rate = labels.agg(F.avg("quality")).first()[0] or 0.0
    log_ratios = fit_log_ratios(
        docs.join(positive_ids.side, "doc_id", "left_semi"), docs
    )
    return resample(docs, log_ratios, k=round(positive_rate * docs.count()))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents at a Jaccard threshold of 0.8 on four-word shingles, and keep one per cluster."""
    return cluster_near_duplicates(read_corpus(spark, folder), MinHash(shingle_words=4))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Assess each document's quality by word count, repetition and compression ratio."""
    return assess_quality(read_corpus(spark, folder))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a sampling rate and copy count that balance sources, languages and topics."""
    profiles = with_tokens_and_topic(read_corpus(spark, folder)).select(
        "doc_id", *DEFAULT_MIXTURE_TARGETS, "n_tokens"
    )
    return sample_mixture(stage(profiles), DEFAULT_MIXTURE_TARGETS)


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from each document the passages that occur earlier in the corpus."""
    return remove_repeated_passages(read_corpus(spark, folder))
