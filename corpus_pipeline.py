"""Build a training mixture from raw documents in five stages. Each stage's output is written to Parquet for the next.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables. All stages accept
empty input, nulls in any column and duplicate rows, and pass extra columns through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.corpus import read_corpus
from marketlake.llm.decontamination import to_completion_items, drop_contaminated
from marketlake.llm.mixing import (
    DEFAULT_MIXTURE_TARGETS,
    mixture,
    with_tokens_and_topic,
)
from marketlake.llm.near_duplicates import drop_near_duplicates
from marketlake.llm.quality_rules import drop_low_quality
from marketlake.llm.secret_scan import REDACTION_MARKER, redact_secrets
from marketlake.session import prepare, stage, new_scratch_path


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or incompressible. Null and empty texts count as too short."""
    prepare(spark)
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, with one row per id. Rows with a null id are kept."""
    prepare(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak an item from the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(
        docs, to_completion_items(read_corpus(spark, sf_dir, "benchmark"))
    )


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a redaction marker and update ``n_chars`` for texts containing one. Keeps all rows."""
    prepare(spark)
    n_chars = F.when(
        F.col("text").contains(REDACTION_MARKER), F.length("text")
    ).otherwise(F.col("n_chars"))
    return redact_secrets(docs).withColumn("n_chars", n_chars)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, rebalanced across sources, languages and topics, with one row per sampled copy.

    Sets the ``n_tokens``, ``topic``, ``rate`` and ``copy`` columns. Texts without words are never sampled.
    """
    prepare(spark)
    return mixture(with_tokens_and_topic(docs), DEFAULT_MIXTURE_TARGETS)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("secret_scan", remove_secrets),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing their outputs to the session's shared scratch directory."""
    docs = read_corpus(spark, sf_dir)
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), new_scratch_path(spark, name))
    return docs
