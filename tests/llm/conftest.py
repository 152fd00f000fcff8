"""Shared corpus fixtures for the training-data operator tests."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame

from marketlake.llm.corpus import read_corpus
from tests.llm.texts import EDGE_CASE_TEXTS, make_df


@pytest.fixture(scope="session")
def corpus(spark, sample) -> DataFrame:
    """Return the sample documents plus the edge-case texts, which are assigned negative IDs."""
    edge_cases_df = make_df(
        spark,
        "doc_id bigint, text string",
        ((-1 - i, text) for i, text in enumerate(EDGE_CASE_TEXTS)),
    )
    return read_corpus(spark, sample).select("doc_id", "text").union(edge_cases_df)
