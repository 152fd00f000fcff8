"""Tests for importance resampling: accuracy on held-out labels and the sampling distribution."""

from __future__ import annotations

import numpy as np
import pytest

from marketlake.llm.corpus import read_corpus
from marketlake.llm.importance import fit_log_ratios, resample
from marketlake.llm.words import hash_lowercase_words
from tests.llm.texts import EDGE_CASE_TEXTS, collect_by_doc_id, documents


def test_selection_agrees_with_held_out_labels(spark, large_sample):
    docs = read_corpus(spark, large_sample)
    labels = read_corpus(spark, large_sample, "labels")
    train_labels = labels.where("doc_id % 2 = 0")
    held_out_labels = labels.where("doc_id % 2 = 1")
    log_ratios = fit_log_ratios(
        docs.join(train_labels.where("quality = 1"), "doc_id", "left_semi"), docs
    )
    k = round(train_labels.selectExpr("avg(quality)").first()[0] * docs.count())
    resampled = resample(docs, log_ratios, k)
    assert (
        resampled.join(held_out_labels, "doc_id")
        .selectExpr("avg(int(int(selected) = quality))")
        .first()[0]
        > 0.96
    )
    assert resampled.where("selected").count() == k
    assert sorted(row.rank for row in resampled.collect()) == list(
        range(1, docs.count() + 1)
    )


def test_samples_documents_in_proportion_to_weight(spark):
    log_ratios = np.zeros(1024)
    log_ratios[hash_lowercase_words([b"heavy"]).values[0] % 1024] = np.log(3)
    docs = documents(spark, ["heavy", "light"] * 20_000)
    resampled = resample(docs, log_ratios, 1000)
    assert resampled.where("selected AND doc_id % 2 = 0").count() == pytest.approx(
        750, abs=50
    )
    assert collect_by_doc_id(
        resample(docs.repartition(3), log_ratios, 1000)
    ) == collect_by_doc_id(resampled)
    assert collect_by_doc_id(
        resample(docs, log_ratios, 1000, seed="other")
    ) != collect_by_doc_id(resampled)


def test_blank_texts_are_never_selected_and_empty_target_gives_uniform_weights(spark):
    docs = documents(spark, EDGE_CASE_TEXTS)
    results = collect_by_doc_id(
        resample(docs, fit_log_ratios(docs.limit(0), docs), 100)
    )
    assert [row.selected for row in results] == [
        bool(text and text.strip()) for text in EDGE_CASE_TEXTS
    ]
    assert [row.log_weight or 0 for row in results] == pytest.approx(
        [0] * len(EDGE_CASE_TEXTS), abs=1e-6
    )
