"""Tests for raking weights against a NumPy reference implementation, and for the sampled mixture."""

from __future__ import annotations

import numpy as np
import pytest

from marketlake.llm.mixing import (
    sample_mixture,
    mixture,
    fit_raking_weights,
    with_tokens_and_topic,
)
from tests.compare import collect_sorted_rows
from tests.llm.texts import EDGE_CASE_TEXTS, collect_by_doc_id, documents, make_df

PROFILES_SCHEMA = "doc_id bigint, source string, lang string, n_tokens bigint"


def test_weights_match_reference_and_sample_meets_targets(spark):
    docs = spark.range(60_000).selectExpr(
        "id AS doc_id",
        "least(id % 5, 2) AS source",
        "int(id % 5 + id % 7 > 4) AS lang",
        "id % 3 AS topic",
        "id % 90 AS n_tokens",
    )
    targets = {
        "source": {"0": 5, "1": 3, "2": 2},
        "lang": {"0": 1, "1": 1},
        "topic": 0.0,
    }
    target_marginals = [
        np.array([0.5, 0.3, 0.2]),
        np.array([0.5, 0.5]),
        np.full(3, 1 / 3),
    ]
    tokens, weights = np.zeros((2, 3, 2, 3))
    for cell, n_tokens, weight in fit_raking_weights(
        docs, targets, tolerance=1e-3
    ).collect():
        tokens[tuple(map(int, cell))], weights[tuple(map(int, cell))] = n_tokens, weight
    shares = tokens / tokens.sum()
    for axis in [0, 1, 2] * 200:
        other_axes = tuple({0, 1, 2} - {axis})
        shares *= np.expand_dims(target_marginals[axis], other_axes) / shares.sum(
            other_axes, keepdims=True
        )
    assert weights * tokens / tokens.sum() == pytest.approx(shares, abs=1e-3)

    sampled = mixture(docs, targets, token_share=0.4).toPandas()
    assert sampled.n_tokens.sum() == pytest.approx(0.4 * tokens.sum(), rel=0.02)
    for column, marginal in zip(targets, target_marginals):
        assert (
            sampled.groupby(column).n_tokens.sum() / sampled.n_tokens.sum()
        ).to_numpy() == pytest.approx(marginal, abs=0.01)
    assert sampled["copy"].max() == np.ceil(sampled.rate.max()) > 1


def test_weights_are_unchanged_when_cells_exceed_task_row_limit(spark, monkeypatch):
    docs = make_df(
        spark,
        PROFILES_SCHEMA,
        [
            (1, "a", "en", 50),
            (2, "a", None, 40),
            (3, None, "en", 30),
            (4, None, None, 20),
        ],
    )
    targets = {"source": {"a": 1, None: 2}, "lang": 0.5}
    single_task_weights = {
        tuple(row.cell): row.weight
        for row in fit_raking_weights(docs, targets).collect()
    }
    monkeypatch.setattr("marketlake.llm.mixing.NARROW_ROWS_PER_TASK", 1)
    assert {
        tuple(row.cell): row.weight
        for row in fit_raking_weights(docs, targets).collect()
    } == pytest.approx(single_task_weights, rel=1e-12)


def test_handles_nulls_unlisted_values_and_duplicate_rows(spark):
    rows = [
        (1, "a", None, 30),
        (1, "a", None, 30),
        (2, None, None, 10),
        (3, "b", None, 10),
        (4, "a", None, None),
        (None, "a", None, 0),
    ]
    sampled = sample_mixture(
        make_df(spark, PROFILES_SCHEMA, rows),
        {"source": {"a": 3, None: 1, "absent": 4}, "lang": 1.0},
        token_share=1,
    )
    assert collect_sorted_rows(sampled, "doc_id", "round(rate, 9)", "n_copies") == [
        (1, 1, 1),
        (1, 1, 1),
        (2, 2, 2),
        (3, 0, 0),
        (4, 0, 0),
        (None, 0, 0),
    ]


def test_infeasible_targets_warn_and_prioritize_first_column(spark):
    docs = make_df(spark, PROFILES_SCHEMA, [(1, "a", "en", 50), (2, "b", "fr", 50)])
    with pytest.warns(UserWarning, match="cannot all be met"):
        cells = fit_raking_weights(
            docs, {"source": {"a": 4, "b": 1}, "lang": {"en": 1, "fr": 1}}
        )
    assert sorted(row.weight for row in cells.collect()) == pytest.approx([0.4, 1.6])


def test_token_counts_and_topics_use_no_python_udfs(spark):
    profiles = with_tokens_and_topic(documents(spark, EDGE_CASE_TEXTS))
    assert [row.n_tokens for row in collect_by_doc_id(profiles)] == [
        len((text or "").encode().split()) for text in EDGE_CASE_TEXTS
    ]
    plan = (
        mixture(profiles, {"topic": 0.5})
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not any(node in plan for node in ("EvalPython", "InPandas", "InArrow"))
