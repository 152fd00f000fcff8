"""Tests for block-max WAND against exhaustive scoring, and for leak detection on synthetic and sample documents."""

from __future__ import annotations

import math
import re

import numpy as np
import pytest

from marketlake.llm.bm25 import (
    FULL_SCORE,
    BlockMaxIndex,
    build_index,
    compute_posting_impacts,
)
from marketlake.llm.corpus import read_corpus
from marketlake.llm.decontamination import LeakRules, drop_contaminated, find_leaks
from marketlake.llm.queries import benchmark_leaks
from tests.compare import collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    replace_random_words,
    make_df,
    generate_text,
)

ITEMS_SCHEMA = "item_id bigint, question string, answer string"


@pytest.mark.parametrize("block_size", [1, 4, 64])
@pytest.mark.parametrize("threshold", [1, 150, 400, 10**6])
def test_search_matches_exhaustive_scoring(block_size, threshold):
    rng = np.random.default_rng(block_size)
    term_probs = 1 / np.arange(1, 121) ** 0.7
    impacts = (rng.random((300, 100)) < term_probs[:100]) * rng.geometric(
        0.03, (300, 100)
    )
    query_term_mask = rng.random((200, 120)) < term_probs
    entries, terms = np.nonzero(impacts)
    index = BlockMaxIndex(
        **build_index(terms, entries, impacts[entries, terms], block_size)
    )
    scores = query_term_mask[:, :100] @ impacts.T
    expected = [
        (query, entry, scores[query, entry])
        for query, entry in np.argwhere(scores >= threshold)
    ]
    queries, query_terms = np.tile(np.nonzero(query_term_mask), 2)
    assert sorted(index.search(queries, query_terms, threshold)) == expected


def test_impacts_are_normalized_bm25_scores(spark):
    postings = compute_posting_impacts(
        make_df(spark, "entry int, terms array<bigint>", [(0, [7, 7, 8]), (1, [8])])
    )
    length_norm = 1.2 * (0.25 + 0.75 * 3 / 2)
    rare_score = math.log(2) * 2 * 2.2 / (2 + length_norm)
    common_score = math.log(1.2) * 2.2 / (1 + length_norm)
    normalized_impacts = [
        impact / FULL_SCORE for *_, impact in collect_sorted_rows(postings)
    ]
    assert normalized_impacts == pytest.approx(
        [
            rare_score / (rare_score + common_score),
            common_score / (rare_score + common_score),
            1,
        ]
    )


def test_sample_leaks_match_substring_search(spark, sample):
    def normalize(text: str) -> str:
        return " " + " ".join(re.findall(r"[^\W_]+", text.casefold())) + " "

    items = [
        (row.item_id, normalize(row.text))
        for row in read_corpus(spark, sample, "benchmark").collect()
    ]
    texts = [
        normalize(row.text) for row in collect_by_doc_id(read_corpus(spark, sample))
    ]
    expected = [
        sorted(item_id for item_id, item in items if item in text) for text in texts
    ]
    assert [
        [leak.item_id for leak in row.leaks]
        for row in collect_by_doc_id(benchmark_leaks(spark, sample))
    ] == expected
    assert any(expected)


@pytest.mark.parametrize("shard_bytes", [2**20, 1500])
def test_verifies_leaks_by_question_and_answer_overlap(spark, shard_bytes):
    # Synthetic benchmark items.
    question = generate_text("question", 24)
    answer = "forty two"
    essay = generate_text("essay", 400)
    rows = [
        (1, question, answer),
        (1, question, answer),
        (2, generate_text("asked", 12), essay),
        (3, "too short", None),
        (None,) * 3,
    ]
    items = make_df(spark, ITEMS_SCHEMA, rows)
    cases = {
        f"{question}? {answer}.": [(1, 1.0, 1.0)],
        question.upper().replace(" ", ",\n“"): [(1, 1.0, 0.0)],
        " ".join(question.split()[:18]): [(1, 0.75, 0.0)],
        " ".join(question.split()[:6]) + f" {answer}": [],
        " ".join(sorted(question.split())): [],
        generate_text("asked", 12): [(2, 1.0, 0.0)],
        " ".join(essay.split()[100:200]): [(2, 0.0, 0.25)],
    }
    texts = [
        f"{'left ' * (57 + 11 * i)}{case} {'right ' * 200}"
        for i, case in enumerate(cases)
    ]
    docs = documents(spark, texts + EDGE_CASE_TEXTS[:9])
    rules = LeakRules(shard_bytes=shard_bytes)
    results = collect_by_doc_id(find_leaks(docs, items, rules))
    overlaps = [
        [
            (leak.item_id, leak.question_overlap, leak.answer_overlap)
            for leak in row.leaks
        ]
        for row in results
    ]
    assert overlaps == [*cases.values(), *[[]] * 9]
    clean_ids = [row.doc_id for row in results if not row.contaminated]
    assert [
        row.doc_id for row in collect_by_doc_id(drop_contaminated(docs, items, rules))
    ] == clean_ids


def test_detects_edited_item_at_any_offset_in_long_text(spark):
    item = generate_text("item", 60)
    texts = [
        f"{generate_text(offset, offset)} {replace_random_words(item, offset, 3)}"
        for offset in [*range(130), 100_000]
    ]
    assert all(
        row.contaminated
        for row in find_leaks(
            documents(spark, texts), make_df(spark, ITEMS_SCHEMA, [(0, item, "")])
        ).collect()
    )


@pytest.mark.parametrize("rows", [[], [(1, None, "")]])
def test_empty_benchmark_yields_no_leaks(spark, rows):
    result = find_leaks(
        documents(spark, [generate_text(1, 100)]), make_df(spark, ITEMS_SCHEMA, rows)
    )
    assert [tuple(row) for row in result.collect()] == [(0, False, [])]
