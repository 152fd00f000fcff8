"""Test context-tree weighting (CTW) scores against an exact recursive implementation, and word scores against SQL."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from marketlake.llm import scoring
from marketlake.llm.scoring import score_documents
from tests.llm.texts import (
    assert_matches_reference_query,
    collect_by_doc_id,
    documents,
    make_df,
    generate_text,
)


def bits_with_context(text: str, depth: int):
    """Yield ``(prefix, context, bit)`` for each bit of the text and its end marker.

    The prefix is the earlier bits of the same byte; the context is the previous ``depth`` bytes, most recent first.
    """
    data = b"\xff" * depth + text.encode().lower() + b"\xff"
    for offset in range(depth, len(data)):
        bits = f"{data[offset]:08b}"
        yield from (
            (bits[:i], data[offset - depth : offset][::-1], int(bit))
            for i, bit in enumerate(bits)
        )


def weighted_probability(observations: list[tuple[bytes, int]]) -> Fraction:
    kt_estimate = Fraction(1)
    counts = [0, 0]
    children = defaultdict(list)
    for context, bit in observations:
        kt_estimate *= Fraction(2 * counts[bit] + 1, 2 * sum(counts) + 2)
        counts[bit] += 1
        if context:
            children[context[0]].append((context[1:], bit))
    return (
        (kt_estimate + math.prod(map(weighted_probability, children.values()))) / 2
        if children
        else kt_estimate
    )


@pytest.mark.parametrize(("depth", "broadcast_keys"), [(0, 1000), (2, 10), (6, 0)])
def test_scores_match_reference_ctw_implementation(
    spark, monkeypatch, depth, broadcast_keys
):
    monkeypatch.setattr(scoring, "BROADCAST_KEYS", broadcast_keys)
    training = ["abab abAB abc", "É abc cab", "", "aaaaaaaaaaaa"]
    held_out = ["ab cab", "😀z"]
    trees = defaultdict(list)
    for text in training:
        for prefix, context, bit in bits_with_context(text, depth):
            trees[prefix].append((context, bit))

    def reference_score(text: str) -> float:
        return sum(
            math.log10(
                weighted_probability([*trees[prefix], (context, bit)])
                / weighted_probability(trees[prefix])
            )
            for prefix, context, bit in bits_with_context(text, depth)
        )

    scored_df = score_documents(
        documents(spark, training + held_out), F.col("doc_id") >= len(training), depth
    )
    assert [row.score for row in collect_by_doc_id(scored_df)] == pytest.approx(
        list(map(reference_score, training + held_out)), rel=1e-7
    )


def test_word_scores_match_reference_query(corpus, monkeypatch):
    monkeypatch.setattr(scoring, "BROADCAST_KEYS", 2000)
    monkeypatch.setattr(scoring, "_TALLY_KEYS", 1000)
    assert_matches_reference_query(
        score_documents(corpus), "word_frequency_scores", corpus
    )


def test_held_out_prose_has_lower_bits_per_byte_than_shuffled_text(spark):
    held_out = generate_text("unseen", 300)
    texts = [
        held_out,
        "".join(random.Random(0).sample(held_out, len(held_out))),
        *(generate_text(seed, 500) for seed in range(40)),
    ]
    natural, shuffled, *_ = collect_by_doc_id(
        score_documents(documents(spark, texts), F.col("doc_id") < 2)
    )
    assert natural.bits_per_byte < 2.2 and shuffled.bits_per_byte > 6


def test_untrained_model_scores_eight_bits_per_byte(spark):
    scored_df = score_documents(
        make_df(
            spark,
            "doc_id bigint, text string",
            [(None, "a b"), (None, "a b"), (None, None)],
        )
    )
    results = sorted(
        (row.held_out, row.n_tokens, row.n_known, round(row.bits_per_byte, 6))
        for row in scored_df.collect()
    )
    assert results == [(True, 1, 0, 8), (True, 3, 0, 8), (True, 3, 0, 8)]
