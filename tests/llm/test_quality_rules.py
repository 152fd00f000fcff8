"""Test quality rules: counts against reference SQL, and threshold bands on synthetic junk and labelled documents."""

from __future__ import annotations

import base64
import random
from pydoc_data.topics import topics

from marketlake.llm.corpus import read_corpus
from marketlake.llm.quality_rules import QualityRules, assess_quality, drop_low_quality
from marketlake.llm.queries import quality_verdicts
from tests.llm.texts import (
    assert_matches_reference_query,
    collect_by_doc_id,
    documents,
    generate_text,
)

# Synthetic junk: a log with no repeated word trigrams, and base64-encoded random bytes.
LOG_TEXT = "\n".join(
    f"2024-03-01T00:00:{i:05d} /var/lib/service/requests/item-{i:05d}.json"
    for i in range(150)
)
BASE64_TEXT = base64.encodebytes(random.Random(0).randbytes(6000)).decode()


def test_counts_match_reference_query(corpus):
    assert_matches_reference_query(
        assess_quality(corpus), "word_and_repeat_counts", corpus
    )


def test_each_rule_reports_its_rejection_reason(spark):
    cases = {
        generate_text(1, 49): "too_short",
        generate_text(1, 50): None,
        generate_text(2, 40) + " " + generate_text(2, 40): "repeated_words",
        LOG_TEXT: "repetitive",
        BASE64_TEXT: "incompressible",
        LOG_TEXT + BASE64_TEXT: "odd_chunks",
        generate_text(3, 3000) + BASE64_TEXT[:2000]: None,
        generate_text(4, 200_000): None,
    }
    docs = documents(spark, cases)
    results = collect_by_doc_id(assess_quality(docs))
    assert [(row.reason, row.kept) for row in results] == [
        (reason, reason is None) for reason in cases.values()
    ]
    assert [row.doc_id for row in collect_by_doc_id(drop_low_quality(docs))] == [
        1,
        6,
        7,
    ]


def test_latin_and_cyrillic_prose_passes_at_all_lengths(spark):
    english = " ".join(topics["objects"].split() + topics["execmodel"].split())
    cyrillic = english.lower().translate(
        {ord("a") + i: ord("а") + i for i in range(26)}
    )
    texts = [
        text[:length]
        for text in (english, cyrillic)
        for length in (400, 1000, 3000, 8000, 16_000)
    ]
    assert [
        row.reason for row in collect_by_doc_id(assess_quality(documents(spark, texts)))
    ] == [None] * 10


def test_bands_alone_keep_good_documents_and_reject_repeated_words(spark, large_sample):
    labels_df = read_corpus(spark, large_sample, "labels")
    bands_only = QualityRules(min_words=50, max_repeat_percent=100)
    assessed_df = assess_quality(read_corpus(spark, large_sample), bands_only)
    labelled_df = assessed_df.where("NOT base_failed").join(labels_df, "doc_id")
    assert (
        labelled_df.where("quality = 1").selectExpr("avg(int(kept))").first()[0] > 0.998
    )
    assert (
        labelled_df.where("quality = 0 AND n_repeat_words > 0.8 * n_words")
        .selectExpr("avg(int(kept))")
        .first()[0]
        < 0.05
    )


def test_bands_reject_labelled_junk_and_keep_good_documents(spark, large_sample):
    assessed_df = quality_verdicts(spark, large_sample).where("NOT base_failed")
    labelled_df = assessed_df.join(read_corpus(spark, large_sample, "labels"), "doc_id")
    keep_rates = dict(
        labelled_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rates[1] > 0.998
    assert keep_rates[0] < 0.05


def test_rejects_symbol_padding_but_allows_occasional_markup(spark):
    words = generate_text("padding", 150).split()
    marked_up = " ".join(
        f"**{word}**" if i % 20 == 0 else word for i, word in enumerate(words)
    )
    texts = [
        " | ".join(words),
        "$$$ ".join(words),
        f"## {marked_up}",
        " ".join(words),
        "***",
        None,
    ]
    menu, spam, article, plain, only_symbols, null = collect_by_doc_id(
        assess_quality(documents(spark, texts))
    )
    assert min(menu.padding_share, spam.padding_share) > 0.2 and not (
        menu.kept or spam.kept
    )
    assert article.kept and plain.kept
    assert plain.padding_share == null.padding_share == 0
    assert only_symbols.reason == "too_short"
