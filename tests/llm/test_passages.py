"""Tests for passage deduplication on synthetic cases, and on the sample corpus against a brute-force window search."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from marketlake.llm.minhash import MinHash
from marketlake.llm.passages import remove_repeated_passages
from tests.llm.texts import (
    collect_by_doc_id,
    documents,
    replace_random_words,
    make_df,
    generate_text,
)


def test_removes_near_duplicate_paragraphs_and_keeps_first(spark):
    # Replacing every 33rd word leaves no shared run of 36 words, so only MinHash can match these paragraphs.
    words = [f"w{i}" for i in range(99)]
    variant = ["other" if i in (32, 65) else word for i, word in enumerate(words)]
    texts = [
        f"{generate_text(1, 60)}\n{' '.join(words)}",
        f"é😀\n{' '.join(variant)}\n{generate_text(2, 60)}",
        replace_random_words(" ".join(words), 1, 12),
    ]
    first, second, dissimilar = collect_by_doc_id(
        remove_repeated_passages(documents(spark, texts))
    )
    assert (first.text, first.has_repeats, dissimilar.text) == (
        texts[0],
        False,
        texts[2],
    )
    assert second.text == f"é😀\n\n{generate_text(2, 60)}"
    assert [tuple(span) for span in second.removed] == [(3, 3 + second.removed_chars)]
    assert second.first_seen_in == [0]


def test_removes_long_inline_passages_exactly_and_keeps_short_ones(spark):
    def embed_passages(seed: str, n_words: int) -> list[str]:
        contexts = (
            (generate_text(f"{seed}{i}", 30 + i), generate_text(f"{i}{seed}", 40))
            for i in range(60)
        )
        return [
            f"{left} l{i} {generate_text(seed * (i % 30 + 1), n_words)} r{i} {right}"
            for i, (left, right) in enumerate(contexts)
        ]

    results = collect_by_doc_id(
        remove_repeated_passages(
            documents(spark, embed_passages("long", 50) + embed_passages("short", 35))
        )
    )
    assert [row.first_seen_in for row in results] == [[]] * 30 + [
        [i] for i in range(30)
    ] + [[]] * 60
    assert all(f" l{row.doc_id}  r{row.doc_id} " in row.text for row in results[30:60])


def test_empties_duplicate_documents_and_handles_null_and_duplicate_ids(spark):
    text = "\n".join(generate_text(line, 10) for line in range(20))
    rows = [
        (None, text),
        (1, text),
        (1, text),
        (2, text.upper().replace("É", "é")),
        (3, None),
        (4, ""),
    ]
    results = collect_by_doc_id(
        remove_repeated_passages(make_df(spark, "doc_id bigint, text string", rows))
    )
    assert [(row.doc_id, row.text) for row in results] == [
        (1, text),
        (2, ""),
        (3, None),
        (4, ""),
        (None, text),
    ]


@pytest.fixture(scope="module")
def cut_corpus(corpus):
    return list(
        zip(
            (row.text or "" for row in collect_by_doc_id(corpus)),
            collect_by_doc_id(remove_repeated_passages(corpus)),
        )
    )


def test_removed_spans_are_within_brute_force_bounds(cut_corpus):
    minhash = MinHash()
    seen_hashes = set()
    paragraphs = []
    inverted_index = defaultdict(list)
    for text, result in cut_corpus:
        word_spans = [match.span() for match in re.finditer(r"[^ \t-\r]+", text)]
        words = text.encode().lower().split()
        removed_mask = [
            any(span.start <= start and end <= span.end for span in result.removed)
            for start, end in word_spans
        ]
        removable_mask = [False] * len(words)
        for length in (36, 50):
            for offset in range(len(words) - length + 1):
                window_hash = hash(tuple(words[offset : offset + length]))
                if window_hash in seen_hashes:
                    removable_mask[offset : offset + length] = [True] * length
                    assert (
                        length < 50 or sum(removed_mask[offset : offset + length]) >= 36
                    )
                seen_hashes.add(window_hash)
        offset = 0
        for line in text.encode().split(b"\n"):
            line_slice = slice(offset, offset := offset + len(line.split()))
            if line_slice.stop - line_slice.start >= 36:
                shingles = minhash.shingle_set(line)
                overlap_counts = Counter(
                    candidate
                    for shingle in shingles
                    for candidate in inverted_index[shingle]
                )
                if any(
                    minhash.are_similar(shingles, paragraphs[candidate])
                    for candidate in overlap_counts
                ):
                    assert all(removed_mask[line_slice])
                # A paragraph may also match an earlier one transitively, through a later paragraph.
                if 2 * max(overlap_counts.values(), default=0) > len(shingles):
                    removable_mask[line_slice] = [True] * len(
                        removable_mask[line_slice]
                    )
                for shingle in shingles:
                    inverted_index[shingle].append(len(paragraphs))
                paragraphs.append(shingles)
        assert all(
            is_removable
            for is_removed, is_removable in zip(removed_mask, removable_mask)
            if is_removed
        )


def test_output_equals_original_text_without_removed_spans(cut_corpus):
    assert 100 < sum(result.has_repeats for _, result in cut_corpus) < 400
    for text, result in cut_corpus:
        assert len(text) - result.removed_chars == len(result.text or "")
        for span in reversed(result.removed):
            text = text[: span.start] + text[span.end :]
        assert text == (result.text or "")
