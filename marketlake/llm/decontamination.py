"""Benchmark decontamination: detect training documents that leak test items.

Benchmark items are indexed with BM25, using word bigrams as terms. Each document is split into overlapping passages,
and each passage is run as a query that retrieves all items above a score threshold. Candidates are then verified by
measuring how much of their question and answer appears in the document. Matching ignores case, punctuation and
whitespace.
"""

from __future__ import annotations

import math
import re
import string
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.batches import per_text
from marketlake.llm.bm25 import (
    FULL_SCORE,
    BlockMaxIndex,
    build_index,
    compute_posting_impacts,
)
from marketlake.llm.words import hash_words
from marketlake.session import spread, stage

# Measured in terms. Passages are two strides long, so an index entry of up to one stride always fits within a passage.
PASSAGE_STRIDE = 64

_ASCII_PUNCTUATION_TABLE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_NON_ASCII_PUNCTUATION_PATTERN = re.compile(r"[^\x00-\x7f\w]")
_LEAKS_SCHEMA = "array<struct<item_id bigint, bm25 double, question_overlap double, answer_overlap double>>"


@dataclass(frozen=True)
class LeakRules:
    """Thresholds that determine whether a document leaks a benchmark item.

    An item is a candidate if a passage scores at least ``min_score`` against one of its chunks, relative to that
    chunk's score against itself. An item's word is matched if it is part of a ``run_words``-gram found in the
    document. A shorter question or answer must appear in full. The item is leaked if either condition holds:

    - At least ``min_overlap`` of the question or of the whole item is matched, and the matches cover at least
      ``min_words`` words or the whole item.
    - At least ``ample_words`` words are matched.

    Items with ``run_words`` words or fewer are ignored because they are too likely to match by chance.

    Each index shard holds up to roughly ``shard_bytes`` of items and requires one pass over the corpus.
    """

    min_score: float = 0.35
    run_words: int = 4
    min_overlap: float = 0.5
    min_words: int = 8
    ample_words: int = 50
    shard_bytes: int = 8 * 2**20


def to_completion_items(benchmark: DataFrame) -> DataFrame:
    """Split items ``(item_id, text)`` into completion tasks, using the last quarter of the words as the answer."""
    words = F.regexp_extract_all("text", F.lit(r"\S+"), 0)
    items = benchmark.select("item_id", words.alias("words")).withColumn(
        "n_asked", F.ceil(F.size("words") * 0.75)
    )
    return items.selectExpr(
        "item_id",
        "array_join(slice(words, 1, n_asked), ' ') AS question",
        "array_join(slice(words, n_asked + 1, size(words)), ' ') AS answer",
    )


def find_leaks(
    docs: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Flag each row ``(doc_id, text)`` as ``contaminated`` if it leaks any item ``(item_id, question, answer)``.

    ``leaks`` lists each leaked item with its best passage score and the fractions of its question and answer found
    in the document. A fraction is null if that part is empty.

    Null texts, questions and answers are treated as empty, and items are deduplicated. Each document row is
    evaluated independently on its text, regardless of its id or any duplicates. Other columns are ignored.
    """
    results = spread(docs.select("doc_id", "text")).withColumn(
        "leaks", F.array().cast(_LEAKS_SCHEMA)
    )
    for shard, leaks in enumerate(_find_leaks_by_shard(items, rules)):
        results = (stage(results) if shard else results).withColumn(
            "leaks", F.concat("leaks", leaks)
        )
    return results.selectExpr(
        "doc_id", "size(leaks) > 0 AS contaminated", "sort_array(leaks) AS leaks"
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop the rows that :func:`find_leaks` would flag, keeping all columns. The documents are not shuffled."""
    for shard, leaks in enumerate(_find_leaks_by_shard(items, rules)):
        docs = (stage(docs) if shard else docs).where(F.size(leaks) == 0)
    return docs


def tokenize_words(text: bytes) -> list[bytes]:
    """Split text into case-folded words, treating punctuation as whitespace."""
    if not text.isascii():
        normalized = unicodedata.normalize(
            "NFKC", text.decode(errors="replace")
        ).casefold()
        text = _NON_ASCII_PUNCTUATION_PATTERN.sub(" ", normalized).encode()
    return text.lower().translate(_ASCII_PUNCTUATION_TABLE).split()


def _split_into_chunks(texts: list[bytes], run_words: int) -> list[list[np.ndarray]]:
    """Split each text's terms into evenly sized chunks that fit within a passage."""
    terms = hash_words([tokenize_words(text) for text in texts]).ngrams(2)
    return [
        (
            np.array_split(text_terms, math.ceil(len(text_terms) / PASSAGE_STRIDE))
            if len(text_terms) >= run_words
            else []
        )
        for text_terms in np.split(terms.values.view(np.int64), terms.bounds[1:])[:-1]
    ]


def _find_leaks_by_shard(items: DataFrame, rules: LeakRules) -> Iterator[Column]:
    """Yield one column per index shard listing the leaks in ``text``. Term weights come from the full benchmark."""
    items = (
        items.select(F.col("item_id").cast("bigint"), "question", "answer")
        .fillna("")
        .distinct()
    )
    items = stage(items.withColumn("item", F.monotonically_increasing_id()))
    chunk_text = partial(
        per_text,
        compute=partial(_split_into_chunks, run_words=rules.run_words),
        returns="array<array<bigint>>",
    )
    # Also index the question on its own so that a long answer does not dilute its score.
    chunks = F.array_union(
        chunk_text("question"), chunk_text(F.concat_ws(" ", "question", "answer"))
    )
    entries = items.select("item", F.posexplode(chunks).alias("piece", "terms"))
    postings = compute_posting_impacts(
        entries.select(F.struct("item", "piece").alias("entry"), "terms")
    )

    n_bytes = (
        items.agg(F.sum(F.octet_length(F.concat("question", "answer")) + 16)).first()[0]
        or 0
    )
    n_shards = math.ceil(n_bytes / rules.shard_bytes)
    for shard in range(n_shards):
        in_shard = F.pmod(F.xxhash64("item"), n_shards) == shard
        shard_postings = (
            postings.select("entry.*", "term", "impact").where(in_shard).toArrow()
        )
        broadcast_shard = items.sparkSession.sparkContext.broadcast(
            _build_shard(shard_postings, items.where(in_shard).toArrow())
        )
        yield per_text(
            "text",
            partial(_search_shard, shard=broadcast_shard, rules=rules),
            _LEAKS_SCHEMA,
        )


def _build_shard(postings: pa.Table, items: pa.Table) -> tuple[dict, np.ndarray, dict]:
    """Return a shard's index arrays, its entry-to-item mapping and its item rows by key."""
    item_keys, chunk_ids, terms, impacts = (
        column.to_numpy() for column in postings.columns
    )
    entries, entry_ids = np.unique(
        np.column_stack([item_keys, chunk_ids]), axis=0, return_inverse=True
    )
    items_by_key = {row["item"]: row for row in items.to_pylist()}
    return (
        build_index(terms.view(np.uint64), entry_ids.ravel(), impacts),
        entries[:, 0],
        items_by_key,
    )


def _search_shard(
    texts: list[bytes], shard: Broadcast, rules: LeakRules
) -> list[list[dict]]:
    index_arrays, entry_to_item, items = shard.value
    words = [tokenize_words(text) for text in texts]
    terms = hash_words(words).ngrams(2)
    n_passages = terms.sizes // PASSAGE_STRIDE + 1
    passage_to_text = np.repeat(np.arange(len(texts)), n_passages)
    # Passages overlap: each term belongs to the passage starting in its stride and to the previous one.
    stride_index = terms.positions() // PASSAGE_STRIDE
    term_to_passage = (
        np.repeat(n_passages.cumsum() - n_passages, terms.sizes) + stride_index
    )
    passage_ids = np.concatenate(
        [term_to_passage, term_to_passage[stride_index > 0] - 1]
    )
    passage_terms = np.concatenate([terms.values, terms.values[stride_index > 0]])

    candidates: list[dict[int, int]] = [{} for _ in texts]
    threshold = max(math.ceil(rules.min_score * FULL_SCORE), 1)
    for query, entry, score in BlockMaxIndex(**index_arrays).search(
        passage_ids, passage_terms, threshold
    ):
        best_scores, item = candidates[passage_to_text[query]], entry_to_item[entry]
        best_scores[item] = max(score, best_scores.get(item, 0))
    return [
        (
            list(_verify_candidates(doc_words, best_scores, items, rules))
            if best_scores
            else []
        )
        for doc_words, best_scores in zip(words, candidates)
    ]


def _iter_ngrams(words: list[bytes], length: int) -> Iterator[tuple[bytes, ...]]:
    return zip(*(words[offset:] for offset in range(length)))


def _verify_candidates(
    words: list[bytes], scores: dict[int, int], items: dict, rules: LeakRules
) -> Iterator[dict]:
    get_doc_ngrams = cache(lambda length: set(_iter_ngrams(words, length)))

    def count_matched_words(item_words: list[bytes]) -> int:
        length = min(rules.run_words, len(item_words))
        match_starts = (
            i
            for i, ngram in enumerate(_iter_ngrams(item_words, length))
            if ngram in get_doc_ngrams(length)
        )
        return len(
            {start + offset for start in match_starts for offset in range(length)}
        )

    for item, score in scores.items():
        question, answer = (
            tokenize_words(items[item][field].encode())
            for field in ("question", "answer")
        )
        n_question_matched = count_matched_words(question)
        n_answer_matched = count_matched_words(answer)
        n_matched = n_question_matched + n_answer_matched
        n_words = len(question) + len(answer)
        overlap = max(n_question_matched / max(len(question), 1), n_matched / n_words)
        n_required = (
            min(rules.min_words, n_words)
            if overlap >= rules.min_overlap
            else rules.ample_words
        )
        if n_matched >= n_required:
            yield {
                "item_id": items[item]["item_id"],
                "bm25": round(score / FULL_SCORE, 6),
                "question_overlap": (
                    n_question_matched / len(question) if question else None
                ),
                "answer_overlap": n_answer_matched / len(answer) if answer else None,
            }
