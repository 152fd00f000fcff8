"""Tests for MinHash clustering against exact similarity, including candidate groups that span multiple blocks."""

from __future__ import annotations

import random

import numpy as np
import pytest

from marketlake.llm import similarity
from marketlake.llm.collisions import find_key_collisions
from marketlake.llm.components import find_connected_components
from marketlake.llm.minhash import MinHash
from marketlake.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from marketlake.session import stage
from tests.compare import collect_sorted_rows
from tests.llm.texts import (
    assert_matches_reference_query,
    collect_by_doc_id,
    documents,
    replace_random_words,
    make_df,
    generate_text,
)


def test_clusters_match_exact_reference(corpus):
    clusters = cluster_near_duplicates(corpus, MinHash(shingle_words=4))
    assert_matches_reference_query(clusters, "near_duplicate_documents", corpus)
    assert clusters.where("NOT kept").count() > 50


def test_threshold_is_exact_and_clustering_is_transitive(spark):
    words = [f"w{i}" for i in range(200)]
    # 100, 80, 64 and 51 five-word shingles: each count is 80% of the previous one, except the last (just under).
    clusters = cluster_near_duplicates(
        documents(spark, (" ".join(words[: n + 4]) for n in (100, 80, 64, 51)))
    )
    assert collect_sorted_rows(clusters) == [
        (0, 100, 0, True),
        (1, 80, 0, False),
        (2, 64, 0, False),
        (3, 51, 3, True),
    ]


def test_finds_all_matches_in_multi_block_groups(spark, monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK_TEXTS", 8)
    base = generate_text("family", 200)
    boilerplate = generate_text("boilerplate", 150)
    near_duplicates = [replace_random_words(base, seed, 1) for seed in range(100)]
    borderline = [replace_random_words(boilerplate, seed, 2) for seed in range(60)]
    templated = [f"{boilerplate} {generate_text(seed, 40)}" for seed in range(80)]
    templated_variants = [
        replace_random_words(text, "twin", 5) for text in templated[::4]
    ]
    texts = near_duplicates + borderline + templated + templated_variants + [base] * 50
    random.Random(0).shuffle(texts)
    docs = documents(spark, texts)
    assert_matches_reference_query(
        cluster_near_duplicates(docs, MinHash(shingle_words=4)),
        "near_duplicate_documents",
        docs,
    )


def test_matches_pairs_across_blocks_of_a_single_group(spark, monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK_TEXTS", 4)
    docs = documents(
        spark,
        (replace_random_words(generate_text(i % 20, 200), i, 1) for i in range(40)),
    ).withColumnRenamed("doc_id", "id")
    groups = docs.selectExpr("0L AS first", "id")
    clusters = similarity.cluster_similar_texts(groups, docs, MinHash())
    assert collect_sorted_rows(clusters) == [(i, i - 20) for i in range(20, 40)]


def test_scales_linearly_for_texts_sharing_only_a_template(spark, monkeypatch):
    tile_row_counts = []
    original_link_tiles = similarity._link_tiles

    def spy_link_tiles(tiles, *args):
        tile_row_counts.append(tiles.count())
        return original_link_tiles(tiles, *args)

    monkeypatch.setattr(similarity, "_link_tiles", spy_link_tiles)
    template = generate_text("template", 104)
    texts = [
        f"{template} {' '.join(f'own{i}x{j}' for j in range(14))}" for i in range(3000)
    ]
    clusters = cluster_near_duplicates(
        documents(spark, texts + [f"{text} more" for text in texts[:300]])
    )
    assert collect_sorted_rows(
        clusters.where("NOT kept"), "doc_id", "component_id"
    ) == [(3000 + i, i) for i in range(300)]
    assert tile_row_counts[0] < 2.5 * 3300 and tile_row_counts[1] < 6 * 3300


def test_finds_all_matches_at_unique_shingle_limit(spark, monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK_TEXTS", 40)
    # Each pair shares 80 shingles. Half of the pairs have 20 unshared shingles in total, the other half 21.
    unique_counts = [(n, total - n) for total in (20, 21) for n in range(21)] * 2
    texts = [
        " ".join([generate_text(i, 84), *(f"{side}{i}x{j}" for j in range(n))])
        for i, pair in enumerate(unique_counts)
        for side, n in zip("ab", pair)
    ]
    docs = documents(spark, texts).withColumnRenamed("doc_id", "id")
    clusters = similarity.cluster_similar_texts(
        docs.selectExpr("0L AS first", "id"), docs, MinHash()
    )
    assert collect_sorted_rows(clusters) == [
        (2 * i + 1, 2 * i) for i, pair in enumerate(unique_counts) if sum(pair) == 20
    ]


def test_tile_of_near_duplicates_yields_fewer_edges_than_members():
    texts = [
        replace_random_words(generate_text("family", 300), seed, 1).encode()
        for seed in range(200)
    ]
    assert similarity.merge_similar_clusters(range(200), texts, MinHash()) == {
        (i, 0) for i in range(1, 200)
    }


@pytest.mark.parametrize(
    ("n_hashes", "miss_rate", "most_missed"), [(256, 1e-5, 0), (64, 1e-3, 4)]
)
def test_pairs_at_threshold_share_a_band_and_pass_signature_check(
    n_hashes, miss_rate, most_missed
):
    minhash = MinHash(1, n_hashes=n_hashes, miss_rate=miss_rate)
    shingle_batches = [
        minhash.shingles(
            [
                " ".join(f"{pair}w{i}" for i in range(start, start + 45)).encode()
                for pair in range(3000)
            ]
        )
        for start in (0, 5)
    ]
    n_matching_hashes = np.equal(*map(minhash.signatures, shingle_batches)).sum(axis=1)
    has_band_collision = np.equal(
        *(
            minhash.band_keys(batch).values.reshape(3000, -1)
            for batch in shingle_batches
        )
    ).any(axis=1)
    assert n_matching_hashes.mean() / n_hashes == pytest.approx(0.8, abs=0.005)
    assert (
        np.count_nonzero(
            ~has_band_collision | (n_matching_hashes < minhash.least_agreement)
        )
        <= most_missed
    )


def test_handles_null_and_duplicate_ids(spark):
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    rows = [
        (None, text, "a"),
        (1, text, "b"),
        (1, text, "b"),
        (2, text, "c"),
        (3, None, "d"),
        (3, other_text, "e"),
    ]
    docs = make_df(spark, "doc_id bigint, text string, row string", rows)
    clusters = [
        (row.doc_id, row.component_id, row.kept)
        for row in collect_by_doc_id(cluster_near_duplicates(docs))
    ]
    assert clusters == [(1, 1, True), (2, 1, False), (3, 3, True), (None, None, True)]
    assert collect_sorted_rows(drop_near_duplicates(docs)) == [
        (1, text, "b"),
        (3, other_text, "e"),
        (None, text, "a"),
    ]


def test_key_collisions_map_each_id_to_min_id_per_key(spark):
    sketches = spark.range(0, 30_000, numPartitions=5).selectExpr("29999 - id AS id")
    sketches = stage(
        sketches.selectExpr("id", "array(-1L, id % 7000, id + 100000) AS keys")
    )
    expected = [(i, 0) for i in range(1, 30_000)] + [
        (i, i % 7000) for i in range(7000, 30_000)
    ]
    assert collect_sorted_rows(find_key_collisions(sketches)) == sorted(expected)


def test_connected_components_handle_chains_hubs_and_duplicate_edges(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((500, node) for node in range(200, 400)),
        (700, 701),
        (701, 700),
        (800, 800),
    ]
    expected = [
        *((node, 0) for node in range(1, 100)),
        *((node, 200) for node in [*range(201, 400), 500]),
        (701, 700),
    ]
    assert (
        collect_sorted_rows(
            find_connected_components(make_df(spark, "id bigint, root bigint", edges))
        )
        == expected
    )
