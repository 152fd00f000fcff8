"""Cluster similar texts from MinHash band collisions, without materializing pairs or capping bucket sizes.

1. Buckets with the same smallest member are merged into one *group*, so texts that collide in many bands are compared
   once.
2. Exact duplicates are linked by digest, and only the one with the smallest id is processed further.
3. The first pass assigns each text to only two of its groups, which are split into *blocks* of bounded size. A task
   compares the signatures in a block, verifies matches on the full shingle sets, and skips pairs it has already
   connected. This merges even a very large cluster of near-duplicates at linear cost.
4. Groups that now lie within one cluster are resolved. In the remaining large groups, members with too many private
   shingles to be similar to another cluster are pruned. This empties oversized buckets caused only by boilerplate.
5. Members that could still link two clusters are compared one *tile* (a pair of blocks) at a time. Every colliding
   pair is therefore compared, known to be connected, or proven dissimilar.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketlake.llm.collisions import find_key_collisions
from marketlake.llm.components import find_connected_components
from marketlake.llm.corpus import checkpoint_iteration
from marketlake.llm.minhash import MinHash
from marketlake.llm.private_shingles import estimate_private_shares
from marketlake.llm.words import TokenHashes
from marketlake.operators.lookup import LookupTable
from marketlake.session import stage, staged

# Approximate block capacity in texts and in bytes, whichever is reached first.
BLOCK_TEXTS, BLOCK_BYTES = 256, 2**20
# The first pass only needs to connect texts, not to be exhaustive, so it fills blocks to this fraction of capacity.
_INITIAL_FILL_FACTOR = 1 / 4
# In the first pass, 1 in N members is also assigned to a second block, which connects a cluster across blocks.
_CROSS_GROUP_SAMPLE_RATE = 8
# Tolerance that keeps rounding errors from excluding a pair exactly at the threshold.
_EPSILON = 1e-9


def find_candidate_groups(sketches: DataFrame) -> DataFrame:
    """Return ``(first, id)`` for every group member, given file-backed band keys ``(id, keys)``."""
    return stage(
        find_key_collisions(sketches)
        .selectExpr("first", "explode(array(id, first)) AS id")
        .distinct()
    )


def cluster_similar_texts(
    groups: DataFrame, texts: DataFrame, scheme: MinHash
) -> DataFrame:
    """Return ``(id, root)`` for every text linked to a smaller id, where ``root`` is the smallest id in its cluster.

    ``texts`` must contain exactly one row with the ``id`` and ``text`` of each member of ``groups``.
    """
    metadata_columns = {
        "digest": F.unhex(F.sha2("text", 256)),
        "n_bytes": F.octet_length("text"),
    }
    with staged(texts.select("id", "text").withColumns(metadata_columns)) as texts:
        n_rows = groups.count()
        representatives = texts.groupBy("digest", "n_bytes").agg(
            F.min("id").alias("root")
        )
        representatives, _ = checkpoint_iteration(representatives, n_rows)
        duplicate_edges = (
            texts.select("digest", "id")
            .join(representatives, "digest")
            .select("id", "root")
        )
        members, _ = checkpoint_iteration(
            groups.join(representatives.selectExpr("root AS id", "n_bytes"), "id"),
            n_rows,
        )

        clusters = find_connected_components(
            duplicate_edges.unionByName(
                _link_tiles(_assign_initial_blocks(members, n_rows), texts, scheme)
            )
        )
        candidates = _find_merge_candidates(members, clusters, texts, scheme, n_rows)
        new_edges = _link_tiles(
            _assign_comparison_tiles(candidates, n_rows), texts, scheme
        )
        return (
            clusters
            if new_edges.isEmpty()
            else find_connected_components(clusters.unionByName(new_edges))
        )


def _member_block_share() -> Column:
    """Return the fraction of a block's capacity that a member occupies."""
    return F.least(
        F.greatest(F.col("n_bytes") / BLOCK_BYTES, F.lit(1 / BLOCK_TEXTS)), F.lit(1.0)
    )


def _hash_to_block(salt: str, n_blocks: Column | int) -> Column:
    return F.pmod(F.xxhash64(F.lit(salt), "first", "id"), n_blocks)


def _assign_initial_blocks(members: DataFrame, n_rows: int) -> DataFrame:
    """Assign each member to blocks in up to two of its groups, and add the first member of each such group.

    The group with the smallest ``first`` tends to be the broadest and keeps a whole cluster connected. The one with the
    largest tends to be the narrowest, so a text is compared with its nearest neighbours even if boilerplate dominates
    the other group.
    """
    min_max_groups = F.explode(
        F.array_distinct(F.array(F.min("first"), F.max("first")))
    ).alias("first")
    selected, _ = checkpoint_iteration(
        members.where("id <> first").groupBy("id", "n_bytes").agg(min_max_groups),
        n_rows,
    )
    n_blocks = F.least(
        F.ceil(F.sum(_member_block_share()) / _INITIAL_FILL_FACTOR),
        F.ceil(F.count("*") / 4),
    ).alias("n_blocks")
    block_counts, _ = checkpoint_iteration(
        selected.groupBy("first").agg(n_blocks), n_rows
    )
    joined = selected.unionByName(members.where("id = first")).join(
        block_counts, "first"
    )
    primary_block = _hash_to_block("home", F.col("n_blocks"))
    secondary_block = F.when(
        _hash_to_block("visitor", _CROSS_GROUP_SAMPLE_RATE) == 0,
        _hash_to_block("away", F.col("n_blocks")),
    ).otherwise(primary_block)
    return joined.select(
        "first",
        "id",
        F.col("id").alias("root"),
        _explode_tiles(F.array_distinct(F.array(primary_block, secondary_block))),
    )


def _find_merge_candidates(
    members: DataFrame,
    clusters: DataFrame,
    texts: DataFrame,
    scheme: MinHash,
    n_rows: int,
) -> DataFrame:
    """Return the members that may be similar to another cluster in their group.

    Members with the same ``camp`` need not be compared. It is the member's cluster root, or null for members that have
    too many private shingles to be similar to each other.
    """
    members, _ = checkpoint_iteration(
        members.join(clusters, "id", "left").withColumn(
            "root", F.coalesce("root", "id")
        ),
        n_rows,
    )
    is_mixed = F.min("root") != F.max("root")
    is_large = F.sum(_member_block_share()) > _INITIAL_FILL_FACTOR
    unresolved_groups = (
        members.groupBy("first")
        .agg(is_mixed.alias("mixed"), is_large.alias("large"))
        .where("mixed")
    )
    unresolved_groups, metrics = checkpoint_iteration(
        unresolved_groups, n_rows, any_large=F.bool_or("large")
    )
    members = members.join(unresolved_groups, "first").withColumn("camp", F.col("root"))
    if not metrics["any_large"]:
        return members

    large_group_members = (
        members.where("large").select("id", "root", "n_bytes").distinct()
    )
    large_group_members, metrics = checkpoint_iteration(
        large_group_members.withColumn("member", F.monotonically_increasing_id()),
        n_rows,
        n=F.sum("n_bytes"),
    )
    shares = stage(
        estimate_private_shares(
            texts.select("id", "text").join(
                LookupTable(large_group_members).side, "id"
            ),
            metrics["n"],
            scheme,
        )
    )
    private_share = F.coalesce("private_share", F.lit(0.0)) - _EPSILON
    threshold = float(scheme.threshold)
    exclusion_key = F.when(
        private_share <= (1 - threshold) / (1 + threshold), F.col("root")
    ).alias("camp")
    candidates = (
        large_group_members.join(shares, "member", "left")
        .where(private_share <= 1 - threshold)
        .select("id", exclusion_key)
    )
    filtered_members = members.where("large").drop("camp").join(candidates, "id")
    return checkpoint_iteration(
        members.where("NOT large").unionByName(filtered_members), n_rows
    )[0]


def _assign_comparison_tiles(members: DataFrame, n_rows: int) -> DataFrame:
    """Assign members to tiles that cover every pair of a group outside its largest ``camp``.

    Minority members (those not in the largest ``camp``) are hashed into the group's first blocks, and the rest into the
    remaining blocks. Each minority block is then paired with every block.
    """
    loads = members.groupBy("first", "camp").agg(
        F.sum(_member_block_share()).alias("load")
    )
    block_counts = loads.groupBy("first").agg(
        F.expr("max_by(camp, load) AS largest"),
        F.expr("ceil(sum(load) - max(load)) AS n_stray_blocks"),
        F.expr("ceil(max(load)) AS n_settled_blocks"),
    )
    n_minority = F.col("n_stray_blocks")
    n_majority = F.col("n_settled_blocks")
    is_minority = ~F.col("camp").eqNullSafe(F.col("largest"))
    block = F.when(is_minority, _hash_to_block("home", n_minority)).otherwise(
        n_minority + _hash_to_block("home", n_majority)
    )
    paired_blocks = F.sequence(
        F.lit(0), F.when(is_minority, n_minority + n_majority).otherwise(n_minority) - 1
    )
    tile_ids = F.transform(
        paired_blocks,
        lambda other: F.greatest(block, other) * n_minority + F.least(block, other),
    )
    unresolved_members = members.join(
        checkpoint_iteration(block_counts.where(n_minority > 0), n_rows)[0], "first"
    )
    return unresolved_members.select("first", "id", "root", _explode_tiles(tile_ids))


def _explode_tiles(tile_ids: Column) -> Column:
    return F.explode(tile_ids).alias("tile")


def _link_tiles(tiles: DataFrame, texts: DataFrame, scheme: MinHash) -> DataFrame:
    """Return ``(id, root)`` edges between similar clusters in each tile. A tile has fewer edges than members."""
    id_type = tiles.schema["id"].dataType.simpleString()
    schema = StructType.fromDDL(f"id {id_type}, root {id_type}")
    arrow_schema = to_arrow_schema(schema)

    def iter_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, tile in groupby(rows, itemgetter("first", "tile")):
            roots, tile_texts = zip(*map(itemgetter("root", "text"), tile))
            for source, target in merge_similar_clusters(roots, tile_texts, scheme):
                yield {"id": roots[source], "root": roots[target]}

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(iter_edges(batches), 10_000):
            yield pa.RecordBatch.from_pylist(list(rows), arrow_schema)

    tiles_with_text = tiles.join(texts, "id").select(
        "first", "tile", "root", F.col("text").cast("binary")
    )
    sorted_tiles = tiles_with_text.repartition("first", "tile").sortWithinPartitions(
        "first", "tile", "root"
    )
    return stage(sorted_tiles.mapInArrow(link_partition, schema))


def _compute_private_shingle_odds(shingles: TokenHashes) -> np.ndarray:
    """Return each text's ratio of private shingles (found in no other text of the tile) to shared shingles.

    Small tiles return 0, which is a sufficient lower bound.
    """
    if len(shingles.sizes) < 32:
        return np.zeros(len(shingles.sizes))
    distinct = shingles.distinct()
    n_shared = distinct.sums(
        pd.Series(distinct.values).duplicated(keep=False).to_numpy()
    )
    return (distinct.sizes - n_shared) / np.maximum(n_shared, 1)


def merge_similar_clusters(
    roots: Sequence, texts: Sequence[bytes], scheme: MinHash
) -> set[tuple[int, int]]:
    """Merge the similar clusters of one tile, whose members must be sorted by ``roots``.

    A cluster is labelled by the index of its first member. Return ``(old, new)`` labels for each cluster that was
    merged into another.
    """
    starts = [i if i and roots[i] != roots[i - 1] else 0 for i in range(len(roots))]
    initial_labels = np.maximum.accumulate(starts)
    labels = initial_labels.copy()
    shingles = scheme.shingles(texts)
    signatures = scheme.signatures(shingles)
    odds = _compute_private_shingle_odds(shingles)
    max_odds = float(1 / scheme.threshold - 1) + _EPSILON
    get_shingle_set = cache(lambda i: scheme.shingle_set(texts[i]))
    for i in range(1, len(texts)):
        candidates = np.flatnonzero(
            (labels[:i] != labels[i]) & (odds[:i] <= max_odds - odds[i])
        )
        agreement = np.count_nonzero(signatures[candidates] == signatures[i], axis=1)
        is_likely_match = agreement >= scheme.least_agreement
        for j in candidates[is_likely_match][
            np.argsort(-agreement[is_likely_match])
        ].tolist():
            if labels[j] != labels[i] and scheme.are_similar(
                get_shingle_set(i), get_shingle_set(j)
            ):
                target, source = sorted((labels[j], labels[i]))
                labels[labels == source] = target
    return {
        (old, new)
        for old, new in zip(initial_labels.tolist(), labels.tolist())
        if old != new
    }
