"""Near-duplicate detection using MinHash LSH, signature checks, exact Jaccard verification and connected components."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.batches import per_text, build_struct_array
from marketlake.llm.corpus import deduplicate_by_id, exclude_ids
from marketlake.llm.minhash import MinHash
from marketlake.llm.similarity import find_candidate_groups, cluster_similar_texts
from marketlake.operators.lookup import LookupTable
from marketlake.session import spread, stage


def cluster_near_duplicates(
    docs: DataFrame, scheme: MinHash | None = None
) -> DataFrame:
    """Cluster documents ``(doc_id, text)``, returning ``n_shingles``, ``component_id`` and a ``kept`` flag for each.

    Two documents are connected if they are similar under ``scheme`` (by default, five-word shingles and a Jaccard
    threshold of 0.8). ``component_id`` is the smallest ``doc_id`` in the connected component, and only that
    document is kept.

    Texts that are null or have no words match nothing. Rows with a null id also match nothing, and are kept with a
    null ``component_id``. Rows are first deduplicated by id, keeping the text that sorts last. Other columns are
    ignored.
    """
    return _assign_clusters(
        deduplicate_by_id(docs.select("doc_id", "text")), scheme or MinHash()
    )


def drop_near_duplicates(docs: DataFrame, scheme: MinHash | None = None) -> DataFrame:
    """Return the rows that :func:`cluster_near_duplicates` marks as ``kept``, preserving all columns."""
    docs = deduplicate_by_id(docs)
    return exclude_ids(
        docs,
        LookupTable(
            _assign_clusters(docs, scheme or MinHash())
            .where("NOT kept")
            .select("doc_id")
        ),
    )


def _assign_clusters(docs: DataFrame, scheme: MinHash) -> DataFrame:
    def compute_sketches(texts: list[bytes]) -> pa.StructArray:
        shingles = scheme.shingles(texts).distinct()
        return build_struct_array(
            n_shingles=shingles.sizes, keys=scheme.band_keys(shingles).to_arrow()
        )

    doc_texts = docs.selectExpr("doc_id AS id", "text")
    sketch_column = per_text(
        "text", compute_sketches, "struct<n_shingles bigint, keys array<bigint>>"
    ).alias("sketch")
    sketches = stage(
        spread(doc_texts).select("id", sketch_column).select("id", "sketch.*")
    )
    candidate_groups = find_candidate_groups(sketches.where("id IS NOT NULL"))
    candidate_texts = doc_texts.join(
        LookupTable(candidate_groups.select("id").distinct()).side, "id", "left_semi"
    )
    clusters = cluster_similar_texts(candidate_groups, candidate_texts, scheme)
    return sketches.join(clusters, "id", "left").select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        F.coalesce("root", "id").alias("component_id"),
        F.isnull("root").alias("kept"),
    )
