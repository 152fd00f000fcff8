"""Extract conversations from reply trees as root-to-leaf paths ranked by score, using only DataFrame functions.

Paths are computed by binary lifting: each self-join doubles a message's jump towards its root, so a message at depth
d takes part in O(log d) joins. The jump tables carry only a length and a score. The same tables are then used to
reconstruct the selected paths, and texts are joined in for those paths only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.corpus import checkpoint_iteration
from marketlake.session import stage


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Convert ``(conv_id, turn, role, text)`` rows to messages, each replying to the previous turn.

    No rows are dropped. Null turns sort last, and ties are broken by role and then text, treating nulls as empty.
    """
    turns = turns.select("conv_id", "turn", "role", "text").fillna("", ["role", "text"])
    position = F.row_number().over(
        Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), "role", "text")
    )
    return turns.withColumn("message_id", position).selectExpr(
        "conv_id",
        "message_id",
        "nullif(message_id - 1, 0) AS parent_id",
        "role",
        "text",
        "0D AS score",
    )


def select_best_paths(messages: DataFrame, n_best: int | None = 1) -> DataFrame:
    """Return the top ``n_best`` root-to-leaf paths of each conversation, or all paths if ``n_best`` is ``None``.

    Input rows are ``(conv_id, message_id, parent_id, role, text, score)``. Each path has a 1-based ``branch`` rank, a
    ``leaf_id``, a mean ``score``, and ``turns`` of role and text in root-to-leaf order. Paths are ranked by highest
    mean score, then greatest length, then smallest leaf id. Trees may be of any size, but each selected path is
    collected into a single row.

    A message whose parent is null or missing is a root. Null roles and texts become empty strings, and null or NaN
    scores become 0. Rows are deduplicated by ``(conv_id, message_id)``, keeping the highest score. Messages with a
    null in either id, or whose ancestors form a cycle, are excluded. Other columns are ignored.
    """
    nodes = stage(_deduplicate_messages(messages))
    n_nodes = nodes.count()
    jump_tables = _build_binary_lifting_tables(nodes, n_nodes)

    parent_ids = nodes.selectExpr("conv_id", "parent_id AS id").distinct()
    rooted_nodes = reduce(DataFrame.union, jump_tables).where("ancestor IS NULL")
    leaves = rooted_nodes.join(parent_ids, ["conv_id", "id"], "left_anti")
    leaves = leaves.selectExpr(
        "conv_id", "id AS leaf_id", "total / length AS score", "length"
    )
    rank_window = Window.partitionBy("conv_id").orderBy(
        F.desc("score"), F.desc("length"), "leaf_id"
    )
    ranked_leaves = leaves.withColumn("branch", F.row_number().over(rank_window))
    if n_best is not None:
        ranked_leaves = ranked_leaves.where(F.col("branch") <= n_best)

    path_cols = ("conv_id", "branch", "leaf_id", "score")
    path_nodes, metrics = checkpoint_iteration(
        ranked_leaves.selectExpr(*path_cols, "leaf_id AS id", "length AS depth"),
        n_nodes,
        n=F.sum("depth"),
    )
    for level in reversed(range(len(jump_tables) - 1)):
        joined = path_nodes.where(F.col("depth") > 2**level).join(
            jump_tables[level], ["conv_id", "id"]
        )
        ancestors = joined.selectExpr(
            *path_cols, "ancestor AS id", "depth - length AS depth"
        )
        path_nodes = path_nodes.union(
            checkpoint_iteration(ancestors, (metrics["n"] or 0) >> level)[0]
        )
    path_messages = path_nodes.join(
        nodes.select("conv_id", "id", "role", "text"), ["conv_id", "id"]
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("depth", F.struct("role", "text").alias("turn")))
    )
    return path_messages.groupBy(*path_cols).agg(sorted_turns["turn"].alias("turns"))


def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    content = F.struct(
        F.expr("nanvl(coalesce(double(score), 0), 0) AS score"),
        "parent_id",
        F.expr("coalesce(role, '') AS role"),
        F.expr("coalesce(text, '') AS text"),
    )
    valid_messages = messages.select(
        "conv_id", F.col("message_id").alias("id"), content.alias("content")
    ).dropna()
    return (
        valid_messages.groupBy("conv_id", "id")
        .agg(F.max("content").alias("content"))
        .select("conv_id", "id", "content.*")
    )


def _build_binary_lifting_tables(nodes: DataFrame, n_nodes: int) -> list[DataFrame]:
    """Build jump tables, where table k maps a message to its ``ancestor`` 2**k levels up, or null past the root.

    Each table after the first holds only the messages that had a non-null ancestor in the previous one. ``length``
    counts the messages from this one up to but excluding the ancestor, and ``total`` sums their scores. Each
    iteration resolves at least one more message to its root, so no progress means that only cycles remain.
    """
    parents = nodes.selectExpr("conv_id", "id AS parent_id", "id AS ancestor")
    next_state = nodes.join(parents, ["conv_id", "parent_id"], "left")
    next_state = next_state.selectExpr(
        "conv_id", "id", "ancestor", "1L AS length", "score AS total", "true AS moved"
    )
    jump_tables, n_active, n_rows = [], None, n_nodes
    while True:
        state, metrics = checkpoint_iteration(
            next_state, n_rows, n_climbing=F.count("ancestor")
        )
        jump_tables.append(state.where("moved"))
        if metrics["n_climbing"] in (0, n_active):
            return jump_tables
        n_active = metrics["n_climbing"]
        n_rows = metrics["n_rows"]
        active = state.where("ancestor IS NOT NULL")
        ancestor_jumps = state.selectExpr(
            "conv_id", "id AS ancestor", "struct(ancestor, length, total) AS above"
        )
        advanced = active.join(ancestor_jumps, ["conv_id", "ancestor"]).selectExpr(
            "conv_id",
            "id",
            "above.ancestor",
            "length + above.length",
            "total + above.total",
            "true",
        )
        # Future ancestors are a subset of the current ones, so all other resolved messages can be dropped.
        ancestor_ids = active.selectExpr("conv_id", "ancestor AS id").distinct()
        resolved = state.where("ancestor IS NULL").join(
            ancestor_ids, ["conv_id", "id"], "left_semi"
        )
        next_state = resolved.withColumn("moved", F.lit(False)).union(advanced)
