"""Resample a corpus to target token shares across several columns at once, using only DataFrame functions.

Reweighting by source alone changes the language distribution, and vice versa. Iterative proportional fitting, or
raking (Deming and Stephan, 1940), scales the token count of each *cell* (a combination of column values) to match
each column's targets in turn. It converges to the mixture closest to the original corpus that meets all targets.
Documents are then sampled at their cell's rate.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Mapping, Sequence
from itertools import batched, chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.corpus import NARROW_ROWS_PER_TASK, checkpoint_iteration, uniform
from marketlake.operators.lookup import LookupTable
from marketlake.session import stage

# The target for one column: either a weight per value, or an exponent applied to each value's observed token share.
MixtureTarget = Mapping[str | None, float] | float

# Target shares proportional to the square root of the observed shares, which upweights rare values and preserves order.
DEFAULT_MIXTURE_TARGETS: Mapping[str, MixtureTarget] = {
    "source": 0.5,
    "lang": 0.5,
    "topic": 0.5,
}

# Number of raking sweeps between checkpoints. Convergence is checked at each checkpoint.
_SWEEPS_PER_CHECKPOINT = 5


def with_tokens_and_topic(docs: DataFrame, n_topics: int = 8) -> DataFrame:
    """Add ``n_tokens`` (the word count) and a synthetic ``topic`` for corpora without topic labels.

    The topic is a single-hash MinHash of the words of at least six bytes, so texts with more vocabulary in common
    are more likely to share a topic. It is null if there are no such words. A null text has zero tokens.
    """
    words = F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+")
    long_words = F.filter(words, lambda word: F.octet_length(word) >= 6)
    min_hash = F.array_min(F.transform(long_words, lambda word: F.hash(word)))
    n_tokens = F.size(F.array_remove(words, "")).cast("bigint")
    return docs.withColumns(
        {
            "n_tokens": n_tokens,
            "topic": F.concat(F.lit("topic"), F.pmod(min_hash, n_topics)),
        }
    )


def sample_mixture(
    docs: DataFrame,
    targets: Mapping[str, MixtureTarget],
    token_share: float = 0.5,
    seed: str = "",
) -> DataFrame:
    """Add each row's sampling ``rate`` (expected number of copies) and ``n_copies`` (sampled number of copies).

    In expectation, the sample contains ``token_share`` of the total ``n_tokens``, distributed according to
    ``targets``. A rate below 1 is an inclusion probability. A rate above 1 oversamples a cell with too few tokens:
    the integer part is the guaranteed number of copies, and the fractional part is the probability of one more.
    For a given rate, the result depends only on ``seed``, ``doc_id`` and ``n_tokens``.

    Null is treated as a regular value. Values missing from a weight mapping are not sampled, and the weights of
    values without tokens are redistributed. Rows with null or zero tokens have rate 0. Duplicate rows are counted
    separately and get the same result. Existing ``rate`` and ``n_copies`` columns are replaced, and all other
    columns are preserved.
    """
    cell_key = _build_cell_key(list(targets))
    rates = LookupTable(
        fit_raking_weights(docs, targets).selectExpr(
            "cell", f"weight * {float(token_share)}D AS rate"
        )
    )
    joined = docs.select(F.struct("*").alias("doc"), cell_key.alias("cell")).join(
        rates.side, "cell", "left"
    )
    rate = F.when(F.col("doc.n_tokens") > 0, F.col("rate")).otherwise(0.0)
    n_copies = F.floor(rate + uniform(f"mixture {seed}", "doc.doc_id", "doc.n_tokens"))
    passthrough_columns = (
        F.col("doc")[name].alias(name)
        for name in docs.columns
        if name.lower() not in ("rate", "n_copies")
    )
    return joined.select(
        *passthrough_columns, rate.alias("rate"), n_copies.alias("n_copies")
    )


def mixture(
    docs: DataFrame,
    targets: Mapping[str, MixtureTarget],
    token_share: float = 0.5,
    seed: str = "",
) -> DataFrame:
    """Return one row per copy sampled by :func:`sample_mixture`, numbered from 1 in the ``copy`` column."""
    sampled = sample_mixture(docs, targets, token_share, seed).where("n_copies > 0")
    return sampled.withColumn("copy", F.explode(F.sequence(F.lit(1), "n_copies"))).drop(
        "n_copies"
    )


def fit_raking_weights(
    docs: DataFrame,
    targets: Mapping[str, MixtureTarget],
    tolerance: float = 1e-4,
    max_sweeps: int = 50,
) -> DataFrame:
    """Return each ``cell`` with its ``n_tokens`` and a ``weight`` that meets the targets and preserves the token total.

    Iterates until every share is within a relative ``tolerance`` of its target, for at most ``max_sweeps`` sweeps.
    If empty cells make the targets infeasible, a warning is issued and the first column's targets take precedence.
    """
    if not targets or any(
        isinstance(target, Mapping) and min(target.values(), default=-1) < 0
        for target in targets.values()
    ):
        raise ValueError("targets need a column, and weights of zero or more")
    token_counts = docs.groupBy(_build_cell_key(list(targets)).alias("cell")).agg(
        F.expr("sum(greatest(n_tokens, 0)) AS n_tokens")
    )
    cells = stage(token_counts.where("n_tokens > 0"))
    n_cells, n_tokens = cells.agg(F.count("*"), F.sum("n_tokens")).first()
    fitted = _with_target_shares(cells, list(targets.values()), n_cells)
    fitted, _ = checkpoint_iteration(
        fitted.withColumn("share", F.col("n_tokens") / F.lit(n_tokens)), n_cells
    )

    max_error = math.inf
    for sweeps in batched(range(max_sweeps), _SWEEPS_PER_CHECKPOINT):
        for _ in sweeps:
            fitted = _run_raking_sweep(fitted, len(targets), n_cells)
        fitted, metrics = checkpoint_iteration(
            fitted, n_cells, miss=F.expr("coalesce(max(miss), 0)")
        )
        previous_error = max_error
        max_error = metrics["miss"]
        if max_error <= tolerance or math.isclose(
            max_error, previous_error, rel_tol=tolerance
        ):
            break
    if max_error > tolerance:
        warnings.warn(
            f"the targets cannot all be met; one share is still off by {max_error:.2%}",
            stacklevel=2,
        )
    weights = fitted.select(
        "cell", (F.col("share") * F.lit(n_tokens) / F.col("n_tokens")).alias("weight")
    )
    return cells.join(weights, "cell", "left").fillna({"weight": 0.0})


def _with_target_shares(
    cells: DataFrame, targets: Sequence[MixtureTarget], n_cells: int
) -> DataFrame:
    """Drop cells excluded by any target and add ``goals``, the target marginal share for each of a cell's values."""
    for axis, target in enumerate(targets):
        if isinstance(target, Mapping):
            cells = cells.where(_lookup_weight(F.col("cell")[axis], target) > 0)
    joined, target_shares = cells, []
    for axis, target in enumerate(targets):
        target_weight = (
            _lookup_weight(F.col("value")[0], target)
            if isinstance(target, Mapping)
            else F.pow("present", target)
        )
        value_weights = _compute_marginals(cells, axis, "n_tokens").select(
            "value", target_weight.alias(f"goal_{axis}")
        )
        value_weights, metrics = checkpoint_iteration(
            value_weights, n_cells, total=F.sum(f"goal_{axis}")
        )
        joined = joined.withColumn("value", _get_axis_value(axis)).join(
            value_weights, "value"
        )
        target_shares.append(F.col(f"goal_{axis}") / F.lit(metrics["total"]))
    return joined.select("cell", "n_tokens", F.array(*target_shares).alias("goals"))


def _run_raking_sweep(cells: DataFrame, n_axes: int, n_cells: int) -> DataFrame:
    """Scale the shares to each column's targets in reverse order, recording the largest relative error in ``miss``.

    If the cells fit in one task, marginals are computed with a window function. Otherwise they are computed with
    partial aggregation and joined back, so no task collects all cells for a value. Both paths are equivalent.
    """
    cells = cells.withColumn("miss", F.lit(0.0))
    for axis in reversed(range(n_axes)):
        cells = cells.withColumn("value", _get_axis_value(axis))
        if n_cells < NARROW_ROWS_PER_TASK:
            cells = cells.selectExpr(
                "*", "sum(share) OVER (PARTITION BY value) AS present"
            )
        else:
            cells, _ = checkpoint_iteration(cells, n_cells)
            cells = cells.join(_compute_marginals(cells, axis, "share"), "value")
        share_expr = f"share * goals[{axis}] / present"
        error_expr = f"greatest(miss, abs(present / goals[{axis}] - 1))"
        cells = cells.selectExpr(
            "cell",
            "n_tokens",
            "goals",
            f"{share_expr} AS share",
            f"{error_expr} AS miss",
        )
    return cells


def _compute_marginals(cells: DataFrame, axis: int, sum_column: str) -> DataFrame:
    return cells.groupBy(_get_axis_value(axis).alias("value")).agg(
        F.sum(sum_column).alias("present")
    )


def _get_axis_value(axis: int) -> Column:
    """Return the cell's value for ``axis`` as a single-element array."""
    return F.slice("cell", axis + 1, 1)


def _build_cell_key(columns: Sequence[str]) -> Column:
    """Combine the columns into an array to use as a null-safe join key."""
    return F.array(*(F.col(name).cast("string") for name in columns))


def _lookup_weight(value: Column, weights: Mapping[str | None, float]) -> Column:
    map_entries = [
        (F.lit(str(name)), F.lit(float(weight)))
        for name, weight in weights.items()
        if name is not None
    ]
    mapped_weight = F.try_element_at(
        F.create_map(*chain.from_iterable(map_entries)).cast("map<string, double>"),
        value,
    )
    return F.when(value.isNull(), float(weights.get(None, 0))).otherwise(
        F.coalesce(mapped_weight, F.lit(0.0))
    )
