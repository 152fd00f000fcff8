"""Assign symbols to partitions within a parent partition, such as a date.

The driver commits and lists partitions serially, so the partition count must not grow with the symbol count. While a
parent has few symbols, each gets a dedicated partition. Beyond that limit, all but the largest are hashed into a few
shared partitions, whose files are sorted by symbol. The existing directories record the assignment, and a symbol is
never reassigned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SYMBOL_PARTITION_COLUMN = "symbol_key"
MAX_DEDICATED_PARTITIONS = 32
# Part of the storage layout: reads use this number to locate existing rows.
NUM_SHARED_PARTITIONS = 8

# Symbol labels never contain an underscore, so this prefix cannot collide with one.
_SHARED_PARTITION_PREFIX = "shared_"


def get_shared_partition(label: Column) -> Column:
    """Return the shared partition that a symbol label hashes to, used where it has no dedicated partition."""
    return F.concat(
        F.lit(_SHARED_PARTITION_PREFIX),
        (F.crc32(label) % NUM_SHARED_PARTITIONS).cast("string"),
    )


def assign_partitions(units: DataFrame, existing_partitions: DataFrame) -> DataFrame:
    """Assign ``units`` (``parent``, ``label``, ``n_rows``) to partitions, given ``existing_partitions`` (``parent``, ``label``).

    In the result, ``own`` means the unit has a dedicated partition, ``existed`` that it already had one, and
    ``crowded`` that its parent already has shared partitions. Those may contain any unit, so such a parent gets no new
    dedicated partitions.
    """
    combined = (
        units.unionByName(
            existing_partitions.withColumn("existed", F.lit(True)),
            allowMissingColumns=True,
        )
        .groupBy("parent", "label")
        .agg(F.sum("n_rows").alias("n_rows"), (F.count("existed") > 0).alias("existed"))
    )
    parent_window = Window.partitionBy("parent")
    has_shared = F.bool_or(F.col("label").startswith(_SHARED_PARTITION_PREFIX)).over(
        parent_window
    )
    within_limit = F.count("*").over(parent_window) <= MAX_DEDICATED_PARTITIONS
    is_large = F.col("n_rows") * NUM_SHARED_PARTITIONS >= F.sum("n_rows").over(
        parent_window
    )
    assignments = combined.withColumns(
        {
            "crowded": has_shared,
            "own": F.col("existed") | (~has_shared & (within_limit | is_large)),
        }
    )
    return assignments.where("n_rows IS NOT NULL").drop("n_rows")
