"""Corpus table schemas and DataFrame helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.operators.lookup import LookupTable
from marketlake.session import prepare, stage

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

NARROW_ROWS_PER_TASK = 100_000


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet`` with the table's fixed schema."""
    return (
        prepare(spark)
        .read.schema(TABLE_SCHEMAS[table_name])
        .parquet(f"{data_dir}/{table_name}.parquet")
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row whose text sorts last. Rows with a null id are all kept.

    Only the ids are shuffled to detect duplicates. If there are none, the input is returned unchanged.
    """
    id_counts = docs.where("doc_id IS NOT NULL").groupBy("doc_id").count()
    duplicate_ids = LookupTable(id_counts.where("count > 1").select("doc_id"))
    if duplicate_ids.is_empty:
        return docs
    duplicates = docs.join(duplicate_ids.side, "doc_id", "left_semi").select(
        F.struct("*").alias("row")
    )
    window = Window.partitionBy("row.doc_id").orderBy(
        F.desc("row.text"), F.to_json("row")
    )
    deduplicated = (
        duplicates.withColumn("place", F.row_number().over(window))
        .where("place = 1")
        .select("row.*")
    )
    return exclude_ids(docs, duplicate_ids).unionByName(deduplicated)


def exclude_ids(docs: DataFrame, ids: LookupTable) -> DataFrame:
    """Return the rows whose ``doc_id`` is not in ``ids``, preserving column order."""
    excluded_ids = ids.side.select(F.col("doc_id").alias("unwanted"))
    return docs.join(
        excluded_ids, docs["doc_id"] == excluded_ids["unwanted"], "left_anti"
    )


def uniform(seed: str, *key_columns: Column | str) -> Column:
    """Hash the seed and key columns to a uniform value in (0, 1), so that task retries produce the same result."""
    return (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key_columns), 12) + 0.5
    ) / 2.0**52


def checkpoint_iteration(
    df: DataFrame, n_rows: int, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize an iteration's result of about ``n_rows`` narrow rows and return it with its observed metrics.

    Staging a table in the shared directory truncates the lineage. Unlike a Spark checkpoint, it also resets the
    optimizer's size estimates, which every self-join would otherwise square. The partition count is derived from
    ``n_rows`` because the session's shuffle partitions are sized for full-text rows.
    """
    n_partitions = n_rows // NARROW_ROWS_PER_TASK + 1
    observation = Observation()
    metric_columns = (
        metric.alias(name)
        for name, metric in {"n_rows": F.count("*"), **metrics}.items()
    )
    return (
        stage(df.coalesce(n_partitions).observe(observation, *metric_columns)).coalesce(
            n_partitions
        ),
        observation.get,
    )
