"""Synthetic text, edge-case inputs, and helpers for loading them into Spark and DuckDB."""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterable
from itertools import accumulate, product

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketlake.crosscheck import build_duckdb_sql
from tests.compare import assert_same_rows

_SYLLABLES = "an be cor di el fu gra hi is jo ka lé mon nu or pa qui re st tu".split()
_VOCABULARY = [
    "".join(parts) for n in (1, 2, 3) for parts in product(_SYLLABLES, repeat=n)
]
_CUMULATIVE_WEIGHTS = list(
    accumulate(1 / (rank + 5) for rank in range(len(_VOCABULARY)))
)


def generate_text(seed, n_words: int) -> str:
    return " ".join(
        random.Random(seed).choices(
            _VOCABULARY, cum_weights=_CUMULATIVE_WEIGHTS, k=n_words
        )
    )


def replace_random_words(text: str, seed, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with unique tokens."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "ONE",
    "one two three",
    "one\ttwo\n\nthree ",
    "É é no break \x1c\x00 😀 a b c a b c\nsame #*$%&|<>\nsame #*$%&|<>\n \n ",
    "again " * 500,
    "x" * 700_000,
    generate_text("long", 120_000),
]


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(table, spark_schema)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a DataFrame of the texts with sequential ``doc_id`` values starting at 0."""
    return make_df(spark, "doc_id bigint, text string", enumerate(texts))


def collect_by_doc_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))


def assert_matches_reference_query(
    result: DataFrame, query_name: str, docs: DataFrame
) -> None:
    """Assert that ``result`` matches the DuckDB reference query over ``docs``, comparing only that query's columns."""
    with duckdb.connect() as connection:
        connection.register("documents", docs.toArrow())
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        expected = connection.sql(build_duckdb_sql(query_name)).to_arrow_table()
    actual = result.select(expected.column_names).toArrow()
    assert_same_rows(actual, expected)
