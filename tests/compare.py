"""Helpers for comparing query results with their DuckDB reference queries."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketlake.crosscheck import build_duckdb_sql
from marketlake.sources.snapshot import TABLES


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted by their non-nested columns, with timestamps in UTC."""
    table = df.selectExpr(*columns or ("*",)).toArrow()
    sorted_table = table.sort_by(
        [
            (field.name, "ascending")
            for field in table.schema
            if not pa.types.is_nested(field.type)
        ]
    )
    return [tuple(row.values()) for row in sorted_table.to_pylist()]


def get_file_mtimes(
    folder: Path | str, pattern: str = "market=*/**/*.parquet"
) -> dict[Path, int]:
    """Return the modification time of each matching file under ``folder``, to detect which files a run changed."""
    return {path: path.stat().st_mtime_ns for path in Path(folder).glob(pattern)}


def open_snapshot(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(folder, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def run_reference_query(
    name: str, folder: str, outer_query: str = "SELECT * FROM result"
) -> pa.Table:
    """Run the DuckDB reference query ``name`` on a snapshot. ``outer_query`` can post-process its ``result`` CTE."""
    with open_snapshot(folder) as connection:
        return connection.sql(
            f"WITH result AS ({build_duckdb_sql(name)}) {outer_query}"
        ).to_arrow_table()


def _normalize_table(table: pa.Table) -> pa.Table:
    columns = (
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    )
    return pa.table(dict(zip(table.column_names, columns)))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal schemas and rows, ignoring row order. Floats use a tolerance because summation order can vary."""
    actual, expected = _normalize_table(actual), _normalize_table(expected)
    assert actual.schema == expected.schema
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    actual, expected = (
        table.sort_by([(field.name, "ascending") for field in sort_fields])
        for table in (actual, expected)
    )
    for field in sort_fields:
        left, right = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            matches = np.isclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-12, equal_nan=True
            )
            matches &= left.is_null().to_numpy() == right.is_null().to_numpy()
        elif left.equals(right):
            continue
        else:
            matches = np.array(
                [a == b for a, b in zip(left.to_pylist(), right.to_pylist())]
            )
        first_mismatch = np.flatnonzero(~matches)[:1]
        assert (
            matches.all()
        ), f"{field.name}: {actual.take(first_mismatch).to_pylist()} instead of {expected.take(first_mismatch).to_pylist()}"
