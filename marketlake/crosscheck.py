"""Plain DuckDB statements of what the queries compute, against which the tests check them.

Each lies in the ``sql`` folder beside its query, and reads the snapshot's tables as views. A statement
that builds on others names them in a line ``-- uses: first, second``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _load_sql_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text()
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def has_sql(name: str) -> bool:
    """Whether SQL can state this result. Estimates and fitted models are tested by their properties instead."""
    return name in _load_sql_statements()


def _resolve_dependencies(statement: str) -> list[str]:
    uses = re.findall(
        r"\w+", " ".join(re.findall("^-- uses:(.*)", statement, re.MULTILINE))
    )
    return list(
        dict.fromkeys(
            needed
            for used in uses
            for needed in (*_resolve_dependencies(_load_sql_statements()[used]), used)
        )
    )


def inline_dependencies(statement: str) -> str:
    """The statement, preceded by all those that it uses."""
    parts = [
        f"{part} AS (\n{_load_sql_statements()[part]})"
        for part in _resolve_dependencies(statement)
    ]
    return (
        "WITH "
        + ",\n".join([*parts, f"answer AS (\n{statement})"])
        + "\nSELECT * FROM answer"
    )


def build_duckdb_sql(name: str) -> str:
    """One self-contained statement for ``name``."""
    return inline_dependencies(_load_sql_statements()[name])
