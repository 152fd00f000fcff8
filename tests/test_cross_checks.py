"""Test queries against their DuckDB reference SQL on sample and edge-case data, and check them on empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from marketlake.cli import discover_queries
from marketlake.crosscheck import has_sql
from tests.compare import assert_same_rows, run_reference_query

QUERIES = discover_queries()


@pytest.fixture(scope="module")
def results(request, spark):
    """Run all selected cases concurrently, since query planning dominates the runtime at this data size."""

    def run_query(name: str, snapshot_dir: str):
        return QUERIES[name](spark, snapshot_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(
                run_query, case["name"], request.getfixturevalue(case["tables"])
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "hostile"])
@pytest.mark.parametrize("name", [name for name in QUERIES if has_sql(name)])
def test_query_matches_reference_sql(request, results, name, tables):
    actual = results[name, tables].result()
    assert actual.num_rows > 0
    assert_same_rows(actual, run_reference_query(name, request.getfixturevalue(tables)))


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_input(results, name, tables):
    assert results[name, tables].result().num_rows == 0
