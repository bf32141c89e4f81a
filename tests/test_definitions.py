"""Test that every query with a SQL definition matches it on typical, edge-case and empty datasets."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from reelmart.definitions import get_query_sql
from reelmart.queries import discover_queries
from tests.comparison import assert_matches_sql

QUERIES = {
    name: query for name, query in discover_queries().items() if get_query_sql(query)
}
DATA_DIR_FIXTURES = ["small_dir", "awkward_dir", "empty_dir"]


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected test cases concurrently, since a single case leaves most cores idle."""
    data_dirs = {name: request.getfixturevalue(name) for name in DATA_DIR_FIXTURES}

    def compare(folder: str, name: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, data_dirs[folder]),
            get_query_sql(QUERIES[name]),
            data_dirs[folder],
        )

    cases = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {case.nodeid: pool.submit(compare, **case.callspec.params) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_definition(request, comparisons, name, folder):
    comparisons[request.node.nodeid].result()
