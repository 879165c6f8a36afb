"""Named queries must return the same rows as their DuckDB reference SQL, where it exists."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from stockmart.cli import discover_queries
from tests.support import assert_matches_sql


def get_reference_sql(query) -> str | None:
    package = query.__module__.removesuffix(".queries")
    if package == "stockmart.estimates":
        return None
    return getattr(import_module(f"{package}.sql"), query.__name__.upper(), None)


QUERIES_WITH_SQL = {
    name: query
    for name, query in discover_queries().items()
    if get_reference_sql(query)
}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    """Run the selected comparisons concurrently, since one query on small tables leaves most cores idle."""

    def assert_matches_reference(query) -> None:
        assert_matches_sql(query(spark, data_dir), data_dir, get_reference_sql(query))

    selected_tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    query_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            name: pool.submit(assert_matches_reference, QUERIES_WITH_SQL[name])
            for name in query_names
        }
        pool.shutdown(cancel_futures=True)


def test_only_estimates_and_strict_catch_up_lack_reference_sql():
    exact_queries = {
        name
        for name, query in discover_queries().items()
        if "estimates" not in query.__module__
    }
    assert exact_queries - set(QUERIES_WITH_SQL) == {
        "catch_up_backlog",
        "catch_up_run_report",
        "end_of_day_check",
    }
