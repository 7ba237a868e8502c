"""Check that each predefined query matches its reference SQL, where one exists."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.comparing import assert_matches_sql
from tripmart.catalog import ready_made_queries

QUERIES = ready_made_queries()

ORDERED_QUERIES = {
    "available_months",
    "cost_per_mile_by_hour",
    "daily_trips",
    "preview",
    "stream_top_zones",
    "top_zones",
    "top_zones_fallback",
}


def definition(name: str) -> str | None:
    package = QUERIES[name].__module__.removesuffix(".queries")
    return getattr(import_module(f"{package}.sql"), name.upper(), None)


QUERIES_WITH_SQL = [name for name in QUERIES if definition(name)]


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected cases concurrently, since one query on small data leaves most cores idle."""

    def assert_query_matches_sql(name, data_dir):
        result_df = QUERIES[name](spark, data_dir)
        assert_matches_sql(
            result_df, definition(name), data_dir, ordered=name in ORDERED_QUERIES
        )

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["folder"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, dir_fixture): pool.submit(
            assert_query_matches_sql, name, request.getfixturevalue(dir_fixture)
        )
        for name, dir_fixture in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_queries_without_reference_sql_return_no_rows_for_empty_tables(
    spark, empty_dir, name
):
    assert QUERIES[name](spark, empty_dir).collect() == []
