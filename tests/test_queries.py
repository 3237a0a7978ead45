"""Test every catalogue query against its reference SQL."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from ordermart.queries.catalogue import QUERIES
from ordermart.queries.sql import list_sql_queries, load_query_sql
from tests.compare import assert_matches_sql
from tests.settings import large_data_paths


@pytest.fixture(scope="class")
def checks(request, spark) -> Iterator[dict[str, Future]]:
    """Yield a future per selected query in the class. Checks run concurrently, as small queries mostly wait."""
    data_dir = request.getfixturevalue(request.cls.tables)

    def check_query(name: str) -> None:
        result = QUERIES[name](spark, data_dir)
        if name in list_sql_queries():
            assert_matches_sql(result, data_dir, load_query_sql(name))
        else:
            assert result.collect() == []

    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    settings_context = (
        large_data_paths(spark) if request.cls.as_if_large else nullcontext()
    )
    with settings_context, ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(check_query, name) for name in query_names}


class TestShopTables:
    tables, as_if_large = "shop_dir", False

    @pytest.mark.parametrize("name", list_sql_queries())
    def test_result_matches_reference_sql(self, checks, name):
        checks[name].result()


class TestOddTables:
    tables, as_if_large = "odd_dir", True

    @pytest.mark.parametrize("name", list_sql_queries())
    def test_result_matches_reference_sql(self, checks, name):
        checks[name].result()


class TestEmptyTables:
    tables, as_if_large = "empty_dir", False

    @pytest.mark.parametrize("name", QUERIES)
    def test_result_matches_reference_sql_or_is_empty(self, checks, name):
        checks[name].result()
