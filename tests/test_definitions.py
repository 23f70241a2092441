"""Test that each query with a SQL definition returns exactly the same result as that definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ordermill.definitions import get_sql_definition, is_defined
from ordermill.registry import all_queries
from tests.compare import assert_matches_sql, settings

DEFINED_QUERIES = [query for name, query in all_queries().items() if is_defined(name)]
# This time zone skips midnight when daylight saving starts, which exposes unintended time zone conversions.
NON_UTC_TIMEZONE_CONF = {"spark.sql.session.timeZone": "America/Sao_Paulo"}


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Map each selected test to a comparison future. Run them concurrently, as one small query leaves most cores idle."""

    def compare(query, data_dir):
        assert_matches_sql(
            query(spark, data_dir), data_dir, get_sql_definition(query.__name__)
        )

    params_by_test = {
        test: test.callspec.params
        for test in request.session.items
        if test.module is request.module
    }
    with settings(spark, NON_UTC_TIMEZONE_CONF), ThreadPoolExecutor(4) as pool:
        yield {
            test: pool.submit(
                compare, params["query"], request.getfixturevalue(params["folder"])
            )
            for test, params in params_by_test.items()
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
@pytest.mark.parametrize("query", DEFINED_QUERIES, ids=lambda query: query.__name__)
def test_query_matches_sql_definition(comparisons, request, query, folder):
    comparisons[request.node].result()
