"""Test that every query with reference SQL returns exactly the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from logloom.plans.catalog import QUERIES
from tests.support import assert_matches_sql, get_reference_sql


@pytest.fixture(scope="module")
def results(spark, folder, request):
    """Run the selected queries concurrently, since a single query on small tables would leave most cores idle."""
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    query_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            name: pool.submit(QUERIES[name], spark.newSession(), str(folder))
            for name in query_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_result_matches_reference_sql(results, folder, name):
    assert_matches_sql(results[name].result(), folder, get_reference_sql(name))
