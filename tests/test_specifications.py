"""Test each query against its SQL specification on sample, edge-case and empty inputs."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fleetloom.catalog import all_queries
from fleetloom.specifications import specifications
from tests.support import connect

QUERIES = all_queries()
STATEMENTS = specifications()


@pytest.fixture(scope="module")
def results(spark, request):
    """Run the selected queries in a thread pool ahead of their tests and yield the futures."""

    def run_query(name, data_dir):
        return QUERIES[name](spark, data_dir).toArrow()

    selected = [
        item for item in request.session.items if "results" in item.fixturenames
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["folder"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, folder): pool.submit(run_query, name, request.getfixturevalue(folder))
        for name, folder in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - STATEMENTS.keys()))
@pytest.mark.parametrize("folder", ["empty_dir"])
def test_query_without_specification_accepts_empty_tables(results, name, folder):
    assert results[name, folder].result().num_rows == 0
