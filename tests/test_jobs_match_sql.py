"""Tests that each job with a SQL equivalent returns the same rows and types as its DuckDB query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from starmill import registry
from tests.odd_tables import generate_edge_case_tables
from tests.support import assert_rows_equal, get_data_dir, run_sql, write_data_dir

JOBS = registry.jobs()
STATEMENTS = registry.sql_statements()


@pytest.fixture(scope="module")
def folders(tmp_path_factory):
    return {
        "sample": get_data_dir("sf0.001"),
        "odd": write_data_dir(
            tmp_path_factory.mktemp("odd"), **generate_edge_case_tables()
        ),
        "empty": write_data_dir(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(request, spark, cluster, folders):
    """Submit the selected jobs to a thread pool up front, as one job leaves most cores idle."""

    def run_job(dataset, name):
        return JOBS[name](
            cluster if dataset == "odd" else spark, folders[dataset]
        ).toArrow()

    items = [item for item in request.session.items if item.module is request.module]
    cases = [
        (item.callspec.params["data"], item.callspec.params["name"]) for item in items
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("data", ["sample", "odd", "empty"])
def test_job_matches_reference_sql(results, folders, data, name):
    actual = results[data, name].result()
    expected = run_sql(folders[data], STATEMENTS[name])
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_rows_equal(actual, expected)
