"""Check that every query with a plain SQL equivalent matches its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from oddhours.plans.catalog import build_reference_sql, get_named_queries
from tests.support import assert_tables_equal, run_reference_sql

QUERIES_WITH_SQL = [name for name in get_named_queries() if build_reference_sql(name)]
QUERIES_WITHOUT_SQL = [
    name for name in get_named_queries() if name not in QUERIES_WITH_SQL
]

# Queries that return rows even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {"approx_weekly_reach": 1, "learned_signal_weights": 7}


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield futures for the selected cases, run concurrently because each is too small to saturate the cores."""

    def run_query(name: str, data_dir: str):
        return get_named_queries()[name](spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["inputs"], case["name"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["inputs"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("inputs", ["sample_dir", "awkward_dir", "empty_dir"])
def test_query_matches_reference_sql(results, request, inputs, name):
    expected = run_reference_sql(request.getfixturevalue(inputs), name)
    assert expected.num_rows > 0 or inputs == "empty_dir"
    assert_tables_equal(results[inputs, name].result(), expected)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
@pytest.mark.parametrize("inputs", ["empty_dir"])
def test_query_accepts_empty_tables(results, inputs, name):
    assert results[inputs, name].result().num_rows == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )
