"""Verify that each query with an SQL definition exactly matches DuckDB's result for that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.event_log import find_unscalable_operators
from tests.support import assert_same_rows, run_sql
from yardbook.queries import discover_queries, get_sql_definition
from yardbook.sources.scratch import materialize

QUERIES_WITH_SQL = {
    name: query
    for name, query in discover_queries().items()
    if get_sql_definition(query)
}


@pytest.fixture(scope="module")
def results(request, spark, event_log, rough_dir):
    """Run the selected queries concurrently, since a single query leaves most cores idle."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]

    def run_query(name):
        with event_log.recording() as tag:
            return QUERIES_WITH_SQL[name](spark, rough_dir).toArrow(), tag

    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition_on_dirty_data(
    results, event_log, rough_dir, name
):
    expected = run_sql(get_sql_definition(QUERIES_WITH_SQL[name]), rough_dir)
    actual, tag = results[name].result()
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)
    assert not find_unscalable_operators(event_log.plans(tag))


def test_detects_unscalable_operators_in_intermediate_plans(spark, event_log):
    with event_log.recording() as tag:
        materialize(
            spark.range(9).selectExpr("rank() OVER (ORDER BY -id) AS place")
        ).collect()
    assert find_unscalable_operators(event_log.plans(tag))


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in discover_queries().values())
