"""Tests that each query matches its reference SQL on sample, edge-case and empty tables."""

import re
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from placelake.plans.definitions import get_all_queries, list_sql_names
from tests.awkward_tables import make_edge_case_tables
from tests.helpers import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    run_reference_sql,
    get_executed_plan,
    collect_sorted,
    settings,
    write_tables,
)

QUERIES = get_all_queries()
SQL_QUERY_NAMES = [name for name in list_sql_names() if name in QUERIES]


@pytest.fixture(scope="module")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(
        spark, tmp_path_factory.mktemp("awkward"), make_edge_case_tables(seed=8)
    )


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="module")
def finished() -> dict[str, dict[str, Future]]:
    return {}


@pytest.fixture
def outcome(spark, request, finished, name):
    """Return a function that gets the rows and executed plan of the test's query for an input directory.

    Queries on small tables spend most of their time waiting, so the first parametrized case of a test
    runs the queries for all of its cases concurrently and caches the results.
    """

    def run_query(query_name, input_dir):
        result_df = QUERIES[query_name](spark, input_dir)
        return result_df.toArrow(), get_executed_plan(result_df)

    def get_result(input_dir):
        if input_dir not in finished:
            cases = (
                item
                for item in request.session.items
                if item.function is request.function
            )
            with ThreadPoolExecutor(6) as pool:
                query_names = {case.callspec.params["name"] for case in cases}
                finished[input_dir] = {
                    query_name: pool.submit(run_query, query_name, input_dir)
                    for query_name in query_names
                }
        return finished[input_dir][name].result()

    return get_result


def assert_matches_sql_definition(actual, input_dir, name):
    expected = run_reference_sql(input_dir, name)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(collect_sorted(actual), collect_sorted(expected))


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_query_on_sample_tables(outcome, any_dir, name):
    rows, _ = outcome(any_dir)
    assert_matches_sql_definition(rows, any_dir, name)
    assert rows.num_rows > 0


@pytest.mark.parametrize("name", QUERIES)
def test_query_on_edge_case_tables_without_auto_broadcast(
    spark, outcome, awkward_dir, name
):
    with settings(spark, NO_BROADCAST_CONF):
        rows, plan = outcome(awkward_dir)
    assert rows.num_rows > 0 and not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", plan
    )
    if name in SQL_QUERY_NAMES:
        assert_matches_sql_definition(rows, awkward_dir, name)


@pytest.mark.parametrize("name", QUERIES)
def test_query_on_empty_tables(outcome, empty_dir, name):
    rows, _ = outcome(empty_dir)
    if name in SQL_QUERY_NAMES:
        assert_matches_sql_definition(rows, empty_dir, name)
    else:
        assert all(row.get("n_rows") == 0 for row in rows.to_pylist())
