"""Test every query against its reference SQL on sample, edge-case and empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from codemill.plain_sql import plain_sql
from codemill.queries import all_queries
from tests.support.sessions import LARGE_JOB_SPARK_CONF
from tests.support.tables import assert_matches_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if plain_sql(query)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future per selected test case. Planning dominates these small queries, so they run concurrently."""
    large_job_session = spark.newSession()
    for name, value in LARGE_JOB_SPARK_CONF.items():
        large_job_session.conf.set(name, value)
    selected_params = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    cases = dict.fromkeys(
        (params["name"], params["tables"]) for params in selected_params
    )
    pool = ThreadPoolExecutor(6)

    def submit_query(name: str, tables: str):
        session = large_job_session if tables == "odd_dir" else spark
        data_dir = request.getfixturevalue(tables)
        return pool.submit(lambda: QUERIES[name](session, data_dir).toArrow())

    yield {case: submit_query(*case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(request, results, name, tables):
    result = results[name, tables].result()
    assert_matches_sql(
        result, plain_sql(QUERIES[name]), request.getfixturevalue(tables)
    )
    assert result.num_rows > 0 or tables == "empty_dir"


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_sql_handles_edge_case_and_empty_tables(results, name, tables):
    result = results[name, tables].result()
    if tables == "empty_dir":
        assert result.num_rows == {"release_run": 5, "approx_distinct_by_year": 1}.get(
            name, 0
        )


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_columns_match_documentation(results, name, tables):
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    documented_columns = re.search(
        rf"### {name}\n.*?- Columns:([^#]*)", docs, re.DOTALL
    )[1]
    assert results[name, tables].result().column_names == re.findall(
        r"\w+", documented_columns
    )
