"""Test every built-in query against its reference SQL on typical, edge-case and empty feeds."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from scorebook.queries import available_queries
from scorebook.statements import has_statement, statement
from tests.support import (
    LARGE_TABLE_CONF,
    assert_same_rows,
    get_physical_plan,
    run_sql,
    using,
)

QUERIES = available_queries()

# Queries that cannot be expressed in SQL. Each has dedicated tests in test_jobs, test_reports or test_models.
QUERIES_WITHOUT_SQL = {
    *("create_tables", "dashboard_refresh"),
    *(
        "teammate_network",
        "approx_distinct_players",
        "approx_game_quantiles",
        "approx_ranks",
    ),
    *(
        name
        for name, query in QUERIES.items()
        if query.__module__ == "scorebook.models.queries"
    ),
}

# Results must not depend on the session's time zone or its ANSI mode.
NON_DEFAULT_SESSION_CONF = {
    "spark.sql.session.timeZone": "America/Sao_Paulo",
    "spark.sql.ansi.enabled": "false",
}

SCENARIOS = {
    "ordinary": ("small_data", {}),
    "awkward": ("awkward_data", {}),
    "awkward_as_if_large": (
        "awkward_data",
        LARGE_TABLE_CONF | NON_DEFAULT_SESSION_CONF,
    ),
    "empty": ("empty_data", {}),
}

# Physical plan nodes that compare all pairs of rows or run row-at-a-time Python UDFs.
UNSCALABLE_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.fixture(scope="module", params=SCENARIOS)
def outcomes(request, spark):
    """Return the feed directory and a future per selected query. Queries run concurrently, as each leaves cores idle."""
    fixture_name, conf = SCENARIOS[request.param]
    data_dir = request.getfixturevalue(fixture_name)
    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if "outcomes" in item.fixturenames
    }

    def run_query(name):
        result_df = QUERIES[name](spark, data_dir)
        return result_df, result_df.collect()

    with using(spark, conf), ThreadPoolExecutor(6) as pool:
        return data_dir, {
            name: pool.submit(run_query, name)
            for name in QUERIES
            if name in selected_names
        }


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_and_matches_reference_sql(outcomes, name):
    data_dir, futures = outcomes
    result_df, rows = futures[name].result()
    plan = get_physical_plan(result_df)
    assert not [node for node in UNSCALABLE_NODES if node in plan]
    if has_statement(name):
        expected_dtypes, expected_rows = run_sql(data_dir, statement(name))
        assert result_df.dtypes == expected_dtypes
        assert_same_rows(rows, expected_rows)
