"""Validate reports without a reference SQL query against exact results, and check common query plans."""

import bisect
import math
import re
from collections import defaultdict

import pytest

from scorebook.plans import queries as plans
from scorebook.reports import dashboard, queries
from tests.support import (
    sort_rows,
    get_physical_plan,
    collect_sorted_rows,
    fetch_sql_rows,
    table,
)


@pytest.fixture(params=["medium_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_player_counts_are_within_five_percent(spark, data_dir):
    exact_rows = fetch_sql_rows(
        data_dir,
        "current_lines",
        """SELECT season, date_trunc('month', game_date)::DATE AS game_month, count(*), count(DISTINCT player_id)
           FROM current_lines GROUP BY ROLLUP (season, game_month)""",
    )
    estimates = collect_sorted_rows(
        queries.approx_distinct_players(spark, data_dir).drop("grain")
    )
    for (*group, estimate), (*expected_group, player_count) in zip(
        estimates, sort_rows(exact_rows), strict=True
    ):
        assert group == expected_group
        assert abs(estimate - player_count) <= max(2, 0.05 * player_count)


def test_approx_quantiles_are_within_half_percent_rank_error(spark, data_dir):
    exact_rows = fetch_sql_rows(
        data_dir,
        "current_lines",
        """SELECT season, metric, list(amount ORDER BY amount)
           FROM current_lines UNPIVOT (amount FOR metric IN (secs, pts, reb, ast)) GROUP BY ALL""",
    )
    values_by_group = {
        (season, metric): values for season, metric, values in exact_rows
    }
    estimates = collect_sorted_rows(queries.approx_game_quantiles(spark, data_dir))
    assert len(estimates) == 5 * len(values_by_group)
    for season, metric, percentile, count, estimate in estimates:
        values = values_by_group[season, metric]
        assert count == len(values) and estimate in values
        assert (
            bisect.bisect_left(values, estimate) <= (percentile / 100 + 0.005) * count
        )
        assert (
            bisect.bisect_right(values, estimate) >= (percentile / 100 - 0.005) * count
        )


def test_approx_ranks_are_within_one_percent_and_preserve_order(spark, data_dir):
    exact_rows = fetch_sql_rows(
        data_dir,
        "player_stats",
        """SELECT metric, amount, player_id, rank() OVER (rivals ORDER BY amount DESC), count(*) OVER rivals
           FROM player_stats UNPIVOT (amount FOR metric IN ("min", fantasy_pts))
           WINDOW rivals AS (PARTITION BY metric)""",
    )
    estimates = collect_sorted_rows(
        queries.approx_ranks(spark, data_dir),
        "metric",
        "metric_value",
        "player_id",
        "approx_rank",
    )
    for (*key, estimate), (*expected_key, rank, player_count) in zip(
        estimates, sort_rows(exact_rows), strict=True
    ):
        assert key == expected_key
        assert 1 <= estimate <= player_count and abs(estimate - rank) <= math.ceil(
            player_count / 100
        )
    sort_keys = [(metric, -rank) for metric, *_, rank in estimates]
    assert sort_keys == sorted(sort_keys)
    assert len({row[:2] for row in estimates}) == len(
        {(*row[:2], row[3]) for row in estimates}
    )


def test_teammate_network_matches_connected_components_of_rosters(spark, data_dir):
    roster_sql = "SELECT list(player_id) FROM current_lines WHERE NOT is_guest GROUP BY season, team_id"
    rosters = fetch_sql_rows(data_dir, "current_lines", roster_sql)
    components = defaultdict(set)
    for (roster,) in rosters:
        merged = set(roster).union(*(components[player] for player in set(roster)))
        components.update(dict.fromkeys(merged, merged))
    expected = sort_rows(
        (player, min(component), len(component))
        for player, component in components.items()
    )
    assert collect_sorted_rows(queries.teammate_network(spark, data_dir)) == expected


def test_quotes_in_sql_parameters_are_treated_as_literals(spark):
    # The second value is a synthetic SQL injection attempt.
    countries = ["Ost'rel", "x' OR '1' = '1"]
    views = {
        "any_name": table(
            spark, "country string", [(country,) for country in countries]
        )
    }
    sql = "SELECT * FROM any_name WHERE country = :country"
    for country in countries:
        assert collect_sorted_rows(
            dashboard.run_sql(spark, sql, {"country": country}, views)
        ) == [(country,)]


def get_scanned_columns(df):
    return set(
        re.findall(
            r"(\w+):",
            " ".join(re.findall(r"ReadSchema: struct<(.*)>", get_physical_plan(df))),
        )
    )


def test_top_scorer_prunes_unused_columns(spark, tiny_data):
    required_columns = {
        "row_id",
        "run_date",
        "player_id",
        "player_name",
        "gp",
        "pts",
        "country",
    }
    assert get_scanned_columns(queries.top_scorer(spark, tiny_data)) == required_columns


def test_season_filter_is_pushed_down_to_scan(spark, tiny_data):
    assert re.search(
        r"PushedFilters:.*EqualTo\(season,2024-25\)",
        get_physical_plan(plans.distinct_players(spark, tiny_data)),
    )


@pytest.mark.parametrize("query", [queries.monthly_trend, queries.enrich_profile])
def test_deduplicates_before_shuffle_without_python_udfs(spark, tiny_data, query):
    plan = get_physical_plan(query(spark, tiny_data))
    assert "row_number(), 1, Partial" in plan
    assert "Python" not in plan and "SinglePartition" not in plan
