"""Tests for reports and rules against hand-calculated results, covering ties, nulls and missing profiles."""

from datetime import date

import pytest

from scorebook.plans import totals
from scorebook.plans.archive import (
    current_profiles,
    current_stats,
    profiles_by_load,
    stats_by_load,
)
from scorebook.plans.lines import Scope, scope_sizes
from scorebook.reports import dashboard, queries, versions
from scorebook.schemas import PLAYER_METADATA, PLAYER_STATS
from scorebook.sources.scratch import stage
from tests.support import (
    archive,
    feed,
    game_log,
    get_physical_plan,
    collect_sorted_rows,
    table,
)

MARCH, APRIL, MAY = (date(2025, month, 1) for month in (3, 4, 5))


def make_archive_records(spark, feed_name, columns, *rows):
    column_names = ["run_date", *columns.split()]
    raw_rows = [
        [run_date, *(None if value is None else str(value) for value in values)]
        for run_date, *values in rows
    ]
    return archive(
        spark,
        feed_name,
        *(dict(zip(column_names, row, strict=True)) for row in raw_rows),
    )


@pytest.fixture(scope="module")
def stats(spark):
    # Ada's 25.04 and Ben's 24.96 points per game both round to 25.0. Dov has no games, so his averages are null.
    players = [
        (1, "Ada", 25, 626, 50, 400),
        (2, "Ben", 25, 624, 25, 0),
        (3, "Cy", 10, 200, 10, 100),
    ]
    players += [(4, "Dov", 0, 999, 0, None), (5, "Eli", 10, None, 30, 10)]
    raw_df = make_archive_records(
        spark,
        "raw_stats",
        "player_id player_name gp pts tov fga",
        *((MARCH, *row) for row in players),
    )
    return stage(current_stats(raw_df))


@pytest.fixture(scope="module")
def profiles(spark):
    rows = (MARCH, 1, "Velmora"), (MARCH, 3, None), (MARCH, 9, "Ostrel")
    return stage(
        current_profiles(
            make_archive_records(spark, "raw_metadata", "player_id country", *rows)
        )
    )


def test_top_scorer_includes_ties_and_players_without_profiles(stats, profiles):
    assert collect_sorted_rows(dashboard.top_scorer(stats, profiles)) == [
        ("Ada", 25.0, "Velmora"),
        ("Ben", 25.0, None),
    ]
    assert (
        collect_sorted_rows(
            dashboard.top_scorer(stats.filter("player_id > 3"), profiles)
        )
        == []
    )


def test_maxima_ignore_nulls_and_include_ties(stats):
    assert collect_sorted_rows(
        dashboard.rate_maxima(stats), "pts_per_game", "tov_per_game", "reb_per_game"
    ) == [(25.0, 3.0, None)]
    assert collect_sorted_rows(dashboard.rows_at_max(stats)) == [
        ("pts_per_game", 1, "Ada", 25.0),
        ("pts_per_game", 2, "Ben", 25.0),
        ("pts_per_shot", 3, "Cy", 2.0),
        ("tov_per_game", 5, "Eli", 3.0),
    ]


def test_leaderboard_counts_ties_toward_limit_and_ranks_turnovers_ascending(stats):
    assert collect_sorted_rows(
        dashboard.leaderboard(stats, places=2),
        "criterion",
        "place",
        "player_name",
        "metric_value",
    ) == [
        ("pts_per_game", 1, "Ada", 25.0),
        ("pts_per_game", 1, "Ben", 25.0),
        ("pts_per_shot", 1, "Cy", 2.0),
        ("pts_per_shot", 2, "Ada", 1.57),
        ("tov_per_game", 1, "Ben", 1.0),
        ("tov_per_game", 1, "Cy", 1.0),
    ]


def test_views_keep_players_without_profiles(stats, profiles):
    enriched = collect_sorted_rows(
        dashboard.enrich_profile(stats, profiles), "player_id", "country", "has_profile"
    )
    assert enriched == [
        (1, "Velmora", True),
        (2, None, False),
        (3, None, True),
        (4, None, False),
        (5, None, False),
    ]
    averages = collect_sorted_rows(
        dashboard.totals_report(stats, profiles), "player_id", "pts", "pts_per_game"
    )
    assert averages == [
        (1, 626, 25.0),
        (2, 624, 25.0),
        (3, 200, 20.0),
        (4, 999, None),
        (5, None, None),
    ]
    efficiency = collect_sorted_rows(
        dashboard.efficiency_report(stats, profiles), "player_id", "pts_per_shot"
    )
    assert efficiency == [(1, 1.57), (3, 2.0), (5, None)]


def test_points_added_requires_player_in_both_versions_and_uses_older_name(spark):
    schema_ddl = "player_id bigint, player_name string, pts int"
    old_df = table(
        spark,
        schema_ddl,
        [(1, "old", 10), (2, "b", 9), (3, "c", None), (4, "gone", 1), (6, "f", -5)],
    )
    new_df = table(
        spark,
        schema_ddl,
        [(1, "new", 25), (2, "b", 7), (3, "c", 4), (5, "came", 1), (6, "f", 2**31 - 1)],
    )
    deltas = collect_sorted_rows(
        versions.points_added(old_df, new_df), "player_name", "new_pts_scored"
    )
    assert deltas == [("b", -2), ("c", None), ("f", 2**31 + 4), ("old", 15)]


def test_points_by_version_matches_name_until_row_is_replaced(spark):
    rows = (
        (MARCH, 1, "Ada", 10),
        (APRIL, 2, "Ada", 5),
        (APRIL, 3, "ada", 7),
        (MAY, 1, "Ada Lind", 30),
    )
    raw_df = make_archive_records(
        spark, "raw_stats", "player_id player_name pts", *rows
    )
    result_df = versions.points_by_version(
        stats_by_load(raw_df), raw_df.select("run_date"), "Ada"
    )
    expected = [(MARCH, 1, 10), (APRIL, 1, 10), (APRIL, 2, 5), (MAY, 2, 5)]
    assert (
        collect_sorted_rows(result_df, "version_date", "player_id", "pts") == expected
    )


def test_stats_join_to_profile_as_of_run_date(spark):
    stats_df = stats_by_load(
        make_archive_records(
            spark, "raw_stats", "player_id", (MARCH, 1), (APRIL, 1), (MAY, 1)
        )
    )
    profiles_df = make_archive_records(
        spark,
        "raw_metadata",
        "player_id team_name",
        (APRIL, 1, "Owls"),
        (date(2025, 5, 2), 1, "Foxes"),
    )
    joined_df = versions.profile_at_load(stats_df, profiles_by_load(profiles_df))
    assert collect_sorted_rows(joined_df, "run_date", "team_name") == [
        (MARCH, None),
        (APRIL, "Owls"),
        (MAY, "Owls"),
    ]


def test_scope_sizes_count_distinct_games_and_players(spark):
    lines = [
        {"game_date": MARCH},
        {"game_date": MARCH, "player_id": 2},
        {"game_date": APRIL, "game_id": 2},
    ]
    sizes_df = scope_sizes(
        game_log(spark, *lines, {"season": "2023-24", "game_id": 3}),
        Scope("2024-25", date_to=MARCH),
    )
    assert collect_sorted_rows(sizes_df.drop("season_type")) == [
        (None, None, 4, 3, 2),
        (None, MARCH, 3, 2, 2),
        ("2024-25", None, 3, 2, 2),
        ("2024-25", MARCH, 2, 1, 2),
    ]


def test_fantasy_score_ties_are_unaffected_by_floating_point_error(spark):
    stat_rows = [(0, 6), (6, 1), (7, None)]
    lines_df = game_log(
        spark,
        *(
            {"player_id": n, "pts": pts, "reb": reb}
            for n, (pts, reb) in enumerate(stat_rows)
        ),
    )
    rules = [
        {"scheme": "decimal", "pts_weight": 1.0, "reb_weight": 1.2},
        {"scheme": "tiny", "reb_weight": 2.0**-60},
    ]
    scores_df = totals.fantasy_scores(lines_df, feed(spark, "scoring_rules", rules))
    assert collect_sorted_rows(
        scores_df, "scheme", "player_id", "fantasy_pts", "score_rank"
    ) == [
        *[("decimal", 0, 7.2, 1), ("decimal", 1, 7.2, 1), ("decimal", 2, 7.0, 3)],
        *[("tiny", 0, 6 * 2.0**-60, 1), ("tiny", 1, 2.0**-60, 2), ("tiny", 2, 0.0, 3)],
    ]


def test_ranks_leave_gaps_after_ties_and_order_turnovers_ascending(spark):
    stat_rows = [(1, 20, 3), (1, 20, 1), (1, 5, 3), (2, 1, 9)]
    columns = ("player_id", "league_id", "pts", "tov")
    lines_df = game_log(
        spark,
        *(
            dict(zip(columns, (n, *row), strict=True))
            for n, row in enumerate(stat_rows)
        ),
    )
    ranks = collect_sorted_rows(
        totals.league_ranks(lines_df), "player_id", "pts_rank", "tov_rank"
    )
    assert ranks == [(0, 1, 2), (1, 1, 1), (2, 3, 2), (3, 1, 1)]


def test_totals_use_latest_player_details_without_sorting_input(spark):
    earlier_line = {
        "line_id": 2**63 - 1,
        "game_date": MARCH,
        "player_name": "earlier",
        "pts": 1,
    }
    same_day_lines = [
        {"line_id": n - 2**63, "game_date": APRIL, "player_name": f"line {n}", "pts": 2}
        for n in (1, 0)
    ]
    totals_df = totals.player_totals(game_log(spark, earlier_line, *same_day_lines))
    plan_tree = get_physical_plan(totals_df).partition("\n\n")[0]
    assert plan_tree.rindex("Sort") < plan_tree.index("HashAggregate")
    assert collect_sorted_rows(totals_df, "player_name", "gp", "pts") == [
        ("line 1", 3, 5)
    ]


def test_view_sql_registers_both_tables_with_full_schemas(spark, tiny_data):
    queries.view_sql(spark, tiny_data)
    for name, schema in {
        "player_stats": PLAYER_STATS,
        "player_metadata": PLAYER_METADATA,
    }.items():
        assert spark.table(name).schema.simpleString() == schema.simpleString()
    assert spark.sql("SELECT min(pts_per_game_rank) FROM player_stats").first()[0] == 1
