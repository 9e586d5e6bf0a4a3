"""Tests for per-league player ranking: query plan cost and edge cases. All game log lines are synthetic."""

from scorebook.plans import totals
from scorebook.plans.lines import current_lines
from scorebook.plans.queries import rank_totals
from scorebook.schemas import PLAYER_DETAILS
from scorebook.sources.scratch import materialize
from tests.support import game_log, get_physical_plan, collect_sorted_rows


def test_ranking_prunes_player_detail_columns_and_aggregates_once(
    spark, awkward_data, monkeypatch
):
    plans = []

    def spy_materialize(df):
        plans.append(get_physical_plan(df))
        return materialize(df)

    monkeypatch.setattr(totals, "materialize", spy_materialize)
    rank_totals(spark, awkward_data)
    [plan] = plans
    assert not [name for name in (*PLAYER_DETAILS, "game_date") if name in plan]
    assert plan.partition("\n\n")[0].count("Exchange") == 2


def test_ranking_handles_renamed_players_and_null_or_duplicate_ids(spark, either_size):
    log_df = game_log(
        spark,
        {"line_id": 1, "player_name": "one", "pts": 5},
        {"line_id": 1, "player_name": "one", "pts": 5},
        {"line_id": 2, "player_name": "ONE", "team_id": 2, "game_date": None, "pts": 5},
        {"line_id": 3, "pts": 50},
        {"line_id": 3, "revision": 2, "player_id": 2, "pts": 10, "fgm": 0, "fga": 1},
        {"line_id": None, "player_id": None, "pts": 11},
        {"line_id": 4, "player_id": 3},
        {"line_id": 5, "season": None, "league_id": None},
    )
    columns = ("league_id", "player_id", "gp_rank", "pts_rank", "fg_pct_rank")
    assert collect_sorted_rows(
        totals.league_ranks(current_lines(log_df)), *columns
    ) == [
        (None, 1, 1, 1, 1),
        (1, None, 2, 1, 2),
        (1, 1, 1, 2, 2),
        (1, 2, 2, 2, 1),
        (1, 3, 2, 4, 2),
    ]


def test_empty_input_returns_no_ranks(spark):
    assert totals.league_ranks(game_log(spark)).isEmpty()
