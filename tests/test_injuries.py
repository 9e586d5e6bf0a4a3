"""Tests for counting games missed through injury: shuffle cost and edge cases. All reports are synthetic."""

from datetime import date, datetime

from scorebook.plans.injuries import injury_spells, read_statuses
from tests.support import (
    feed,
    game_log,
    collect_sorted_rows,
    count_shuffled_rows,
    using,
)

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def make_injury_reports_df(spark, *reports):
    rows = [
        {
            "report_id": report_id,
            "player_id": player_id,
            "team_id": team_id,
            "status": status,
        }
        | {"reported_at": day and datetime(2025, 3, day, 9)}
        for report_id, player_id, team_id, day, status in reports
    ]
    return read_statuses(feed(spark, "injury_reports", rows))


def make_games_df(spark, *games):
    rows = [
        {
            "game_id": game_id,
            "game_date": day and date(2025, 3, day),
            "home_team_id": home_id,
            "away_team_id": away_id,
        }
        | {"home_pts": 90, "away_pts": 80}
        for game_id, day, home_id, away_id in games
    ]
    return feed(spark, "games", rows)


def get_games_missed_and_shuffle_count(spark, *inputs):
    games_missed = []
    with using(spark, NO_AUTOMATIC_BROADCAST):
        return games_missed, count_shuffled_rows(
            spark,
            lambda: games_missed.extend(
                collect_sorted_rows(injury_spells(*inputs), "games_missed")
            ),
        )


def test_lines_are_shuffled_once(spark):
    games_df = make_games_df(spark, *[(day, day, 1, 2) for day in range(1, 21)])
    lines_df = spark.range(10_000).selectExpr(
        "1 + id % 10 AS game_id", "id DIV 10 AS player_id"
    )
    games_missed, num_shuffled = get_games_missed_and_shuffle_count(
        spark, make_injury_reports_df(spark, (1, 1, 1, 5, "out")), games_df, lines_df
    )
    assert games_missed == [(10,)]
    assert num_shuffled < 11_000


def test_many_team_games_per_day_do_not_cause_join_explosion(spark):
    reports_df = make_injury_reports_df(
        spark, *[(player_id, player_id, 1, 1, "out") for player_id in range(300)]
    )
    games_df = make_games_df(spark, *[(game_id, 2, 1, 2) for game_id in range(300)])
    lines_df = spark.range(300).selectExpr("id AS game_id", "id AS player_id")
    games_missed, num_shuffled = get_games_missed_and_shuffle_count(
        spark, reports_df, games_df, lines_df
    )
    assert games_missed == [(299,)] * 300
    assert num_shuffled < 300 * 30


def test_games_missed_with_null_and_duplicate_ids(spark, either_size):
    reports_df = make_injury_reports_df(
        spark,
        *[
            (1, 1, 1, 1, "out"),
            (2, 1, 1, 1, "available"),
            (3, 1, 1, 1, "out"),
            (4, 1, 1, 3, "available"),
        ],
        *[(5, 1, 2, 3, "out"), (5, 1, 2, 3, "out")],
        *[
            (6, None, 1, 1, "out"),
            (7, 2, None, 1, "out"),
            (8, 3, 1, None, "out"),
            (None, 4, 1, 1, "out"),
        ],
    )
    duplicate_games = [(2, 2, 1, 2)] * 6
    conflicting_games = [(3, 3, 1, 2), (3, 4, 2, 2)]
    games_df = make_games_df(
        spark,
        (1, 1, 1, None),
        *duplicate_games,
        *conflicting_games,
        (None, 5, 1, 2),
        (4, None, 1, 2),
    )
    appearances = [
        (2, 1),
        (2, 1),
        (3, 1),
        (4, 1),
        (None, 1),
        (1, None),
        (2, None),
        (3, 4),
    ]
    lines_df = game_log(
        spark,
        *[
            {"game_id": game, "player_id": player, "team_id": 9}
            for game, player in appearances
        ],
    )
    games_missed = collect_sorted_rows(
        injury_spells(reports_df, games_df, lines_df), "first_report_id", "games_missed"
    )
    assert games_missed == [(None, 8), (1, 0), (3, 1), (5, 1), (6, 2), (7, 1), (8, 0)]


def test_games_missed_without_lines_or_games(spark):
    reports_df = make_injury_reports_df(
        spark, (1, 1, 1, 1, "out"), (2, 2, None, 1, "out")
    )
    empty_lines_df = game_log(spark)
    assert collect_sorted_rows(
        injury_spells(reports_df, make_games_df(spark, (1, 1, 1, 2)), empty_lines_df),
        "games_missed",
    ) == [(0,), (1,)]
    assert collect_sorted_rows(
        injury_spells(reports_df, make_games_df(spark), empty_lines_df), "games_missed"
    ) == [(0,), (0,)]
