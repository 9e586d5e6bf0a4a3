"""Tests for the shuffle cost of the player availability forecast."""

from scorebook.models.availability import forecast_availability
from scorebook.operators.lookup import SMALL_TABLE_SETTING
from scorebook.season import MARCH_REPORT
from tests.support import feed, count_shuffled_rows, using


def test_lines_are_shuffled_at_most_twice_without_calendar_broadcast(spark):
    date_exprs = (
        "'2024-25' AS season",
        f"DATE '{MARCH_REPORT}' + int(1 + id % 100) AS game_date",
    )
    games_df = spark.range(100).selectExpr(
        "id AS game_id",
        *date_exprs,
        "1L AS home_team_id",
        "2L AS away_team_id",
        "90 AS home_pts",
        "80 AS away_pts",
    )
    lines_df = spark.range(20_000).selectExpr(
        *(
            "id AS line_id",
            *date_exprs,
            "id DIV 100 AS player_id",
            "1L AS team_id",
            "false AS is_guest",
        ),
        *[f"5 AS {name}" for name in ("pts", "fta", "fga", "tov", "secs")],
    )
    feeds = (lines_df, games_df, feed(spark, "injury_reports", []))
    forecasts = []
    with using(
        spark, {SMALL_TABLE_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        num_shuffled = count_shuffled_rows(
            spark, lambda: forecasts.append(forecast_availability(*feeds, MARCH_REPORT))
        )
    assert forecasts[0].predictions.count() == 200 * 99
    assert num_shuffled < 2.5 * 20_000
