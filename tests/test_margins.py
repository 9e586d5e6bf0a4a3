"""Partitioning tests for the running score margin computation."""

from datetime import timedelta

from scorebook.models.teams import forecast_wins
from scorebook.operators.lookup import SMALL_TABLE_SETTING
from scorebook.operators.skew import TASK_BYTES_SETTING
from scorebook.plans.possessions import current_plays
from scorebook.season import MARCH_REPORT
from tests.support import feed, generate_play_logs, collect_stage_metrics, using


def test_forecast_wins_sorts_plays_in_bounded_partitions(spark):
    plays_df = generate_play_logs(spark, games=20)
    game_result = {"home_team_id": 0, "away_team_id": 1, "home_pts": 2, "away_pts": 0}
    games_df = feed(
        spark,
        "games",
        [
            game_result | {"game_id": n, "game_date": MARCH_REPORT + timedelta(n)}
            for n in range(20)
        ],
    )
    conf = {
        TASK_BYTES_SETTING: "50000",
        SMALL_TABLE_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with using(spark, conf):
        stages = collect_stage_metrics(
            spark,
            lambda: forecast_wins(current_plays(plays_df), games_df, MARCH_REPORT),
        )
    sort_task_counts = [
        stage.numTasks() for stage in stages if stage.shuffleReadRecords() >= 8000
    ]
    assert len(sort_task_counts) == 2 and min(sort_task_counts) >= 12
