"""Test the live scoreboard's execution cost and edge case handling. All plays are synthetic."""

import pytest
from pyspark.sql.functions import expr

from scorebook.sources.parts import ID_RANGE_SETTING
from scorebook.streaming.scoreboard import LiveScores
from tests.support import (
    feed,
    generate_play_logs,
    collect_sorted_rows,
    collect_stage_metrics,
    using,
)


def make_scoreboard(spark, job_dir, game_ids):
    games = [
        {"game_id": game_id, "home_team_id": 0, "away_team_id": 1}
        for game_id in game_ids
    ]
    return LiveScores(spark, job_dir, feed(spark, "games", games))


def make_plays_df(spark, *plays):
    columns = ("game_id", "play_number", "revision", "period", "team_id", "pts")
    return feed(
        spark, "plays", [dict(zip(columns, play, strict=True)) for play in plays]
    )


def test_batch_replay_shuffles_all_plays_once_then_only_scoring_plays(spark, tmp_path):
    scoreboard = make_scoreboard(spark, tmp_path, range(20))
    plays_df = generate_play_logs(spark, games=20).withColumn(
        "pts", expr("if(play_number % 4 = 0, 2, 0)")
    )
    scoreboard.log.append(plays_df, batch_id=0)
    shuffle_counts = [
        stage.shuffleWriteRecords()
        for stage in collect_stage_metrics(
            spark, lambda: scoreboard.apply(plays_df, batch_id=0)
        )
    ]
    assert sorted(count for count in shuffle_counts if count > 100) == [2020, 8000]
    assert collect_sorted_rows(scoreboard.read()) == [
        (game_id, 400, 1, 200, 0, 200, 0, 0) for game_id in range(20)
    ]


def test_large_ordered_batch_is_logged_without_shuffle_or_sort(spark, tmp_path):
    with using(spark, {ID_RANGE_SETTING: "5"}):
        scoreboard = make_scoreboard(spark, tmp_path, range(20))
    scoreboard.log.min_task_rows = 1000
    stages = collect_stage_metrics(
        spark, lambda: scoreboard.apply(generate_play_logs(spark, games=20), batch_id=0)
    )
    [write_stage] = [stage for stage in stages if stage.outputRecords() == 8000]
    assert (write_stage.shuffleReadRecords(), write_stage.peakExecutionMemory()) == (
        0,
        0,
    )
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
    scoreboard.apply(make_plays_df(spark, (7, 2, 2, 1, 0, 3)), batch_id=1)
    assert collect_sorted_rows(scoreboard.read(), "play_count", "home_pts") == [
        (400, 398)
    ] * 19 + [(400, 399)]


@pytest.mark.parametrize(
    ("parts", "min_task_rows"), [(2, 100_000), (40, 1000)], ids=["small", "scattered"]
)
def test_small_or_unclustered_batch_writes_one_file_per_partition(
    spark, tmp_path, parts, min_task_rows
):
    with using(spark, {ID_RANGE_SETTING: "1"}):
        log = make_scoreboard(spark, tmp_path, []).log
    log.min_task_rows = min_task_rows
    plays_df = generate_play_logs(spark, games=parts).repartition(3)
    assert len(log.append(plays_df, batch_id=0, from_files=True).inputFiles()) == parts


def test_ties_and_scoreless_plays_are_not_lead_changes_until_corrected(
    spark, tmp_path, either_size
):
    scoreboard = make_scoreboard(spark, tmp_path, [1])
    # The home team leads by 2, 2, 0, 0, 2, -1, -1, -1, 1 and then 1 for the remaining plays.
    team_points = [
        (0, 2),
        (1, None),
        (1, 2),
        (0, 0),
        (0, 2),
        (1, 3),
        (None, 2),
        (7, 2),
        (1, -2),
        *[(0, 0)] * 6,
    ]
    plays = [
        (1, play_number, 1, 1 + play_number // 12, *play)
        for play_number, play in enumerate(team_points, 1)
    ]
    scoreboard.apply(make_plays_df(spark, *plays, *plays), batch_id=0)
    assert collect_sorted_rows(scoreboard.read()) == [(1, 15, 2, 4, 3, 2, 1, 2)]
    corrections = [
        (1, 6, 2, 1, 1, 0),
        *[(1, play_number, 2, 2, 1, 1) for play_number in range(10, 15)],
    ]
    scoreboard.apply(make_plays_df(spark, *corrections), batch_id=1)
    scoreboard.apply(make_plays_df(spark), batch_id=2)
    assert collect_sorted_rows(scoreboard.read()) == [(1, 15, 2, 4, 5, 4, 1, 1)]


def test_handles_scoreless_games_and_null_or_duplicate_ids(spark, tmp_path):
    scoreboard = make_scoreboard(spark, tmp_path, [1, 2, 3, 3, None])
    scoreless_plays = [(1, 1, 1, 1, 0, 0), (1, 2, 1, None, None, None)]
    null_number_plays = [(2, None, 1, 4, 0, 0), (2, 1, 1, 1, 1, 3)]
    duplicate_game_plays = [(3, 1, 1, 1, 0, 2), (3, 2, 1, 2, 1, 0)]
    unmatched_plays = [(4, 1, 1, 1, 0, 2), (None, 1, 1, 1, 0, 2)]
    scoreboard.apply(
        make_plays_df(
            spark,
            *scoreless_plays,
            *null_number_plays,
            *duplicate_game_plays,
            *unmatched_plays,
        ),
        batch_id=0,
    )
    assert collect_sorted_rows(scoreboard.read()) == [
        (1, 2, None, 0, 0, 0, 0, 0),
        (2, 2, 1, 0, 3, 0, 3, 0),
        (3, 4, 2, 4, 0, 4, 0, 0),
    ]
