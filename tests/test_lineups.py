"""Shuffle cost tests for lineup ratings."""

from scorebook.reports.lineups import lineup_ratings
from tests.support import generate_play_logs, sort_rows, count_shuffled_rows, using


def test_plays_are_shuffled_once_for_possessions_and_once_for_lineup_join(spark):
    plays_df = generate_play_logs(spark, games=10)
    ratings = []
    with using(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffled_rows = count_shuffled_rows(
            spark, lambda: ratings.extend(lineup_ratings(plays_df).collect())
        )
    expected_stats = (1990, 3980, 1990, 3980, 0.0)
    assert sort_rows(ratings) == [
        ("2024-25", 0, "0,1,2,3,4", *expected_stats),
        ("2024-25", 1, "5,6,7,8,9", *expected_stats),
    ]
    assert shuffled_rows < 2.1 * plays_df.count()
