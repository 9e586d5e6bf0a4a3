"""Partitioning tests for loading plays and deriving possessions."""

from scorebook.jobs.revisions import load_plays
from scorebook.operators.skew import TASK_BYTES_SETTING
from scorebook.plans.possessions import possessions
from tests.support import generate_play_logs, collect_stage_metrics, using


def test_plays_are_sorted_only_after_shuffle_into_bounded_partitions(spark, tmp_path):
    plays_df = generate_play_logs(spark, games=20)
    rows = []
    with using(spark, {TASK_BYTES_SETTING: "50000"}):
        stages = collect_stage_metrics(
            spark,
            lambda: rows.extend(
                possessions(load_plays(plays_df, tmp_path).read()).collect()
            ),
        )
    assert len(rows) == 20 * 398
    scan_stages = [
        stage
        for stage in stages
        if stage.inputRecords() and stage.shuffleWriteRecords() >= len(rows)
    ]
    window_stages = [
        stage
        for stage in stages
        if stage.shuffleReadRecords() >= len(rows) and not stage.outputRecords()
    ]
    assert [stage.peakExecutionMemory() for stage in scan_stages] == [0, 0]
    assert len(window_stages) == 2 and all(
        stage.numTasks() >= 12 for stage in window_stages
    )
