"""Test the execution cost of merging revised stat lines into the stored game log."""

from scorebook.jobs.revisions import load_game_log, read_lines
from tests.support import collect_stage_metrics


def test_input_batch_is_not_sorted_before_shuffle(spark, tmp_path):
    batch_df = spark.range(20_200).selectExpr(
        "id % 20000 AS line_id",
        "1 + id DIV 20000 AS revision",
        "'2024-25' AS season",
        "DATE '2025-01-05' AS game_date",
    )
    stages = collect_stage_metrics(spark, lambda: load_game_log(batch_df, tmp_path))
    scan_stages = [
        stage
        for stage in stages
        if stage.inputRecords() and stage.shuffleWriteRecords() >= 20_000
    ]
    assert [stage.peakExecutionMemory() for stage in scan_stages] == [0]
    assert read_lines(spark, tmp_path).count() == 20_000
