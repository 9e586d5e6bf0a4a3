"""Test that jobs return the same results when executors repeatedly lose their shuffle outputs."""

import threading
from concurrent.futures import ThreadPoolExecutor

import pytest

from scorebook.queries import available_queries
from tests.support import LARGE_TABLE_CONF, assert_same_rows, using

# These queries rely on file position ordering, sampled range boundaries, iteration or streaming.
FAILURE_SENSITIVE_QUERIES = (
    "metadata_job",
    "weekly_metadata_refresh",
    "game_log_load",
    "career_totals",
    "scoring_streaks",
    "teammate_network",
    "team_strength",
    "stream_season_totals",
)


def lose_shuffle_outputs(spark, stop):
    """Simulate executor loss up to 30 times. In local mode, a single executor holds all shuffle outputs."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    for _ in range(30):
        if not stop.wait(0.7):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def count_failed_attempts(spark, job_group):
    tracker = spark.sparkContext.statusTracker()
    jobs = filter(None, map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group)))
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    return sum(stage.currentAttemptId + stage.numFailedTasks for stage in stages)


@pytest.fixture(scope="module")
def outcomes(spark, tiny_data):
    def run_query(name, job_group):
        spark.sparkContext.setJobGroup(job_group, name)
        return available_queries()[name](spark, tiny_data).collect()

    def run_all_queries(job_group):
        with ThreadPoolExecutor(4) as pool:
            return {
                name: pool.submit(run_query, name, job_group)
                for name in FAILURE_SENSITIVE_QUERIES
            }

    stop = threading.Event()
    with using(spark, LARGE_TABLE_CONF), ThreadPoolExecutor(1) as background_pool:
        baseline_runs = run_all_queries("calm")
        fault_injection = background_pool.submit(lose_shuffle_outputs, spark, stop)
        shuffle_loss_runs = run_all_queries("stormy")
        stop.set()
    fault_injection.result()
    assert count_failed_attempts(spark, "stormy") > 0
    return baseline_runs, shuffle_loss_runs


@pytest.mark.parametrize("name", FAILURE_SENSITIVE_QUERIES)
def test_lost_shuffle_outputs_do_not_change_results(outcomes, name):
    baseline_runs, shuffle_loss_runs = outcomes
    assert_same_rows(shuffle_loss_runs[name].result(), baseline_runs[name].result())
