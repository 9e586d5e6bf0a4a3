"""The operators that shuffle give the same answers when the shuffle outputs that executors hold keep being lost."""

import threading
from concurrent.futures import ThreadPoolExecutor

from scorebook.llm import queries
from tests.support import LARGE_TABLE_CONF, assert_same_rows, using
from tests.test_resilience import count_failed_attempts, lose_shuffle_outputs

SHUFFLE_QUERIES = (
    queries.deduplicated_lines,
    queries.archived_pages,
    queries.near_duplicate_groups,
    queries.secret_findings,
    queries.benchmark_leaks,
)


def test_lost_shuffle_outputs_do_not_change_the_answers(spark, tiny_data):
    def run_all(group):
        def run(query):
            spark.sparkContext.setJobGroup(group, query.__name__)
            return query(spark, tiny_data).collect()

        with ThreadPoolExecutor(len(SHUFFLE_QUERIES)) as pool:
            return list(pool.map(run, SHUFFLE_QUERIES))

    calm = run_all("calm texts")
    stop = threading.Event()
    with using(spark, LARGE_TABLE_CONF), ThreadPoolExecutor(1) as background:
        background.submit(lose_shuffle_outputs, spark, stop)
        stormy = run_all("stormy texts")
        stop.set()
    assert count_failed_attempts(spark, "stormy texts") > 0
    for found, expected in zip(stormy, calm, strict=True):
        assert_same_rows(found, expected)
