"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings

from scorebook.schemas import FEEDS
from scorebook.session import build_session
from tests import awkward
from tests.support import LARGE_TABLE_CONF, using, write_feed

# Every Hypothesis example runs Spark jobs, so limit the number of examples and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    folder = tmp_path_factory.getbasetemp() / "spark"
    session = build_session(
        "scorebook-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # The tests run thousands of tiny jobs, so tune for small buffers and memory reuse.
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn512m -XX:ReservedCodeCacheSize=512m",
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "4",
            "spark.default.parallelism": "3",
            "spark.stage.maxConsecutiveAttempts": "100",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(folder / "checkpoints"),
            "spark.sql.warehouse.dir": str(folder / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_data(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small_data(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def medium_data(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    for name, rows in awkward.generate_feeds().items():
        write_feed(folder, name, rows)
    return str(folder)


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in FEEDS:
        write_feed(folder, name, [])
    return str(folder)


@pytest.fixture
def as_if_large(spark):
    with using(spark, LARGE_TABLE_CONF):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request, spark):
    with using(spark, LARGE_TABLE_CONF if request.param == "large" else {}):
        yield
