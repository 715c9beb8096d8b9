import os
from pathlib import Path

import pytest

from cartwright.session import build_session
from cartwright.sources.feeds import ALL_FEEDS
from cartwright.sources.lakehouse import Lakehouse
from tests.feeds import generate_edge_case_rows, write_feed
from tests.scaling import huge_data_paths


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with DST, which must not affect any result."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples):
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(samples):
    return str(samples / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    for feed in ALL_FEEDS:
        rows = generate_edge_case_rows(feed)
        for part in range(3):
            write_feed(data_dir, feed, rows[part::3], part)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for feed in ALL_FEEDS:
        write_feed(data_dir, feed, [])
    return str(data_dir)


@pytest.fixture
def lake(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("lake")
    return Lakehouse(spark, str(root), f"{root.name}_")


@pytest.fixture
def settings(spark):
    """Override Spark config values for one test and restore them afterwards."""
    previous_values = []

    def set_conf(key, value):
        previous_values.append((key, spark.conf.get(key)))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in reversed(previous_values):
        spark.conf.set(key, value)


@pytest.fixture
def as_if_huge(spark):
    with huge_data_paths(spark):
        yield
