"""Shared Spark session and data directory fixtures."""

import os
from pathlib import Path

import pytest

from tests import awkward_tables
from wardlake.scaling.settings import MAX_BROADCAST_ROWS, SMALL_GROUP_ROWS
from wardlake.session import get_spark_session
from wardlake.storage.lake import Lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = get_spark_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.default.parallelism": "2",
            "spark.driver.memory": "6g",
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark):
    """Create a session with a 12-row hot key threshold and a time zone with a midnight DST gap."""
    session = spark.newSession()
    session.conf.set(SMALL_GROUP_ROWS, 12)
    session.conf.set(MAX_BROADCAST_ROWS, 4)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.session.timeZone", "America/Santiago")
    return session


@pytest.fixture(scope="session")
def uncoalesced(spark):
    """Create a session with AQE partition coalescing disabled so tests can measure skew."""
    session = spark.newSession()
    session.conf.set(SMALL_GROUP_ROWS, 100)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward_tables.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return awkward_tables.write(tmp_path_factory.mktemp("empty"), size=0)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))
