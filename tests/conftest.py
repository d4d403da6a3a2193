"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from speedmend.operators.lookup import BROADCAST_CONFIG_KEY
from speedmend.session import build_session
from tests import odd_network
from tests.frames import setting


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "6g",
            # Test jobs are too short to benefit from the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.maxMetadataStringLength": "500",
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session time zone, so use one with an unusual UTC offset.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_folder() -> str:
    """Return the directory of a realistic sample network with a few hundred segments."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small synthetic network with nulls, duplicates and extreme values, and return its directory."""
    return odd_network.write_tables(
        tmp_path_factory.mktemp("odd"), odd_network.tables()
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write an empty version of every table and return the directory."""
    return odd_network.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def no_broadcasts() -> Iterator[None]:
    """Disable broadcast joins to simulate a network whose lookup tables are too large to broadcast."""
    with setting(BROADCAST_CONFIG_KEY, "0"), setting(
        "spark.sql.autoBroadcastJoinThreshold", "-1"
    ):
        yield
