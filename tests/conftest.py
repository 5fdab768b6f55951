"""Shared pytest fixtures for the Spark session and test data directories."""

import os
import sys
from pathlib import Path

import pytest

from tests.made_up import write_dirty_copy
from tieout.session import start_session
from tieout.sizing import ROWS_PER_TASK, SMALL_INPUT_BYTES
from tieout.sources.locations import Location

# Without its native library, Hadoop spawns a process for every local file it creates.
VFORK_JVM_OPTION = (
    " -Djdk.lang.Process.launchMechanism=vfork" if sys.platform == "linux" else ""
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(scratch_dir / "shared"),
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.warehouse.dir": str(scratch_dir / "catalog"),
        "spark.ui.showConsoleProgress": "false",
        # The remaining settings only reduce the overhead of thousands of tiny jobs on local files.
        "spark.buffer.pageSize": "1m",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn512m"
        + VFORK_JVM_OPTION,
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        "spark.sql.ui.explainMode": "simple",
    }
    session = start_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def folder(spark, tmp_path):
    """Return an empty per-test temporary directory."""
    return Location(spark, str(tmp_path))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values for the duration of the test."""
    overridden_keys = set()

    def set_conf(overrides):
        overridden_keys.update(overrides)
        for key, value in overrides.items():
            spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def hot_paths(settings):
    """Treat every input as large and every key with more than five rows as a hot key."""
    settings({ROWS_PER_TASK: 5, SMALL_INPUT_BYTES: 0})


@pytest.fixture(params=["ordinary", "hot"])
def both_paths(request):
    """Run the test once with the default config and once with ``hot_paths``."""
    if request.param == "hot":
        request.getfixturevalue("hot_paths")


@pytest.fixture(scope="session")
def tiny_data():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def small_data():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tiny_data, tmp_path_factory):
    """Write a copy of the tiny dataset with nulls, duplicates and edge-case values added."""
    return write_dirty_copy(tiny_data, tmp_path_factory.mktemp("awkward"))
