"""Shared fixtures: a local Spark session and the test data directories."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from lendmill.operators.skew import BLOCK_ROWS_SETTING
from lendmill.session import build_session
from tests import awkward_data

pytest.register_assert_rewrite("tests.compare")

# The tests run many tiny queries, for which the JVM's optimizing JIT compiler costs more than it saves.
_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


def pytest_collection_modifyitems(items: list[pytest.Item]) -> None:
    """Mark every test that does not need a Spark session as ``fast``."""
    for item in items:
        if "spark" not in item.fixturenames:
            item.add_marker(pytest.mark.fast)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a Spark session in a time zone with daylight saving time, to expose time-zone-dependent results."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "lendmill tests",
        {
            # Retry failed tasks once, to mimic task retries on a cluster.
            "spark.master": "local[*,2]",
            "spark.driver.extraJavaOptions": _JVM_OPTIONS,
            "spark.driver.memory": "4g",
            # Most query plans are rerun on different data, and their explain output is unused.
            "spark.sql.codegen.cache.maxEntries": "4000",
            "spark.sql.ui.explainMode": "simple",
            # Every sort and aggregation first zeroes a memory page, which is many megabytes by default.
            "spark.buffer.pageSize": "1m",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Australia/Lord_Howe",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.checkpoint.dir": str(temp_dir / "shared"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override Spark config for one test. Keys are unset on teardown, so they must start at their defaults."""
    overridden_keys = []

    def set_conf(key: str, value: str) -> None:
        overridden_keys.append(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def cluster_paths(configure: Callable[[str, str], None]) -> None:
    """Exercise the large-scale code paths on small data by splitting hot keys and disabling auto-broadcast joins."""
    configure(BLOCK_ROWS_SETTING, "7")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample data at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root: Path) -> str:
    """Return the path of the smallest sample dataset."""
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root: Path) -> str:
    """Return the path of a sample dataset large enough for model training."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Generate tables with nulls, ties, duplicates, boundary values and heavy skew on one customer."""
    return awkward_data.write_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Generate all six tables with no rows."""
    return awkward_data.write_tables(tmp_path_factory.mktemp("empty"), rows=0)
