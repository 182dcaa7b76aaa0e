"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from branchbook.session import build_session, override_settings
from tests.building import build_edge_case_tables, write_tables

# Disable the JVM's optimizing JIT compiler: it doesn't pay off on small tables and would triple the CPU time.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session in a time zone with DST and a half-hour offset, to catch time-zone-dependent results."""
    spark_dir = tmp_path_factory.mktemp("spark")
    return build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.log.level": "OFF",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(spark_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
        }
    )


@pytest.fixture(scope="session")
def delivered() -> str:
    """Return the directory containing the provided input tables at each scale factor."""
    return os.environ.get("TEST_DATA_DIR") or pytest.skip(
        "TEST_DATA_DIR names no folder of delivered tables"
    )


@pytest.fixture(scope="session")
def odd(delivered: str, awkward: str) -> str:
    """Return the directory of provided tables with nulls and duplicates, falling back to the edge-case tables."""
    return f"{delivered}/odd" if os.path.isdir(f"{delivered}/odd") else awkward


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small edge-case tables and return their directory."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **build_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write empty tables and return their directory."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def no_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins to exercise the code paths for trees too large to broadcast."""
    with override_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request: pytest.FixtureRequest) -> None:
    """Run a test once with automatic broadcast joins and once without."""
    if request.param == "shuffle":
        request.getfixturevalue("no_broadcast")


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--exhaustive",
        action="store_true",
        help="also run the further sweeps over all queries",
    )


def pytest_collection_modifyitems(
    config: pytest.Config, items: list[pytest.Item]
) -> None:
    if not config.getoption("--exhaustive"):
        config.hook.pytest_deselected(
            items=[item for item in items if item.get_closest_marker("exhaustive")]
        )
        items[:] = [item for item in items if not item.get_closest_marker("exhaustive")]
