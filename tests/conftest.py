from __future__ import annotations

import os
from pathlib import Path

import pytest

from quotemill.session import build_session
from quotemill.settings import TODAY_VARIABLE
from quotemill.sources.warehouse import Warehouse
from tests.building import SAMPLE_DAY


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="which folder of TEST_DATA_DIR to run the queries on",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local SparkSession with a large UTC offset, since no result may depend on the session time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.sql.ui.retainedExecutions": "5",
            "spark.driver.memory": "4g",
            # The test data is too small to benefit from the JVM's optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setenv(TODAY_VARIABLE, SAMPLE_DAY.isoformat())
        yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir(request) -> str:
    """Return the path of the sample folder containing all input tables."""
    return str(
        Path(os.environ["TEST_DATA_DIR"])
        / request.config.getoption("--tables", "sf0.01")
    )


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing, which would hide bugs at partition boundaries and in empty partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
