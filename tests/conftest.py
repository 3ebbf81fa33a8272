"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from stillroom.session import build_session
from tests import awkward
from tests.support import data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with a non-UTC time zone, no partition coalescing, and task retries."""
    settings = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "1m",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "150",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def pool():
    """Provide a thread pool for independent jobs, which mostly wait for Spark on small tables."""
    with ThreadPoolExecutor(5) as executor:
        yield executor
        executor.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def tiny() -> str:
    """Return a data directory with about 200 reviews."""
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def small() -> str:
    """Return a data directory with about 2,000 reviews, enough to train a model."""
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Return a data directory of small tables in which most rows are edge cases."""
    return awkward.write(tmp_path_factory.mktemp("awkward"))
