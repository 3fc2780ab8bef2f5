"""Shared fixtures for the Spark session and input directories."""

import os
from pathlib import Path

import pytest

from forecourt.session import build_session, session_settings
from tests import awkward_data
from tests.building import write_inputs


@pytest.fixture(scope="session")
def spark():
    """Provide a local session in a time zone with daylight saving, to expose time zone bugs."""
    session = build_session(
        "local[8]",
        {
            "spark.driver.memory": "4g",
            # Tests run many short queries, for which the optimizing JIT only adds overhead.
            "spark.driver.extraJavaOptions": (
                "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.session.timeZone": "Australia/Sydney",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, spark):
    """Run a test twice: with automatic broadcast joins enabled and disabled."""
    threshold = "10MB" if request.param == "broadcast" else "-1"
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the sample data directory, at a scale factor large enough to train the models."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Return a directory of small input tables with ties, nulls, duplicates and malformed text."""
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), **awkward_data.tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return a directory in which every input table is empty."""
    return write_inputs(tmp_path_factory.mktemp("empty"))
