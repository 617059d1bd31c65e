from __future__ import annotations

import os
import time
from pathlib import Path

import pytest

from tallyloom.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.support import write_archive


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Collected timestamps are converted to the process's local time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    # The suite's many short jobs run faster without the JVM's optimising JIT compiler.
    jvm_flags = ("TieredStopAtLevel=1", "ReservedCodeCacheSize=512m", "+UseParallelGC")
    os.environ["SPARK_SUBMIT_OPTS"] = " ".join(
        ["-Xms2g", *(f"-XX:{flag}" for flag in jvm_flags)]
    )
    conf = {
        "spark.driver.memory": "6g",
        "spark.log.level": "ERROR",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("tallyloom-tests", "local[*]", conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def supplied() -> str:
    """Return the path to realistic sample extracts with about 10,000 transactions."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name a folder of test tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Return the path to a small dataset with many ties, duplicates, nulls and boundary values."""
    return write_archive(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Return the path to a dataset of empty tables."""
    return write_archive(tmp_path_factory.mktemp("empty"))
