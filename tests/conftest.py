"""Shared fixtures for the Spark session and test data directories."""

import os
import sys
from pathlib import Path

import pytest

from codemill.session import CHECKPOINT_DIR, build_session
from tests.support.odd_tables import make_edge_case_tables
from tests.support.tables import write_tables

# Reduce the compilation, process startup and bookkeeping overhead that dominates small jobs.
SMALL_JOB_SPARK_CONF = {
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        + (
            " -Djdk.lang.Process.launchMechanism=vfork"
            if sys.platform == "linux"
            else ""
        )
    ),
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.ui.retainedJobs": "10",
    "spark.ui.retainedStages": "10",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        CHECKPOINT_DIR: str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.crossJoin.enabled": "false",
        # Results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", SMALL_JOB_SPARK_CONF | spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


def _get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return _get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_rows() -> dict[str, list[dict]]:
    return make_edge_case_tables(seed=1)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, odd_rows) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), odd_rows)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
