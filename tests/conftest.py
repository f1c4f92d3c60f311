"""Fixtures shared by all tests."""

from __future__ import annotations

import os

import pytest

from tallyfold.session import build_session
from tests.ledgers import make_edge_case_tables, write_ledger
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a time zone with DST. Results must not depend on the time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.default.parallelism": "8",
            # Tests plan many tiny queries, which run fastest with the JVM's C1 compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
            "spark.driver.memory": "4g",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins to simulate cluster-scale tables."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="session")
def samples_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", returncode=4
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(samples_dir):
    return os.path.join(samples_dir, "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_ledger(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_ledger(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def blank_dir(tmp_path_factory):
    """Write a ledger in which every nullable column is null."""
    required_columns = ("id", "seller", "recorded_at", "c_custkey", "o_orderkey")
    tables = {
        name: [
            {column: row[column] for column in required_columns if column in row}
            for row in rows
        ]
        for name, rows in make_edge_case_tables().items()
    }
    return write_ledger(tmp_path_factory.mktemp("blank"), **tables)
