"""Shared fixtures for Spark sessions and test extracts."""

import os
from pathlib import Path

import pytest

from tests.awkward import generate_edge_case_tables
from tests.rows import write_extract
from tickledger import workspace
from tickledger.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.log.level": "OFF",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    yield session
    workspace.cleanup_workspace(session)


@pytest.fixture(scope="session")
def spread(spark):
    """Return a session that mimics large-scale execution: multiple tasks, no auto-broadcast joins.

    Its time zone is far from UTC, which must not affect any result.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "4")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to the smallest sample extract."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write an extract with ties, duplicates, nulls and malformed values, three files per table."""
    return write_extract(
        tmp_path_factory.mktemp("awkward"), files=3, **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Write an extract with empty tables."""
    return write_extract(tmp_path_factory.mktemp("empty"))
