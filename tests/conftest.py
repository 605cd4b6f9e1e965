"""Shared fixtures for Spark sessions and input table directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from reelwood.schemas import SCHEMAS
from tests import awkward_rows, sessions
from tests.building import write_tables
from tests.runs import Runs


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return sessions.local_session()


@pytest.fixture(scope="session")
def cramped_spark(spark: SparkSession) -> SparkSession:
    """Return a session in which every job treats lookups and models as too large to broadcast."""
    return sessions.with_settings(spark, sessions.NO_BROADCAST_CONF)


def _sample_data_path(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return _sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_rows.TABLES)


@pytest.fixture(scope="session")
def empty_tables(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in SCHEMAS}
    )


@pytest.fixture(
    scope="module", params=["medium_tables", "awkward_tables", "empty_tables"]
)
def runs(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    tmp_path_factory: pytest.TempPathFactory,
) -> Iterator[Runs]:
    """Yield a runner that executes the test module's ``JOBS`` on one input dataset."""
    runner = Runs(
        spark,
        request.getfixturevalue(request.param),
        request.module.JOBS,
        tmp_path_factory.mktemp("runs"),
    )
    yield runner
    runner.close()


@pytest.fixture
def output(tmp_path: Path) -> str:
    return str(tmp_path / "output")
