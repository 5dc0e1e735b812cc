"""Shared fixtures for the Spark session, sample datasets and output directories."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tablewright import runtime
from tests.rough_data import write_dirty_copy


def sample_data_dir(scale: str) -> str:
    """Return the sample data directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a local SparkSession shared by all tests."""
    session = runtime.build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the directory of sample tables with a few hundred rows."""
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the directory of sample tables with a few thousand rows, enough to evaluate a model."""
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def rough_dir(small_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a multi-file copy of the small tables with extra nulls, key skew, duplicates and malformed lines."""
    dirty_dir = tmp_path_factory.mktemp("rough")
    write_dirty_copy(small_dir, dirty_dir)
    return str(dirty_dir)


@pytest.fixture
def out_dir(tmp_path) -> str:
    """Return a fresh temporary path for job output."""
    return str(tmp_path / "out")
