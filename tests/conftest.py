"""Shared fixtures: one local Spark session, the test-table folder, and writers for made-up tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from workforce.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores="*", shuffle_partitions=8, app="workforce-tests")
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf0001(data_root: str) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def scratch() -> str:
    """A fresh folder for this test run (never cleared, never reused)."""
    return tempfile.mkdtemp(prefix="run-")


@pytest.fixture
def table_dir(scratch: str):
    """Return a function that writes made-up tables as ``<name>.parquet`` into a new folder."""

    def write(spark, tables: dict) -> str:
        folder = tempfile.mkdtemp(prefix="tables-", dir=scratch)
        for name, (rows, schema) in tables.items():
            spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
        return folder

    return write
