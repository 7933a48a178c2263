"""Shared fixtures: one local Spark session and DuckDB views over the same tables."""

from __future__ import annotations

import os

import pytest

from roadlens.session import build_session, shared_dir


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, app_name="roadlens-tests")
    # Uses spark.checkpoint.dir when the environment names one, else a fresh local folder.
    shared_dir(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return f"{data_root()}/odd"
