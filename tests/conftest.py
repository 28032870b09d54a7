"""Shared fixtures: one local Spark session and the folder of the sample tables."""

from __future__ import annotations

import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (tables with nulls and repeats)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from vitrine.session import build_session
    folder = tempfile.mkdtemp(prefix="vitrine-ckpt-")
    session = build_session(
        "vitrine-tests", master="local[4]",
        extra={"spark.sql.shuffle.partitions": "4",
               "spark.default.parallelism": "4",
               "spark.checkpoint.dir": folder})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(folder)
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    """A fresh folder per test for written tables."""
    return tempfile.mkdtemp(prefix="vitrine-test-")
