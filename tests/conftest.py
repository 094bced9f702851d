"""Shared fixtures: one local Spark session and the folder of test collections."""

from __future__ import annotations

import os
import tempfile

import pytest

from riftlake.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("riftlake-tests", master="local[4]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="riftlake-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)
