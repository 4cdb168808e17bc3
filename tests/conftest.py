"""Shared fixtures: one local Spark session and the test-data folder."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from reelgap.session import build_session

    extra = {"spark.sql.shuffle.partitions": "8",
             "spark.checkpoint.dir": tempfile.mkdtemp(prefix="reelgap-tests-")}
    session = build_session("local[4]", 8, extra)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)
