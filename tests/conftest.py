"""Shared fixtures: one local Spark session and the test-data folders.

TEST_DATA_DIR names the folder holding the sf0.001, sf0.01 and sf0.1
table folders; it has no default.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from podium.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(scale: str) -> str:
    return os.path.join(DATA_ROOT, scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="podium-test-")
    session = build_session("local[8]", "podium-tests", 8,
                            {"spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
                             "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse")})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def mid_dir():
    return data_dir("sf0.01")
