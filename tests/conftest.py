"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding the sf0.001, sf0.01 and sf0.1 catalogs comes from the TEST_DATA_DIR environment
variable; tests that need it are skipped when it is not set.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from dupewise.session import build_session


def data_root() -> str | None:
    return os.environ.get("TEST_DATA_DIR") or None


def data_dir(scale: str = "sf0.01") -> str:
    root = data_root()
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    path = os.path.join(root, scale)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="dupewise-test-ckpt-")
    session = build_session("local[4]", shuffle_partitions=8, app_name="dupewise-tests",
                            extra={"spark.checkpoint.dir": ckpt, "spark.driver.memory": "4g"})
    yield session
    session.stop()


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="dupewise-test-")
