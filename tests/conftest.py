"""Shared fixtures: one local Spark session and the folder of landing-table sets."""

from __future__ import annotations

import os
import tempfile

import pytest

from homelens.session import build_session


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd table sets."""
    return os.environ["TEST_DATA_DIR"]


def tables(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="homelens-ckpt-")
    session = build_session(
        "local[4]",
        4,
        app_name="homelens-tests",
        extra={"spark.checkpoint.dir": checkpoints, "spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
