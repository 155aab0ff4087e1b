"""Shared fixtures: one local Spark session and the folders of stored tables.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01``,
``sf0.1`` and ``odd``.
"""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

REPO = Path(__file__).resolve().parents[1]
os.environ["PYTHONPATH"] = os.pathsep.join(
    p for p in (str(REPO), os.environ.get("PYTHONPATH", "")) if p)
DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from shelfstream.session import build_session
    session = build_session("local[*]", app_name="shelfstream-tests", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.default.parallelism": "8",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{DATA_DIR}/sf0.01"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{DATA_DIR}/sf0.001"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{DATA_DIR}/odd"


@pytest.fixture()
def scratch() -> str:
    """A new folder for one test's outputs and checkpoints."""
    return tempfile.mkdtemp(prefix="shelfstream-test-")
