"""Shared fixtures: one local Spark session and the folder of test tables.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01``, ``sf0.1``
and ``odd``; tests read the tables there and never write to it.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("set TEST_DATA_DIR to the folder holding the sf0.001, sf0.01 and odd tables", returncode=2)
    return root


@pytest.fixture(scope="session")
def spark():
    from tickframe.session import build_session

    scratch = tempfile.mkdtemp(prefix="tickframe-tests-")
    session = build_session("local[8]", app="tickframe-tests", shuffle_partitions=8, extra={
        "spark.sql.warehouse.dir": f"{scratch}/warehouse",
        "spark.sql.adaptive.coalescePartitions.minPartitionNum": "8",
        "spark.checkpoint.dir": f"{scratch}/shared",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")
