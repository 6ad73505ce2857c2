"""Shared fixtures: one local Spark session, the test data folders, and a
fresh tracking root per test session."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

REPO = Path(__file__).resolve().parents[1]
if str(REPO) not in sys.path:
    sys.path.insert(0, str(REPO))


def data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(root)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("mleval-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.mleval.trackingRoot", f"{scratch}/tracking")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", f"{scratch}/checkpoints")
    session.conf.set("spark.mleval.trackingRoot", f"{scratch}/tracking")
    yield session
    session.stop()


@pytest.fixture()
def tracking_root(tmp_path):
    return str(tmp_path / "tracking")


@pytest.fixture(scope="session")
def sf001():
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return str(data_root() / "odd")
