"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf_small(data_root: str) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf_mid(data_root: str) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf_odd(data_root: str) -> str:
    """Small tables with nulls, repeated rows and repeated keys."""
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    return path


@pytest.fixture()
def scratch(tmp_path) -> str:
    """A fresh folder for one test's tables and checkpoints."""
    return str(tmp_path)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tabsift-test-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("tabsift-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
