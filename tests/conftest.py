"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import os
import sys

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (and the odd-rows copy)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoints = tmp_path_factory.mktemp("checkpoints")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("pulseboard-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", str(checkpoints))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


def odd_dir() -> str:
    """The small copy with NULLs and repeated rows, next to the scale folders."""
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def table_dirs(sf001):
    dirs = [sf001]
    if os.path.isdir(odd_dir()):
        dirs.append(odd_dir())
    return dirs
