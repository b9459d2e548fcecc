"""Shared fixtures: one local Spark session and the snapshot folders.

The folder holding the sf0.001, sf0.01, sf0.1 and odd snapshots comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="biblioflat-tests-")
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_root() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_root() -> str:
    return data_dir("odd")


@pytest.fixture(scope="session")
def tiny_root() -> str:
    return data_dir("sf0.001")
