"""Shared fixtures: one local Spark session and the test-data folder.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01``, ``sf0.1``
and ``odd`` (a small copy of the logs with nulls, repeated rows and repeated
keys).
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from eventlens.session import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    # A fresh folder per run stands in for the cluster's shared checkpoint folder.
    s = build_session("local[4]", shuffle_partitions=4, app_name="eventlens-tests",
                      checkpoint_dir=tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]
