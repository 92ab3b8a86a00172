"""Shared fixtures: one local Spark session and the test data folders."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("cuadre-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cuadre-test-checkpoints-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def odd_dir(data_root: str) -> str:
    return f"{data_root}/odd"


@pytest.fixture(scope="session")
def small_dir(data_root: str) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture()
def scratch(spark: SparkSession) -> str:
    from cuadre.session import fresh_work_dir

    return fresh_work_dir(spark, "test")
