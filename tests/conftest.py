"""Shared fixtures: one local Spark session and DuckDB views over the same tables."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import SparkSession

from data import data_dir, duck_for


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("kassa-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    has_dir = session.sparkContext._jsc.sc().getCheckpointDir().isDefined()
    if not session.conf.get("spark.checkpoint.dir", None) and not has_dir:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="kassa-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def duck_sf001():
    return duck_for(data_dir("sf0.01"))


@pytest.fixture(scope="session")
def duck_odd():
    return duck_for(data_dir("odd"))
