"""Shared fixtures: one local Spark session and the folder of stored test tables.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01, sf0.1 and odd.
"""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[4]")
        .appName("rookery-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="rookery-test-checkpoint-"))
    return session


def normalize(value):
    """A comparable form of a result value from Spark or DuckDB."""
    if isinstance(value, decimal.Decimal):
        return ("dec", value.normalize() if value == value.to_integral_value() else value.normalize())
    if isinstance(value, float):
        return ("num", round(value, 9))
    if isinstance(value, bool):
        return ("bool", value)
    if isinstance(value, int):
        return ("num", value)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dt.datetime):
        return ("ts", value.replace(tzinfo=None))
    return value


def rows_of(records) -> list:
    return sorted((tuple(normalize(v) for v in r) for r in records), key=repr)
