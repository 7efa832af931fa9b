"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoints = tmp_path_factory.mktemp("checkpoints")
    session = (SparkSession.builder.master("local[4]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.driver.memory", "4g")
               .config("spark.checkpoint.dir", str(checkpoints))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tables_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


def lines(spark, rows):
    """A ``(path, line)`` table built from (path, line) pairs."""
    return spark.createDataFrame(rows, "path string, line string")


def write_tables(spark, folder, **tables) -> str:
    """Write DataFrames as ``<folder>/<name>.parquet`` single files; returns the folder."""
    for name, df in tables.items():
        df.toPandas().to_parquet(os.path.join(folder, f"{name}.parquet"), index=False,
                                 coerce_timestamps="us", allow_truncated_timestamps=True)
    return str(folder)
