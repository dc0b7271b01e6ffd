"""Shared fixtures: one local Spark session and the test data folder.

``TEST_DATA_DIR`` names the folder that holds the ``sf0.001``, ``sf0.01``
and ``sf0.1`` table folders; there is no default.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrame, SparkSession


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    checkpoint = tmp_path_factory.mktemp("checkpoint")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("textloom-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", str(checkpoint))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(str(checkpoint))
    yield session
    session.stop()


def line_table(spark: SparkSession, values: list[str], file_name: str = "f.txt") -> DataFrame:
    """A line table ``(file_name, line_no, value)`` with 1-based line numbers."""
    return spark.createDataFrame(
        [(file_name, i + 1, v) for i, v in enumerate(values)],
        "file_name string, line_no bigint, value string",
    )


def edge_table(spark: SparkSession, edges: list[tuple[int, int]]) -> DataFrame:
    return spark.createDataFrame(edges, "src bigint, dst bigint")
