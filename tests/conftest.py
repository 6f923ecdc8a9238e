from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from pairloom.plans.settings import (
    MAX_GROUP_ROWS_KEY,
    MAX_COMPONENT_ROWS_KEY,
    SESSION_DEFAULTS,
    overridden,
)
from tests import odd_tables
from tests.databases import ReferenceDatabase

# Config overrides that force each solver execution path, normally chosen by input size and skew.
EXECUTION_MODES = {
    "finish_in_tasks": {},
    "all_on_spark": {MAX_COMPONENT_ROWS_KEY: 0},
    "hot_groups": {MAX_GROUP_ROWS_KEY: 3, MAX_COMPONENT_ROWS_KEY: 24},
}

# Reduce UI and checkpoint overhead: the tests run thousands of tiny queries and micro-batches that are never inspected.
LOW_OVERHEAD_CONFIG = {
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.ui.retainedJobs": "10",
    "spark.ui.retainedStages": "10",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="a folder of tables for the query tests to use in place of the sample",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.sql.shuffle.partitions", "3")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        )
        .config(map=SESSION_DEFAULTS | LOW_OVERHEAD_CONFIG)
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(params=EXECUTION_MODES)
def mode(request, spark):
    with overridden(spark, EXECUTION_MODES[request.param]):
        yield request.param


@pytest.fixture(params=["small_groups", "hot_groups"])
def group_mode(request, spark):
    skew_config = {
        MAX_GROUP_ROWS_KEY: 2,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overridden(spark, skew_config if request.param == "hot_groups" else {}):
        yield request.param


@pytest.fixture(scope="session")
def sample(request):
    if folder := request.config.getoption("--tables", None):
        return ReferenceDatabase(folder)
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01, or pass --tables",
            pytrace=False,
        )
    return ReferenceDatabase(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory):
    return ReferenceDatabase(odd_tables.write(tmp_path_factory.mktemp("odd")))


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    return ReferenceDatabase(
        odd_tables.write(tmp_path_factory.mktemp("empty"), empty=True)
    )


@pytest.fixture(params=["odd", "sample", "empty"])
def tables(request):
    return request.getfixturevalue(request.param)
