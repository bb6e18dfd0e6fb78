import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import datasets

# The inputs are too small for the optimising JIT compiler to pay off.
JVM_C1_COMPILER_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        # Allow each task to fail once, so that tests can verify that jobs survive a retry.
        SparkSession.builder.master("local[*,2]")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", JVM_C1_COMPILER_OPTIONS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values for the duration of the test."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def shuffling_spark(spark):
    """Return a session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def _get_test_data_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def tiny_data():
    return _get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def sample_data():
    return _get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return datasets.write_tables(
        tmp_path_factory.mktemp("awkward"), datasets.generate_edge_case_tables(1)
    )


@pytest.fixture(scope="session")
def sparse_data(tmp_path_factory):
    return datasets.write_tables(
        tmp_path_factory.mktemp("sparse"), datasets.generate_sparse_tables(2)
    )


@pytest.fixture(scope="session")
def seasonal_data(tmp_path_factory):
    return datasets.write_tables(
        tmp_path_factory.mktemp("seasonal"), datasets.generate_seasonal_tables(3)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return datasets.write_tables(tmp_path_factory.mktemp("empty"), {})
