"""Shared fixtures for Spark sessions and input data directories."""

import os
import uuid

import pyarrow.parquet as pq
import pytest

from foliolake.session import build_session
from foliolake.sources.lake import Lake
from tests import messy_tables
from tests.compare import INPUT_TABLES


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            # Tests are too short to benefit from the JVM's optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def foreign_spark(spark):
    """Return a session with a large UTC offset, and auto-broadcast disabled to mimic large data."""
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def lake(spark, tmp_path):
    return Lake.at(spark, str(tmp_path / "lake"), database=f"test_{uuid.uuid4().hex}")


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def large_dir(data_root):
    """Return a dataset directory with enough accounts and tickers to measure model accuracy."""
    return os.path.join(data_root, "sf0.1")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return messy_tables.write(tmp_path_factory.mktemp("messy"), seed=7)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, messy_dir):
    output_dir = tmp_path_factory.mktemp("empty")
    for name in INPUT_TABLES:
        schema = pq.read_schema(f"{messy_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), output_dir / f"{name}.parquet")
    return str(output_dir)
