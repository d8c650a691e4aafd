from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests.support.awkward import write_edge_case_tables
from tests.support.tables import Tables, write_tables
from tickloom.session import build_session

DEFAULT_TABLES = "sf0.01,awkward"


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default=DEFAULT_TABLES,
        help="table sets on which to check every report: awkward, empty, or folders under TEST_DATA_DIR",
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        names = metafunc.config.getoption("tables", DEFAULT_TABLES).split(",")
        metafunc.parametrize("tables", names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        # Use a large, fractional-hour UTC offset so that any job relying on the session time zone fails.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("tickloom-tests", local_cores=8, settings=spark_conf)
    session.sparkContext.setLogLevel("OFF")
    session._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(temp_dir / "derby.log")
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables(request, tmp_path_factory) -> Tables:
    if request.param == "awkward":
        return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))
    if request.param == "empty":
        return write_tables(tmp_path_factory.mktemp("empty"))
    return Tables(Path(os.environ["TEST_DATA_DIR"]) / request.param)


@pytest.fixture(scope="session")
def small_tables() -> Tables:
    return Tables(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> Tables:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def settings(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def override_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def sent_to_kafka(monkeypatch):
    """Mock the Kafka writer and capture the options and DataFrame of each write."""
    writes = []
    original_format = DataFrameWriter.format

    def mock_format(writer, source):
        if source == "kafka":
            writer.options = (
                lambda **options: writes.append((options, writer._df)) or writer
            )
            writer.save = lambda: None
        return original_format(writer, source)

    monkeypatch.setattr(DataFrameWriter, "format", mock_format)
    return writes
