"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from logloom.session import STARTUP_SETTINGS, configure
from logloom.sources.folders import BatchSize
from logloom.sources.tables import SCHEMAS, Tables
from tests.awkward_tables import write_edge_case_tables
from tests.support import add_input_file


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config(map=STARTUP_SETTINGS)
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return configure(session)


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The root folder of the generated tables, with one subfolder per scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> Path:
    """A folder of small edge-case tables with nulls, duplicates, ties and malformed values."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> Path:
    """A folder in which every table exists but is empty."""
    folder = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        add_input_file(folder, name, [])
    return folder


@pytest.fixture(scope="session")
def generated(data_root) -> Path:
    """A folder of realistic tables with a few thousand rows."""
    return data_root / "sf0.01"


@pytest.fixture(scope="session", params=["generated", "awkward", "empty"])
def folder(request) -> Path:
    """Parametrize a test over the generated, edge-case and empty input tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def job(tmp_path) -> str:
    """A folder for one job's output and checkpoints."""
    return str(tmp_path / "job")


@pytest.fixture
def arrive(spark, tmp_path):
    """A function that appends batches to a table (the log by default) and returns a stream reading one per trigger."""

    def append_batches(*batches, table="topic_records"):
        for batch in batches:
            add_input_file(tmp_path, table, batch)
        return Tables(spark, str(tmp_path), BatchSize(max_files=1)).stream(table)

    return append_batches
