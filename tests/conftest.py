import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from opslake.operators.ordering import ROWS_PER_SLICE_SETTING
from opslake.session import build_session, settings
from opslake.sinks.lake import Lake
from tests.awkward import write_edge_case_tables
from tests.builders import copy_without_late_arrivals, write_raw_zone


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """A Spark session with a large UTC offset, to expose any dependence on the session time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "3g",
            # On a few hundred rows, the optimising JIT compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def incomplete_data(awkward_data, tmp_path_factory) -> str:
    """The edge-case tables for all dates, without the late-arriving data from one site and the first reruns."""
    return copy_without_late_arrivals(
        awkward_data, tmp_path_factory.mktemp("incomplete")
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_raw_zone(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def tiny_slices(spark) -> Iterator[None]:
    """Treat any group of more than a few rows as too large for one task."""
    with settings(spark, {ROWS_PER_SLICE_SETTING: "12"}):
        yield
