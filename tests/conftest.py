"""Shared Spark session and data fixtures. `TEST_DATA_DIR` points to the directory containing the sample tables."""

import os
from collections.abc import Callable, Iterable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from clickrank.session import get_session
from tests.odd_tables import build_arrow_table, write_with_edge_case_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.master": "local[4]",
        "spark.driver.memory": "4g",
        # Tests run thousands of tiny jobs, for which the optimizing JIT compiler costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "1m",
        "spark.sql.shuffle.partitions": "3",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Differs from both UTC and the users' time zone, and has a DST transition in March 2014.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_session("clickrank tests", settings)
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def frame(spark) -> Callable[[Iterable[tuple], str], DataFrame]:
    """Return a factory that builds a DataFrame from tuples and either a schema or an input table name."""
    return lambda rows, schema: spark.createDataFrame(*build_arrow_table(rows, schema))


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(small_dir, tmp_path_factory) -> str:
    """Return a directory containing the small sample tables with edge-case rows added."""
    data_dir = str(tmp_path_factory.mktemp("odd"))
    write_with_edge_case_rows(small_dir, data_dir)
    return data_dir
