import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from fleetlife.session import TABLE_BUCKETS, create_session
from tests.awkward_fleet import write_edge_case_fleet
from tests.support import SMALL_PARTITIONS_CONF, session_settings


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    conf = {
        "spark.driver.memory": "5g",
        TABLE_BUCKETS.key: "3",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    # Use four cores and retry a failed task once.
    session = create_session("local[4, 2]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _get_test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def tiny_tables() -> str:
    return _get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory: pytest.TempPathFactory, tiny_tables: str) -> str:
    return write_edge_case_fleet(tmp_path_factory.mktemp("awkward"), Path(tiny_tables))


@pytest.fixture
def finely_split(spark: SparkSession) -> Iterator[None]:
    with session_settings(spark, SMALL_PARTITIONS_CONF):
        yield
