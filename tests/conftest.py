import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from closebook.session import CHECKPOINT_SETTING, build_session
from tests import awkward_inputs
from tests.building import write_inputs

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def market() -> str:
    """Return the path to input tables with about sixty stocks."""
    return _get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_market() -> str:
    """Return the path to input tables with enough stocks to evaluate the fitted models."""
    return _get_test_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to small input tables in which most rows are edge cases."""
    return write_inputs(tmp_path_factory.mktemp("awkward"), **awkward_inputs.tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to empty input tables."""
    return write_inputs(tmp_path_factory.mktemp("empty"))


def _get_test_data_path(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))
