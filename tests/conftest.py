import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from changewake.scaling.joins import BROADCAST_BYTES
from changewake.scaling.skew import HOT_KEY_ROWS
from changewake.session import build_session, temporary_settings
from tests.builders import write_dataset
from tests.odd_data import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny jobs, which finish faster with only the C1 JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.log.level": "ERROR",
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session("changewake-tests", "local[*]", settings)


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dataset(tmp_path_factory) -> str:
    return write_dataset(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dataset(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_huge(spark) -> Iterator[None]:
    """Lower thresholds so small inputs exercise the hot-key and non-broadcast code paths."""
    with temporary_settings(spark, {HOT_KEY_ROWS: "4", BROADCAST_BYTES: "0"}):
        yield


@pytest.fixture(params=["small", "huge"])
def any_size(request) -> None:
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


@pytest.fixture
def far_from_utc(spark) -> Iterator[None]:
    """Use a session time zone with a half-hour UTC offset and daylight saving time."""
    with temporary_settings(spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
        yield
