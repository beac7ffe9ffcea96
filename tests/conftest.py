import contextlib
import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import odd_tables as odd

# Force large-input plans on small test tables: salted joins, multiple passes and no broadcast joins.
LARGE_INPUT_CONF = {
    "spark.stillroom.smallInputBytes": "0",
    "spark.stillroom.rowsPerSlice": "4",
    "spark.stillroom.broadcastRows": "20",
    "spark.stillroom.listedPerTask": "3",
    "spark.stillroom.bytesPerTask": "1000",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    builder = (
        SparkSession.builder.master("local[4, 2]")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Results must not depend on the session time zone, so use one with a half-hour UTC offset.
        .config("spark.sql.session.timeZone", "America/St_Johns")
    )
    # Start outside the repository so that, as on a cluster, workers can only import the package if it is shipped.
    with contextlib.chdir(tmp_path_factory.mktemp("spark")):
        session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark):
    for key, value in LARGE_INPUT_CONF.items():
        spark.conf.set(key, value)
    yield
    for key in LARGE_INPUT_CONF:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def tables() -> str:
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_tables() -> str:
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_tables(small_tables, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("odd")
    odd.write(Path(small_tables), folder)
    return str(folder)


def _sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))
