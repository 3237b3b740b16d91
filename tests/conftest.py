"""Shared Spark session and sample data fixtures."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tallyloom.session import build_session
from tests.support.marketplace import write_tables
from tests.support.odd_rows import edge_case_rows
from tests.support.random_rows import random_rows

# On tiny tables, compiling single-use code dominates run time; these settings cut that overhead.
FAST_STARTUP_CONF = {
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.buffer.pageSize": "1m",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    conf = FAST_STARTUP_CONF | {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        # A large UTC offset and daylight saving time expose results that depend on the time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("tests", "local[*, 2]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def sample_folder(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of sample tables large enough for model training."""
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Directory of the smallest sample tables with edge-case rows added."""
    return write_tables(
        tmp_path_factory.mktemp("odd"), sample_folder("sf0.001"), **edge_case_rows()
    )


@pytest.fixture(scope="session")
def random_dir(tmp_path_factory) -> str:
    """Directory of randomly generated tables with extreme values."""
    return write_tables(tmp_path_factory.mktemp("random"), **random_rows(seed=5))
