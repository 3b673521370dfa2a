"""Shared pytest fixtures for the Spark session and input tables."""

import os
import shutil
from collections.abc import Iterator
from contextlib import chdir
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from meterlake.schemas import INPUT_TABLES
from meterlake.session import create_session
from tests.awkward_rows import EDGE_CASE_ROWS
from tests.builders import append_input_file


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local session in a time zone with daylight saving time, which must not affect wall-clock timestamps."""
    spark_conf = {
        "spark.driver.memory": "4g",
        # The suite runs thousands of tiny jobs that finish too quickly to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    # Start Spark from a temporary directory so that, as on a cluster, workers cannot import the package.
    with chdir(tmp_path_factory.mktemp("workers")):
        session = create_session("meterlake tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the directory of the smallest sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def awkward_dir(
    spark: SparkSession, small_dir: str, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Return a directory of the small sample tables, each with an extra file of boundary and malformed rows."""
    data_dir = tmp_path_factory.mktemp("awkward")
    for name in INPUT_TABLES:
        append_input_file(data_dir, name, EDGE_CASE_ROWS[name])
        shutil.copyfile(
            Path(small_dir, f"{name}.parquet"),
            data_dir / f"{name}.parquet" / "sample.parquet",
        )
    return str(data_dir)
