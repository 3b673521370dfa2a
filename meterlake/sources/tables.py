"""Input table readers. Each table is a Parquet file or directory ``<name>.parquet`` in the data directory."""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from meterlake.schemas import INPUT_TABLES, TRIP_COLUMNS
from meterlake.sources.catalog import TableLayout, register_table
from meterlake.sources.lake import Lake
from meterlake.sources.storage import Storage, glob_escape

MAX_BYTES_PER_BATCH = 256 * 2**30

_MIN_TASK_BYTES = 128 * 2**10
_AMPLE_BYTES_PER_CORE = 32 * 2**20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, matching column names case-insensitively."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(table_path(data_dir, name))


def read_table_repartitioned(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Like :func:`read_table`, but for expensive per-row work such as parsing text or opening files.

    A scan cannot split a row group, so a table with few row groups would leave most cores idle. Such tables
    are repartitioned; tables large enough to use all cores are not shuffled.
    """
    df = read_table(spark, data_dir, name)
    cores = spark.sparkContext.defaultParallelism
    size_bytes = Storage(spark).size(table_path(data_dir, name))
    num_partitions = min(cores, size_bytes // _MIN_TASK_BYTES)
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < cores * _AMPLE_BYTES_PER_CORE
        else df
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream an input table's files as they arrive, processing any backlog in bounded micro-batches."""
    limit = (
        ("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else ("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
    )
    # The file source only accepts a single file as a glob pattern; this pattern also matches a directory.
    pattern = f"{glob_escape(str(data_dir))}/{{{name}.parquet}}"
    return spark.readStream.schema(INPUT_TABLES[name]).option(*limit).parquet(pattern)


def register_raw_trips(lake: Lake, location: str) -> str:
    """Register raw trip files as an external table if it does not exist, and return the table name."""
    location = lake.storage.qualified(location)
    name = (
        f"{lake.database}.trips_raw_{hashlib.sha256(location.encode()).hexdigest()[:8]}"
    )
    register_table(lake.spark, name, location, TableLayout(TRIP_COLUMNS))
    return name
