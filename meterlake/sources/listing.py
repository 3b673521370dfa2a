"""List the files in a directory tree as a DataFrame."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_data_files(
    spark: SparkSession, folder: str, partitions: Mapping[str, str] | None = None
) -> DataFrame:
    """Read ``object_key``, ``size_bytes`` and ``content`` for non-empty files, excluding markers and checksums.

    Files are opened only if ``content`` is used. ``partitions`` declares Hive-style partition columns, such
    as ``month=1``; filtering on them enables partition pruning.
    """
    df = spark.read.format("binaryFile").load(
        folder, recursiveFileLookup=not partitions
    )
    # An empty table has no directories from which to infer partition columns.
    missing_cols = {
        name: F.lit(None).cast(dtype)
        for name, dtype in (partitions or {}).items()
        if name not in df.columns
    }
    files_df = df.withColumns(missing_cols).withColumnsRenamed(
        {"path": "object_key", "length": "size_bytes"}
    )
    return files_df.where(F.col("size_bytes") > 0)
