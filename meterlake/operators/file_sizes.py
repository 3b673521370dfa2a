"""Storage size and query scan cost estimates across file formats and table layouts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.numbers import BYTES_PER_MB, BYTES_PER_TB
from meterlake.operators.summaries import union_with_label
from meterlake.sources.folders import Folder
from meterlake.sources.parquet_files import footer_column_bytes

# Price in USD charged by a pay-per-scan query service.
PRICE_PER_TB_SCANNED = 5.0


def estimate_full_scan_bytes(files: DataFrame) -> DataFrame:
    """Return ``bytes_scanned`` per file for a row-oriented format, which requires a full scan."""
    return files.select(F.col("size_bytes").alias("bytes_scanned"))


def estimate_column_scan_bytes(
    files: DataFrame, folder: Folder, columns: Sequence[str]
) -> DataFrame:
    """Return ``bytes_scanned`` per Parquet file, using the compressed size of ``columns`` from its footer."""
    relative_key = F.substr("object_key", F.lit(len(folder.root) + 2))
    return files.select(
        footer_column_bytes(relative_key, columns, folder).alias("bytes_scanned")
    )


def _reduction_factor_vs_csv(label_col: str, size_col: str) -> Column:
    """Return the ratio of the CSV size to each row's size. Expects one row per format or layout."""
    return F.try_divide(
        F.max(F.when(F.col(label_col) == "csv", F.col(size_col))).over(
            Window.partitionBy()
        ),
        size_col,
    )


def estimate_scan_costs(
    scans: DataFrame, price_per_tb: float = PRICE_PER_TB_SCANNED
) -> DataFrame:
    """Aggregate per-file ``(layout, bytes_scanned)`` rows by layout and estimate the scan cost."""
    totals = scans.groupBy("layout").agg(
        F.count("*").alias("files_opened"),
        F.sum("bytes_scanned").alias("bytes_scanned"),
        (F.sum("bytes_scanned") / BYTES_PER_TB * price_per_tb).alias("cost_usd"),
    )
    return totals.withColumn(
        "times_cheaper", _reduction_factor_vs_csv("layout", "bytes_scanned")
    )


def compare_formats(
    datasets_by_format: Mapping[str, tuple[DataFrame, DataFrame]],
) -> DataFrame:
    """Return the row, column and file counts and total size of each format, given its data and file listing."""
    stats_by_format = {
        name: df.agg(
            F.count("*").alias("rows"), F.lit(len(df.columns)).alias("columns")
        ).unionByName(files.select("size_bytes"), allowMissingColumns=True)
        for name, (df, files) in datasets_by_format.items()
    }
    sizes = (
        union_with_label("format", stats_by_format)
        .groupBy("format")
        .agg(
            F.max("rows").alias("row_count"),
            F.max("columns").alias("column_count"),
            F.count("size_bytes").alias("files"),
            (F.coalesce(F.sum("size_bytes"), F.lit(0)) / BYTES_PER_MB).alias("size_mb"),
        )
    )
    return sizes.withColumn(
        "times_smaller", _reduction_factor_vs_csv("format", "size_mb")
    )
