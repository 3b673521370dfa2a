"""CSV ingestion and export jobs for trips.

If ``csv_folder`` is set, a job reads the files in that folder recursively instead of the ``trip_csv_lines`` table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.operators import csv_lines
from meterlake.operators.landings import is_visible
from meterlake.periods import REPORT_MONTH, Period
from meterlake.schemas import CSV_TRIP_COLUMNS, PICKUP, TRIP_COLUMNS
from meterlake.sources.csv_files import (
    export_csv,
    read_csv_export,
    register_csv_table,
    write_line_files,
)
from meterlake.sources.folders import resolve_folder, list_files, read_lines
from meterlake.sources.lake import Lake
from meterlake.sources.tables import read_table_repartitioned, read_table, table_path


def _read_feed_lines(
    spark: SparkSession, data_dir: str, csv_folder: str | None
) -> DataFrame:
    if not csv_folder:
        return read_table_repartitioned(spark, data_dir, "trip_csv_lines")
    folder = resolve_folder(spark, csv_folder)
    return read_lines(list_files(spark, folder).where(is_visible()), folder)


def csv_table_read(
    spark: SparkSession, data_dir: str, *, lake_root: str | None = None
) -> DataFrame:
    """Rebuild the source CSV files and read them as one typed table. Malformed values become null."""
    lake = Lake(spark, lake_root)
    lines = csv_lines.filter_data_lines(read_table(spark, data_dir, "trip_csv_lines"))
    folder = lake.dataset("processed/trip_feed_csv").ensure(
        lambda version_folder: write_line_files(
            lines, version_folder, "file_name", header=CSV_TRIP_COLUMNS
        ),
        built_from=lake.storage.fingerprint(table_path(data_dir, "trip_csv_lines")),
    )
    return register_csv_table(
        spark, lake.table(folder), folder, CSV_TRIP_COLUMNS, header=True
    )


def csv_to_parquet_convert(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_root: str | None = None,
    csv_folder: str | None = None,
) -> DataFrame:
    """Convert the CSV feed to typed Parquet. Lines that would lose data are quarantined with a rejection reason."""
    parsed = csv_lines.parse_and_validate_lines(
        _read_feed_lines(spark, data_dir, csv_folder), CSV_TRIP_COLUMNS
    )
    rejected_text = F.when(F.col("rejected_because").isNotNull(), F.col("line_text"))
    accepted, _ = Lake(spark, lake_root).publish_screened(
        "processed/trip_feed", parsed.withColumn("line_text", rejected_text)
    )
    return accepted.select(*CSV_TRIP_COLUMNS)


def csv_rejected_lines(
    spark: SparkSession, data_dir: str, *, csv_folder: str | None = None
) -> DataFrame:
    """Report the rejected line count and first rejected line number per CSV file and reason."""
    parsed = csv_lines.parse_and_validate_lines(
        _read_feed_lines(spark, data_dir, csv_folder), CSV_TRIP_COLUMNS
    )
    return csv_lines.count_rejections(parsed)


def csv_schema_infer(
    spark: SparkSession, data_dir: str, *, csv_folder: str | None = None
) -> DataFrame:
    """Infer the CSV feed's schema from a full scan and compare it with the declared schema."""
    return csv_lines.infer_types(
        _read_feed_lines(spark, data_dir, csv_folder), TRIP_COLUMNS
    )


def first_lines_in_file_order(
    spark: SparkSession,
    data_dir: str,
    *,
    lines: int = 20_000,
    csv_folder: str | None = None,
    header_lines: int = 1,
) -> DataFrame:
    """Return the first data lines of the CSV feed in file order, as a deterministic sample for smoke tests.

    For a channel folder, whose files have no header, set ``header_lines`` to 0.
    """
    return csv_lines.take_first_lines(
        _read_feed_lines(spark, data_dir, csv_folder), lines, header_lines
    )


def trips_csv_export(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_root: str | None = None,
    period: Period = REPORT_MONTH,
) -> DataFrame:
    """Export the raw trips in ``period`` to CSV and read them back. A completed export is not overwritten."""
    trips = read_table(spark, data_dir, "yellow_trips").where(period.contains(PICKUP))
    target = Lake(spark, lake_root).dataset(
        f"outputs/exports/trips_{period.start:%Y%m%d}_{period.end:%Y%m%d}"
    )
    folder = target.ensure(
        lambda version_folder: export_csv(trips, version_folder),
        built_from=f"{data_dir}; {period}",
    )
    return read_csv_export(spark, folder, TRIP_COLUMNS)
