"""Jobs that validate and ingest files uploaded to the lake, and parse their upload notifications.

If ``bucket_root`` is set, a job reads the files in that directory instead of the ``landed_files`` table.
"""

from pyspark.sql import DataFrame, SparkSession

from meterlake.operators import landings
from meterlake.schemas import TRIP_COLUMNS
from meterlake.sources.folders import (
    Folder,
    resolve_folder,
    list_files,
    repartition_by_file_size,
)
from meterlake.sources.lake import Lake
from meterlake.sources.parquet_files import decode_files
from meterlake.sources.tables import read_table_repartitioned, read_table

TRIP_FOLDER = "raw/yellow/"


def landing_events_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the upload notifications into one row per file record."""
    return landings.parse_upload_events(read_table(spark, data_dir, "landing_events"))


def _load_uploads(
    spark: SparkSession, data_dir: str, bucket_root: str | None
) -> tuple[DataFrame, Folder | None]:
    if not bucket_root:
        return read_table_repartitioned(spark, data_dir, "landed_files"), None
    folder = resolve_folder(spark, bucket_root)
    return repartition_by_file_size(list_files(spark, folder)), folder


def parquet_footer_audit(
    spark: SparkSession, data_dir: str, *, bucket_root: str | None = None
) -> DataFrame:
    """Report each uploaded file's size and row, column and row group counts, and flag corrupt files."""
    return landings.with_validation_status(
        landings.with_footer(*_load_uploads(spark, data_dir, bucket_root))
    )


def parquet_schema_drift(
    spark: SparkSession, data_dir: str, *, bucket_root: str | None = None
) -> DataFrame:
    """Report column and type differences between the uploaded Parquet files and the declared trip schema."""
    files_df, folder = _load_uploads(spark, data_dir, bucket_root)
    return landings.detect_schema_drift(files_df, TRIP_COLUMNS, folder)


def _ingest_landed_files(
    lake: Lake, data_dir: str, bucket_root: str | None, prefix: str
) -> tuple[DataFrame, DataFrame]:
    files_df, folder = _load_uploads(lake.spark, data_dir, bucket_root)
    decoded_df = decode_files(
        landings.filter_table_files(files_df, prefix), TRIP_COLUMNS, folder
    )
    return lake.publish_screened("processed/landed_trips", decoded_df)


def landed_files_read(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_root: str | None = None,
    bucket_root: str | None = None,
    prefix: str = TRIP_FOLDER,
) -> DataFrame:
    """Read the uploaded trip files as one table. Files that fail schema validation are recorded in the lake."""
    trips_df, _ = _ingest_landed_files(
        Lake(spark, lake_root), data_dir, bucket_root, prefix
    )
    return trips_df


def landed_files_rejected(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_root: str | None = None,
    bucket_root: str | None = None,
    prefix: str = TRIP_FOLDER,
) -> DataFrame:
    """List the rejected trip files and their rejection reasons, so that they can be resubmitted."""
    _, rejected_df = _ingest_landed_files(
        Lake(spark, lake_root), data_dir, bucket_root, prefix
    )
    return rejected_df.select("object_key", "rejected_because")
