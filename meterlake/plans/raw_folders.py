"""Jobs that process a directory of raw source files. ``data_dir`` is that directory and is never modified."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterlake.operators.consolidation import (
    build_ingestion_audit,
    read_and_validate_files,
)
from meterlake.operators.crawling import discover_tables
from meterlake.operators.landings import is_csv, is_parquet, is_visible
from meterlake.schemas import TRIP_COLUMNS, to_ddl
from meterlake.session import session_settings, temporary_checkpoint
from meterlake.sources.catalog import TableLayout, register_table, write_table
from meterlake.sources.folders import resolve_folder, list_files
from meterlake.sources.lake import Lake
from meterlake.sources.parcels import pack, unpack
from meterlake.sources.storage import listing_digest

DELIVERY_FOLDERS = ("raw/yellow/", "raw/yellow_csv/")

_CONSOLIDATED = TableLayout(TRIP_COLUMNS | {"object_key": "string"})
_REJECTIONS = {
    "object_key": "string",
    "line_no": "bigint",
    "line_text": "string",
    "rejected_because": "string",
}
# Packed trips are slightly smaller than their output file, so the advisory partition size approximates the file size.
_LARGE_FILES = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
}


def raw_folder_consolidate(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_root: str | None = None,
    prefixes: tuple[str, ...] = DELIVERY_FOLDERS,
) -> DataFrame:
    """Compact a directory's small CSV and Parquet files into one table, and return a per-file ingestion audit.

    Rejected files and lines are recorded in ``_rejected`` alongside the table data. A rerun writes nothing
    if the source files are unchanged.
    """
    lake = Lake(spark, lake_root)
    folder = resolve_folder(spark, data_dir)
    matches_prefix = F.exists(
        F.lit(list(prefixes)), lambda prefix: F.col("object_key").startswith(prefix)
    )
    files_df = list_files(spark, folder).where(
        matches_prefix & is_visible() & (is_parquet() | is_csv())
    )

    def write(output_dir: str) -> None:
        with temporary_checkpoint(
            read_and_validate_files(files_df, folder)
        ) as parsed_df, session_settings(spark, _LARGE_FILES):
            valid_df = parsed_df.where("rejected_because IS NULL").select(
                *_CONSOLIDATED.columns
            )
            rebalanced_df = unpack(pack(valid_df).hint("rebalance"), valid_df.schema)
            write_table(
                rebalanced_df, lake.table(output_dir), output_dir, _CONSOLIDATED
            )
            rejected_df = parsed_df.where("rejected_because IS NOT NULL").select(
                *_REJECTIONS
            )
            rejected_df.hint("rebalance").write.parquet(f"{output_dir}/_rejected/rows")

    version_dir = lake.dataset("processed/delivered_trips").ensure(
        write, f"{folder.root}: {listing_digest(files_df)}"
    )
    consolidated_df = register_table(
        spark, lake.table(version_dir), version_dir, _CONSOLIDATED
    )
    rejected_df = spark.read.schema(to_ddl(_REJECTIONS)).parquet(
        f"{version_dir}/_rejected/rows"
    )
    return build_ingestion_audit(files_df, consolidated_df, rejected_df)


def lake_folder_crawl(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_root: str | None = None,
    declared: str = to_ddl(TRIP_COLUMNS),
) -> DataFrame:
    """Discover the tables in a directory tree and report their partitions, row counts, columns and schema drift.

    ``declared`` is the expected schema as DDL, such as ``"id bigint, fare double"``. The table definitions are
    written to the lake, replacing those from the previous crawl of the same directory.
    """
    folder = resolve_folder(spark, data_dir)
    expected_schema = {
        field.name.lower(): field.dataType.simpleString()
        for field in StructType.fromDDL(declared)
    }
    tables_df = discover_tables(list_files(spark, folder), folder, expected_schema)
    path_hash = hashlib.sha256(folder.root.encode()).hexdigest()[:12]
    return Lake(spark, lake_root).publish_rows(f"outputs/crawls/{path_hash}", tables_df)
