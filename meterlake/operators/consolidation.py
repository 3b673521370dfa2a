"""Consolidation of small CSV and Parquet files into one typed trip table, with a per-file ingestion audit."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.numbers import nan_to_null, round_half_up
from meterlake.operators.csv_lines import parse_and_validate_lines
from meterlake.operators.landings import is_csv, is_parquet
from meterlake.schemas import CSV_TRIP_COLUMNS, PICKUP, TRIP_COLUMNS
from meterlake.sources.folders import Folder, read_lines, repartition_by_file_size
from meterlake.sources.parquet_files import decode_files


def _cast_to_declared_type(name: str) -> Column:
    """Cast a parsed CSV column to its trip table type, returning null unless the cast is lossless."""
    value = F.col(name).try_cast(TRIP_COLUMNS[name])
    return F.when(value == F.col(name), value).alias(name)


def read_and_validate_files(files: DataFrame, folder: Folder) -> DataFrame:
    """Read the listed files and return their trips and rejected records, each with its ``object_key``.

    Each rejected Parquet file or CSV line is a row with ``rejected_because`` set; lines keep their number and text.
    """
    lines = parse_and_validate_lines(
        read_lines(files.where(is_csv()), folder), CSV_TRIP_COLUMNS
    )
    rejection_columns = [
        F.when(F.isnotnull("rejected_because"), F.col(name)).alias(name)
        for name in ("line_no", "line_text")
    ]
    csv_records = lines.select(
        F.col("file_name").alias("object_key"),
        *map(_cast_to_declared_type, TRIP_COLUMNS),
        "rejected_because",
        *rejection_columns
    )
    parquet_records = decode_files(
        repartition_by_file_size(files.where(is_parquet())), TRIP_COLUMNS, folder
    )
    return csv_records.unionByName(parquet_records, allowMissingColumns=True)


def build_ingestion_audit(
    files: DataFrame, trips: DataFrame, rejections: DataFrame
) -> DataFrame:
    """Return each file's acceptance status, rejected line count and control totals for its stored trips."""
    rejection_stats = rejections.groupBy("object_key").agg(
        F.bool_and(F.isnotnull("line_no")).alias("accepted"),
        F.count("line_no").alias("rejected_lines"),
    )
    totals = trips.groupBy("object_key").agg(
        F.count("*").alias("trips"),
        F.try_sum("passenger_count").alias("passengers"),
        round_half_up(F.sum(nan_to_null("fare_amount")), 2).alias("fare_total"),
        F.min(PICKUP).alias("first_pickup"),
    )
    audit = (
        files.select("object_key")
        .join(rejection_stats, "object_key", "left")
        .join(totals, "object_key", "left")
    )
    return audit.fillna({"accepted": True, "rejected_lines": 0, "trips": 0})
