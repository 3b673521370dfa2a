"""Upload event parsing, file validation and schema drift detection for files landing in the lake."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.entries import has_name
from meterlake.functions.numbers import BYTES_PER_MB
from meterlake.functions.text import (
    JSON_STRING,
    parse_json_members,
    parse_cell,
    url_decoded,
)
from meterlake.operators.alarms import ERROR_MARKER
from meterlake.operators.deliveries import deduplicate_by_key
from meterlake.sources.folders import Folder
from meterlake.sources.parquet_files import footer_bytes, footer_counts, footer_layout

FOOTER_COUNTS = ("row_count", "column_count", "row_groups")

# The subset of fields read from an upload notification record.
_RECORD_SCHEMA = (
    "s3 struct<bucket struct<name string>, object struct<key string, size string>>"
)


def is_parquet() -> Column:
    """Check whether ``object_key`` has a ``.parquet`` extension."""
    return F.col("object_key").endswith(".parquet")


def is_csv() -> Column:
    """Check whether ``object_key`` has a ``.csv`` extension."""
    return F.col("object_key").endswith(".csv")


def is_visible() -> Column:
    """Check whether ``object_key`` is visible to table scans: its file name has no leading underscore or dot."""
    return ~F.substring_index("object_key", "/", -1).rlike(r"\A[_.]")


def filter_table_files(files: DataFrame, prefix: str) -> DataFrame:
    """Return the Parquet files that a table located at ``prefix`` would read."""
    return files.where(
        F.col("object_key").startswith(prefix) & is_parquet() & is_visible()
    )


def _extract_records(body: Column) -> Column:
    """Extract a notification's ``Records`` as JSON strings, replacing non-object elements with null."""
    # A string containing JSON parses just like an object, so blank out the strings to tell them apart.
    masked_body = F.regexp_replace(body, f'"(Records)"|{JSON_STRING}', '"$1"')
    records, masked_records = (
        F.from_json(text, "Records array<string>")["Records"]
        for text in (body, masked_body)
    )
    objects = F.zip_with(
        records,
        F.coalesce(masked_records, records),
        lambda raw, masked: F.when(masked.startswith("{"), raw),
    )
    return F.when(has_name(parse_json_members(body), "Records"), objects)


def parse_upload_events(events: DataFrame) -> DataFrame:
    """Deduplicate upload notifications and return one row per record, with the object key URL-decoded.

    Supports batch and streaming input. Malformed notifications and records without a key are dropped.
    Records are parsed individually, so a malformed record does not affect the others.
    """
    records = _extract_records(F.col("body"))
    return (
        deduplicate_by_key(events.select("event_id", "ts", "body"), "event_id")
        .select(
            "event_id",
            "ts",
            F.posexplode(
                F.transform(
                    records, lambda text: F.from_json(text, _RECORD_SCHEMA)["s3"]
                )
            ),
        )
        .where(F.col("col.object.key").isNotNull())
        .select(
            "event_id",
            (F.col("pos") + 1).alias("record_no"),
            "ts",
            F.col("col.bucket.name").alias("bucket_name"),
            url_decoded(F.col("col.object.key")).alias("object_key"),
            (parse_cell(F.col("col.object.size"), "double") / BYTES_PER_MB).alias(
                "size_mb"
            ),
        )
    )


def _footer_source(folder: Folder | None) -> Column:
    return F.when(
        is_parquet(), F.col("object_key") if folder else footer_bytes(F.col("content"))
    )


def with_footer(files: DataFrame, folder: Folder | None = None) -> DataFrame:
    """Return each file's ``object_key``, ``size_mb`` and, for Parquet, ``footer``, without decoding row data.

    ``files`` must either have a ``content`` column or be the file listing of ``folder``.
    """
    size_bytes = F.col("size_bytes") if folder else F.length("content")
    file_info = files.select(
        "object_key",
        (size_bytes / BYTES_PER_MB).alias("size_mb"),
        _footer_source(folder).alias("source"),
    )
    return file_info.withColumn("footer", footer_counts(F.col("source"), folder)).drop(
        "source"
    )


def with_validation_status(files: DataFrame) -> DataFrame:
    """Replace ``footer`` with a ``status``, the footer counts and a log ``message``.

    The status is SKIP for non-Parquet files, LANDED for a readable footer, and ERROR for a corrupt or missing file.
    """
    status = (
        F.when(~is_parquet(), "SKIP")
        .when(F.col("footer.value").isNotNull(), "LANDED")
        .otherwise("ERROR")
    )
    counts = [F.col(f"footer.value.{name}") for name in FOOTER_COUNTS]
    # Replace brackets so that a file name cannot be mistaken for the error marker.
    safe_key = F.translate("object_key", "[]", "()")
    reason = F.coalesce("footer.error", F.lit("no such file"))
    message = (
        F.when(
            status == "SKIP",
            F.format_string("[INFO] skipped %s: not a Parquet file", safe_key),
        )
        .when(
            status == "LANDED",
            F.format_string(
                "[INFO] %s has %d rows, %d columns, %d row groups", safe_key, *counts
            ),
        )
        .otherwise(
            F.format_string(f"{ERROR_MARKER} cannot read %s: %s", safe_key, reason)
        )
    )
    return files.select(
        "*", status.alias("status"), *counts, message.alias("message")
    ).drop("footer")


def detect_schema_drift(
    files: DataFrame, declared_schema: Mapping[str, str], folder: Folder | None = None
) -> DataFrame:
    """Count readable Parquet files by column and type, flagging missing columns, extra columns and type mismatches."""
    file_columns = footer_layout(_footer_source(folder), folder)["columns"]
    file_columns = file_columns.cast(
        "array<struct<column_name string, found_type string>>"
    )
    missing_columns = F.transform(
        F.array_except(F.lit(list(declared_schema)), F.col("stored.column_name")),
        lambda name: F.struct(
            name.alias("column_name"), F.lit("absent").alias("found_type")
        ),
    )
    declared_types = F.map_from_arrays(
        F.lit(list(declared_schema)), F.lit(list(declared_schema.values()))
    )
    expected_type = F.try_element_at(declared_types, F.col("column_name"))
    drift_status = (
        F.when(F.col("found_type") == "absent", "absent")
        .when(expected_type.isNull(), "undeclared")
        .when(F.col("found_type") == expected_type, "match")
        .otherwise("type_differs")
    )
    return (
        files.where(is_parquet())
        .select(file_columns.alias("stored"))
        .select(F.inline(F.array_union("stored", missing_columns)))
        .groupBy("column_name", "found_type")
        .agg(
            expected_type.alias("declared_type"),
            F.count("*").alias("files"),
            drift_status.alias("verdict"),
        )
    )
