"""Validate files that land in the raw zone and raise an alarm when one is corrupt."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.operators.alarms import is_error
from meterlake.operators.landings import (
    parse_upload_events,
    is_parquet,
    with_footer,
    with_validation_status,
)
from meterlake.sources.folders import Folder
from meterlake.sources.parquet_files import footer_counts
from meterlake.streaming.logs import error_alarm
from meterlake.streaming.runner import StreamJob
from meterlake.streaming.tables import AppendTable, UpsertTable

# Maps distinct ``object_key`` rows to ``(object_key, footer)``. Keys of missing files may be omitted.
FooterLookup = Callable[[DataFrame], DataFrame]

RAW_ZONE = "raw/"

_LANDING_LOG_SCHEMA = (
    "event_id bigint, record_no int, ts timestamp_ntz, object_key string, size_mb double, status string, "
    "row_count bigint, column_count int, row_groups int, message string"
)


def make_indexed_footer_lookup(files_df: DataFrame, folder: str) -> FooterLookup:
    """Build a footer lookup that indexes a stream of ``(object_key, content)`` files into ``folder``.

    The index is updated incrementally before each lookup, so each file's content is read only once.
    """
    footers_df = with_footer(files_df.where(is_parquet())).select(
        "object_key", "footer"
    )
    table = UpsertTable(
        files_df.sparkSession, f"{folder}/table", footers_df.schema, ["object_key"]
    )
    index_job = StreamJob(footers_df, table, f"{folder}/checkpoint")

    def lookup(keys_df: DataFrame) -> DataFrame:
        index_job.start().awaitTermination()
        return table.read(keys_df)

    return lookup


def make_storage_footer_lookup(folder: Folder) -> FooterLookup:
    """Build a footer lookup that reads files directly from ``folder`` by object key."""

    def lookup(keys_df: DataFrame) -> DataFrame:
        # Keys are tiny but each costs a storage round trip, so use more partitions than their size suggests.
        repartitioned_df = keys_df.repartition(
            keys_df.sparkSession.sparkContext.defaultParallelism, "object_key"
        )
        return repartitioned_df.withColumn(
            "footer", footer_counts(F.col("object_key"), folder)
        )

    return lookup


def landing_monitor(
    events_df: DataFrame, footer_lookup: FooterLookup, folder: str, zone: str = RAW_ZONE
) -> StreamJob:
    """Build a job that logs one row with a ``message`` per upload to ``zone``, ignoring redelivered events.

    Each file is opened once per micro-batch, regardless of how many events reference it.
    """

    def validate_uploads(batch_df: DataFrame) -> DataFrame:
        keys_df = batch_df.where(is_parquet()).select("object_key").distinct()
        return with_validation_status(
            batch_df.join(footer_lookup(keys_df), "object_key", "left")
        )

    uploads_df = parse_upload_events(events_df).where(
        F.col("object_key").startswith(zone)
    )
    table = AppendTable(events_df.sparkSession, f"{folder}/table", _LANDING_LOG_SCHEMA)
    return StreamJob(
        uploads_df,
        table,
        f"{folder}/checkpoint",
        per_batch=validate_uploads,
        reuses_batch=True,
    )


def bad_file_alarm(landing_log: AppendTable, folder: str) -> StreamJob:
    """Build an error alarm job over the :func:`landing_monitor` log, reporting the first bad key per minute."""
    failures_df = (
        landing_log.follow().where(is_error()).dropDuplicates(["event_id", "record_no"])
    )
    renamed_df = failures_df.withColumnRenamed("object_key", "first_bad_key")
    return error_alarm(renamed_df, folder, keys=(), evidence="first_bad_key")
