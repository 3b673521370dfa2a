"""Streaming jobs that process all available input and then stop.

Each job returns its output table. Rerunning with the same ``lake_root`` processes only new files.
To run continuously, call ``start(every=...)`` on the corresponding job in :mod:`meterlake.streaming`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.entries import last_value
from meterlake.ml.artifacts import load_artifact
from meterlake.operators.runs import METRICS
from meterlake.operators.summaries import totals_per_day
from meterlake.periods import STUDY, StudyDates
from meterlake.plans.flow import TripFlow
from meterlake.sources.folders import resolve_folder
from meterlake.sources.lake import Lake
from meterlake.sources.tables import stream_table
from meterlake.streaming import landings, logs, requests, runs, trips
from meterlake.streaming.runner import StreamJob


def error_metric_stream(
    spark: SparkSession, data_dir: str, *, lake_root: str | None = None
) -> DataFrame:
    """Count incoming log lines and errors per log group and minute."""
    stream_path = Lake(spark, lake_root).path("streams/error_metric")
    return logs.error_metric(
        stream_table(spark, data_dir, "log_lines"), stream_path
    ).catch_up()


def error_alarm_stream(
    spark: SparkSession, data_dir: str, *, lake_root: str | None = None
) -> DataFrame:
    """Emit alarm state transitions per log group: raised in a minute with errors, cleared when they stop."""
    stream_path = Lake(spark, lake_root).path("streams/error_alarm")
    return logs.error_alarm(
        stream_table(spark, data_dir, "log_lines"), stream_path
    ).catch_up()


def _build_landing_monitor(
    lake: Lake, data_dir: str, bucket_root: str | None
) -> StreamJob:
    if bucket_root:
        footer_lookup = landings.make_storage_footer_lookup(
            resolve_folder(lake.spark, bucket_root)
        )
    else:
        files = stream_table(lake.spark, data_dir, "landed_files")
        footer_lookup = landings.make_indexed_footer_lookup(
            files, lake.path("streams/footer_index")
        )
    events = stream_table(lake.spark, data_dir, "landing_events")
    return landings.landing_monitor(
        events, footer_lookup, lake.path("streams/landing_monitor")
    )


def landing_monitor_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_root: str | None = None,
    bucket_root: str | None = None
) -> DataFrame:
    """For each raw-zone landing event, validate the file's footer and log its size, rows, columns and row groups.

    Files are looked up under ``bucket_root`` if provided, otherwise in the ``landed_files`` table.
    """
    return (
        _build_landing_monitor(Lake(spark, lake_root), data_dir, bucket_root)
        .catch_up()
        .drop("ts", "message")
    )


def bad_file_alarm_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_root: str | None = None,
    bucket_root: str | None = None
) -> DataFrame:
    """Validate the footers of uploaded raw files and raise an alarm when a file is corrupt."""
    lake = Lake(spark, lake_root)
    monitor = _build_landing_monitor(lake, data_dir, bucket_root)
    monitor.start().awaitTermination()
    return landings.bad_file_alarm(
        monitor.table, lake.path("streams/bad_file_alarm")
    ).catch_up()


def requests_score_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_root: str | None = None,
    model_folder: str | None = None
) -> DataFrame:
    """Score each incoming JSON or CSV request exactly once with the saved model."""
    pipeline = TripFlow(spark, data_dir, lake_root)
    model, _ = load_artifact(spark, model_folder or pipeline.serving_model())
    requests_df = stream_table(spark, data_dir, "score_requests")
    responses = requests.build_request_scoring_job(
        requests_df, model, pipeline.lake.path("streams/replies")
    ).catch_up()
    return responses.select(
        "request_id", "api", F.isnull("error").alias("accepted"), "n", "predicted_tip"
    )


def trips_ingest_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_root: str | None = None,
    dates: StudyDates = STUDY
) -> DataFrame:
    """Clean incoming trips, append them exactly once to a month-partitioned table, and return daily totals."""
    stream_path = Lake(spark, lake_root).path("streams/trips_by_month")
    trips.start_trip_ingest(
        stream_table(spark, data_dir, "yellow_trips"), stream_path, dates.period
    ).awaitTermination()
    return totals_per_day(trips.read_ingested_trips(spark, stream_path))


def zone_features_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_root: str | None = None,
    dates: StudyDates = STUDY
) -> DataFrame:
    """Incrementally update the per-zone features used for scoring as trips arrive."""
    stream_path = Lake(spark, lake_root).path("streams/zone_features")
    summary_job = trips.build_zone_summary_job(
        stream_table(spark, data_dir, "yellow_trips"), stream_path, dates
    )
    return trips.zone_features(summary_job.catch_up())


def run_table_upsert_stream(
    spark: SparkSession, data_dir: str, *, lake_root: str | None = None
) -> DataFrame:
    """Upsert incoming status polls into a table holding the latest record for each training job."""
    stream_path = Lake(spark, lake_root).path("streams/run_table")
    latest_runs = runs.run_table(
        stream_table(spark, data_dir, "training_runs"), stream_path
    ).catch_up()
    valid_mae = last_value("metrics", METRICS["valid_mae"]).alias("valid_mae")
    return latest_runs.select(
        "job_name",
        "observed_at",
        "status",
        "created_at",
        valid_mae,
        "billable_s",
        "artifact",
    )
