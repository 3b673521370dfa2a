"""Jobs that monitor the cloud account using its stored logs and audit trail."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from meterlake.operators import alarms, audit, logs
from meterlake.periods import RECORDS_AS_OF, Period
from meterlake.sources.lake import Lake
from meterlake.sources.tables import read_table

# API calls that create or delete costly resources.
WATCHED_CALLS = (
    "CreateTrainingJob",
    "DeleteEndpoint",
    "DeleteFunctionUrlConfig",
    "DeleteNotebookInstance",
)


def audit_trail_latest(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = RECORDS_AS_OF,
    days: int = 30,
    names: tuple[str, ...] = WATCHED_CALLS,
    count: int = 5,
) -> DataFrame:
    """List who last created training jobs or deleted notebooks, endpoints and URLs, with IP addresses masked."""
    lookback_period = Period(as_of - timedelta(days=days), as_of)
    return audit.parse_call_details(
        audit.get_latest_calls(
            read_table(spark, data_dir, "audit_events"), names, lookback_period, count
        )
    )


def cold_start_report(
    spark: SparkSession, data_dir: str, *, window_seconds: int = 300
) -> DataFrame:
    """Report each function's cold starts and warm invocation duration per time window (five minutes by default)."""
    return logs.cold_starts(read_table(spark, data_dir, "log_lines"), window_seconds)


def alarm_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the error alarm over the stored logs and list each incident with its duration and error count."""
    return alarms.find_error_episodes(read_table(spark, data_dir, "log_lines"))


def alarm_backtest(
    spark: SparkSession, data_dir: str, *, threshold: int = 2, minutes: int = 1
) -> DataFrame:
    """List the notifications that a less sensitive alarm would have sent, to tune it before deployment."""
    states_df = alarms.compute_alarm_states(
        read_table(spark, data_dir, "log_lines"), ["log_group"], threshold, minutes
    )
    return alarms.filter_state_changes(states_df)


def log_retention_apply(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_root: str | None = None,
    as_of: datetime = RECORDS_AS_OF,
    days: int = 30,
) -> DataFrame:
    """Copy the last ``days`` days of logs into the lake and report stored and expired volume per log group."""
    logs_df = read_table(spark, data_dir, "log_lines")
    cutoff = as_of - timedelta(days=days)
    retained_df = Lake(spark, lake_root).publish_rows(
        "processed/retained_logs", logs.filter_retained_lines(logs_df, cutoff)
    )
    return logs.build_retention_report(logs_df, retained_df, cutoff)
