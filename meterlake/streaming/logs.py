"""Error metrics and alarms over a stream of log lines.

Lines are pre-aggregated per minute before the shuffle, which limits skew from high-volume log groups.
There is no watermark, so a line that arrives days late still updates its minute.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from meterlake.operators.alarms import compute_alarm_states, count_errors_per_minute
from meterlake.streaming.runner import StreamJob
from meterlake.streaming.tables import UpsertTable


def error_metric(logs_df: DataFrame, folder: str) -> StreamJob:
    """Build a job that upserts line and error counts per log group and minute."""
    counts_df = count_errors_per_minute(logs_df)
    table = UpsertTable(
        logs_df.sparkSession,
        f"{folder}/table",
        counts_df.schema,
        ["log_group", "minute_start"],
    )
    return StreamJob(counts_df, table, f"{folder}/checkpoint", output_mode="update")


def error_alarm(
    logs_df: DataFrame,
    folder: str,
    keys: Sequence[str] = ("log_group",),
    threshold: int = 1,
    minutes: int = 1,
    evidence: str | None = None,
) -> StreamJob:
    """Build a job that upserts state transitions from :func:`compute_alarm_states` into a notification table.

    A late error can merge two incidents, in which case the transitions between them are retracted.
    """
    states_df = compute_alarm_states(logs_df, keys, threshold, minutes, evidence)
    table = UpsertTable(
        logs_df.sparkSession,
        f"{folder}/table",
        states_df.schema,
        [*keys, "minute_start"],
        live="changed",
    )
    return StreamJob(states_df, table, f"{folder}/checkpoint", output_mode="update")
