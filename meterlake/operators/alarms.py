"""Per-minute error counts and alarm states. Everything except episode detection also supports streaming input."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.times import time_bucket_index, time_bucket_start

ERROR_MARKER = "[ERROR]"
_SECONDS_PER_MINUTE = 60


def is_error() -> Column:
    """Return whether a log line reports an error."""
    return F.col("message").contains(ERROR_MARKER)


def _minute_bucket() -> Column:
    return time_bucket_index(F.col("ts"), _SECONDS_PER_MINUTE)


def count_errors_per_minute(logs: DataFrame) -> DataFrame:
    """Count total lines and error lines per log group and minute. Minutes with no lines are omitted."""
    return logs.groupBy(
        "log_group",
        time_bucket_start(_minute_bucket(), _SECONDS_PER_MINUTE).alias("minute_start"),
    ).agg(F.count("*").alias("line_count"), F.count_if(is_error()).alias("errors"))


def compute_alarm_states(
    logs: DataFrame,
    keys: Sequence[str],
    threshold: int = 1,
    minutes: int = 1,
    sample_column: str | None = None,
) -> DataFrame:
    """Compute the alarm ``state``, ``errors`` count and ``changed`` flag for each minute where the state could change.

    The state is ALARM when each of the last ``minutes`` minutes has at least ``threshold`` errors, else OK.
    Each error is exploded into its own minute and the lookback windows of the following ones, so one aggregation
    yields both the current and previous state, even for minutes with no logs and for out-of-order data.
    If ``sample_column`` is given, its minimum value among the minute's errors is included.
    """
    if threshold < 1 or minutes < 1:
        raise ValueError("threshold and minutes must be at least 1")
    age = F.col("_age")
    exploded = logs.where(is_error()).withColumn(
        "_age", F.explode(F.lit(list(range(minutes + 1))))
    )
    breached = [F.count_if(age == lag) >= threshold for lag in range(minutes + 1)]
    is_in_alarm = reduce(and_, breached[:-1])
    was_in_alarm = reduce(and_, breached[1:])
    return exploded.groupBy(
        *keys,
        time_bucket_start(_minute_bucket() + age, _SECONDS_PER_MINUTE).alias(
            "minute_start"
        ),
    ).agg(
        F.when(is_in_alarm, "ALARM").otherwise("OK").alias("state"),
        F.count_if(age == 0).alias("errors"),
        *(
            [F.min(F.when(age == 0, F.col(sample_column))).alias(sample_column)]
            if sample_column
            else []
        ),
        (is_in_alarm != was_in_alarm).alias("changed"),
    )


def filter_state_changes(states: DataFrame) -> DataFrame:
    """Keep the rows from :func:`compute_alarm_states` where the alarm is raised or cleared."""
    return states.where("changed").drop("changed")


def find_error_episodes(logs: DataFrame) -> DataFrame:
    """Return one row per run of consecutive minutes with errors in each log group.

    The window input has one row per minute, so its size is bounded by the time span rather than the log volume.
    """
    error_minutes = (
        logs.where(is_error())
        .groupBy("log_group", _minute_bucket().alias("minute"))
        .agg(F.count("*").alias("errors"), F.min("ts").alias("first_error_at"))
    )
    # Gaps and islands: minute minus row number is constant across consecutive minutes.
    run_id = F.col("minute") - F.row_number().over(
        Window.partitionBy("log_group").orderBy("minute")
    )
    return (
        error_minutes.withColumn("run", run_id)
        .groupBy("log_group", "run")
        .agg(
            time_bucket_start(F.min("minute"), _SECONDS_PER_MINUTE).alias(
                "alarm_start"
            ),
            time_bucket_start(F.max("minute") + 1, _SECONDS_PER_MINUTE).alias("ok_at"),
            F.count("*").alias("minutes"),
            F.sum("errors").alias("errors"),
            F.min("first_error_at").alias("first_error_at"),
        )
        .drop("run")
    )
