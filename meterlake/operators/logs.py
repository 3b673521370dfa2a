"""Metrics parsed from unstructured function and training logs."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.text import DECIMAL, parse_cell, anchor_pattern
from meterlake.functions.times import (
    time_bucket_index,
    time_bucket_start,
    timestamp_ntz_literal,
)
from meterlake.operators.quantiles import median, rank_distinct_values

# Matches a logged metric, such as "validation:mae=1.2345;". Only R-squared can be negative.
_METRIC_PATTERN = (
    r"(?:(?:validation:mae|validation:rmse|baseline:mae)=|validation:r2=-?)[0-9.]+(?=;)"
)

# Matches the line that a boosting job logs after each round.
_BOOSTING_ROUND_PATTERN = anchor_pattern(
    rf"\[([0-9]{{1,9}})\]\ttrain-mae:({DECIMAL})\tvalidation-mae:({DECIMAL})"
)


def extract_final_metrics(logs: DataFrame) -> DataFrame:
    """Return the latest value, its timestamp and the number of logged values for each job and metric."""
    matches = logs.where(F.col("job_name").isNotNull()).select(
        "job_name",
        "ts",
        "line_id",
        F.posexplode(F.regexp_extract_all("message", F.lit(_METRIC_PATTERN), 0)),
    )
    metrics = matches.withColumns(
        {
            "metric": F.substring_index("col", "=", 1),
            "value": parse_cell(F.substring_index("col", "=", -1), "double"),
        }
    )
    return (
        metrics.where(F.col("value").isNotNull())
        .groupBy("job_name", "metric")
        .agg(
            F.max_by("value", F.struct("ts", "line_id", "pos")).alias("value"),
            F.max("ts").alias("logged_at"),
            F.count("*").alias("matches"),
        )
    )


def summarize_learning_curves(logs: DataFrame) -> DataFrame:
    """Return each boosting job's first, last and best validation MAE, and the train-validation gap at the best round.

    If a round was logged more than once, for example after a restart, the latest line is used.
    """
    round_no, train_mae, val_mae = (
        F.regexp_extract("message", _BOOSTING_ROUND_PATTERN, group)
        for group in (1, 2, 3)
    )
    errors = F.struct(
        train_mae.try_cast("double").alias("train"),
        val_mae.try_cast("double").alias("valid"),
    )
    curve = (
        logs.where(
            F.col("job_name").isNotNull()
            & F.col("message").rlike(_BOOSTING_ROUND_PATTERN)
        )
        .groupBy("job_name", round_no.try_cast("int").alias("round"))
        .agg(F.max_by(errors, F.struct("ts", "line_id")).alias("errors"))
        .select("job_name", "round", "errors.*")
    )
    best_round = F.min(F.struct("valid", "round", "train"))
    return curve.groupBy("job_name").agg(
        F.count("*").alias("rounds"),
        F.min_by("valid", "round").alias("first_mae"),
        F.max_by("valid", "round").alias("last_mae"),
        best_round["round"].alias("best_round"),
        best_round["valid"].alias("best_mae"),
        (best_round["valid"] - best_round["train"]).alias("gap"),
    )


def _extract_milliseconds(label: str) -> Column:
    """Extract the number between the first occurrence of ``label`` in the message and the next "ms"."""
    return parse_cell(
        F.trim(F.regexp_extract("message", f"(?s){label}(.*?)ms", 1)), "double"
    )


def cold_starts(logs: DataFrame, window_seconds: int = 300) -> DataFrame:
    """Return cold and warm call counts, latest init duration and median warm duration per function and time window."""
    is_cold, duration = F.col("cold"), F.col("ms")
    has_init = F.col("message").contains("Init Duration")
    invocations = logs.where(F.col("message").contains("REPORT")).select(
        "log_group",
        time_bucket_start(
            time_bucket_index(F.col("ts"), window_seconds), window_seconds
        ).alias("window_start"),
        has_init.alias("cold"),
        F.when(has_init, _extract_milliseconds("Init Duration:"))
        .otherwise(_extract_milliseconds("Duration:"))
        .alias("ms"),
        F.when(has_init, F.struct("ts", "line_id")).alias("started"),
    )
    ranks = rank_distinct_values(
        invocations,
        ["log_group", "window_start", "cold"],
        "ms",
        F.max("started").alias("started"),
    )
    return ranks.groupBy("log_group", "window_start").agg(
        F.sum(F.when(is_cold, F.col("copies")).otherwise(0)).alias("cold_starts"),
        F.sum(F.when(~is_cold, F.col("copies")).otherwise(0)).alias("warm_calls"),
        F.max_by(duration, "started").alias("last_init_ms"),
        median(F.when(~is_cold, duration)).alias("warm_median_ms"),
    )


def filter_retained_lines(logs: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the log lines at or after the retention ``cutoff``."""
    return logs.where(F.col("ts") >= timestamp_ntz_literal(cutoff))


def build_retention_report(
    logs: DataFrame, retained_logs: DataFrame, cutoff: datetime
) -> DataFrame:
    """Report stored, expired and retained line counts, and stored and retained bytes, per log group."""
    total_bytes = F.coalesce(F.sum(F.octet_length("message")), F.lit(0))
    stored_stats = logs.groupBy("log_group").agg(
        F.count("*").alias("stored_lines"),
        total_bytes.alias("stored_bytes"),
        F.count_if(F.col("ts") < timestamp_ntz_literal(cutoff)).alias("expired_lines"),
    )
    retained_stats = retained_logs.groupBy("log_group").agg(
        F.count("*").alias("kept_lines"), total_bytes.alias("kept_bytes")
    )
    return stored_stats.join(retained_stats, "log_group", "left").fillna(
        0, ["kept_lines", "kept_bytes"]
    )
