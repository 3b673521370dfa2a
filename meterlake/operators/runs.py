"""Training run results derived from repeated job status polls."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.entries import last_value
from meterlake.functions.numbers import nan_to_null
from meterlake.functions.text import JSON_NUMBER, anchor_pattern
from meterlake.operators.ordering import top_n_per_group, with_row_number

# Map output columns to the hyperparameter and metric names that training jobs report.
HYPERPARAMETERS = {
    "learning_rate": "learning-rate",
    "max_iter": "max-iter",
    "max_leaf_nodes": "max-leaf-nodes",
    "min_samples_leaf": "min-samples-leaf",
    "l2_regularization": "l2-regularization",
    "max_rows": "max-rows",
}
METRICS = {
    "valid_mae": "validation:mae",
    "valid_rmse": "validation:rmse",
    "valid_r2": "validation:r2",
    "baseline_mae": "baseline:mae",
}

# Hourly price of a training instance, in USD.
PRICE_PER_HOUR = 0.134


def current_records(polls: DataFrame) -> DataFrame:
    """Return the latest poll record for each job."""
    return top_n_per_group(polls, ["job_name"], [F.desc("observed_at")], 1)


def get_completed_runs(polls: DataFrame) -> DataFrame:
    """Return the latest record for each job whose current status is ``Completed``."""
    return current_records(polls).where(F.col("status") == "Completed")


def _parse_hyperparameter(name: str) -> Column:
    text = last_value("params", name)
    return F.when(
        text.rlike(anchor_pattern(rf"[ \t\r\n]*{JSON_NUMBER}[ \t\r\n]*")),
        text.try_cast("double"),
    )


def extract_run_results(
    polls: DataFrame, family: str, price_per_hour: float = PRICE_PER_HOUR
) -> DataFrame:
    """Return the hyperparameters, metrics and cost of each completed run whose name contains ``family``."""
    billable_seconds = F.coalesce("billable_s", F.lit(0))
    cost = F.round(billable_seconds * F.lit(Decimal(str(price_per_hour))) / 3600, 4)
    return get_completed_runs(polls.where(F.col("job_name").contains(family))).select(
        "job_name",
        *[
            _parse_hyperparameter(name).alias(column)
            for column, name in HYPERPARAMETERS.items()
        ],
        *[
            F.round(nan_to_null(last_value("metrics", name)), 4).alias(column)
            for column, name in METRICS.items()
        ],
        billable_seconds.alias("billable_s"),
        cost.cast("double").alias("cost_usd"),
        "artifact",
    )


def _leaderboard_order() -> list[Column]:
    """Return the sort keys: validation MAE ascending with nulls last, then job name to break ties."""
    return [F.isnull("valid_mae"), F.col("valid_mae"), F.col("job_name")]


def build_leaderboard(results: DataFrame) -> DataFrame:
    """Add each run's rank as ``place`` to the output of :func:`extract_run_results`."""
    return with_row_number(results, [], _leaderboard_order(), "place").select(
        "job_name", "place", *results.columns[1:]
    )


def summarize_experiments(results: DataFrame) -> DataFrame:
    """Return one row with the run count, total cost, MAE range and best run (``winner``); empty without runs."""
    summary = results.agg(
        F.count("*").alias("runs"),
        F.sum(F.col("cost_usd").cast("decimal(24,4)"))
        .cast("double")
        .alias("total_cost_usd"),
        F.round(F.max("valid_mae") - F.min("valid_mae"), 4).alias("mae_spread"),
        F.min_by(F.struct(*results.columns), F.struct(*_leaderboard_order())).alias(
            "winner"
        ),
    )
    return summary.where(F.col("runs") > 0)


def get_latest_run_per_family(polls: DataFrame, families: Sequence[str]) -> DataFrame:
    """Return each family's most recently created completed run. A job belongs to every family its name contains."""
    job_families = F.filter(
        F.lit(list(families)), lambda family: F.col("job_name").contains(family)
    )
    runs = get_completed_runs(polls).select(
        F.explode(job_families).alias("family"), "job_name", "created_at", "artifact"
    )
    return top_n_per_group(
        runs, ["family"], [F.desc("created_at"), F.desc("job_name")], 1
    )
