"""Regression evaluation metrics computed from ``actual`` and ``predicted`` columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.numbers import (
    parse_decimal,
    exact_mean,
    round_half_up,
    rounded_mean,
    without_trailing_zeros,
)

# Bands of the actual tip in dollars. The letter prefixes make the labels sort in order.
NO_TIP_BAND = "a. $0 (no tip)"
BANDS_BY_UPPER_BOUND = {2: "b. under $2", 5: "c. $2-5", 10: "d. $5-10"}
TOP_BAND = "e. $10+"

# The highest mean absolute error, in dollars, at which a model is approved.
DEFAULT_MAE_THRESHOLD = 1.3
STRICT_MAE_THRESHOLD = 1.2


def _absolute_error() -> Column:
    return F.abs(F.col("actual") - F.col("predicted"))


def metric_columns(actual: Column, predicted: Column) -> list[Column]:
    """Return aggregate expressions for row count, MAE, RMSE, R-squared and the predicted and actual means.

    R-squared is 1 - SSE/SST, so it is negative for a model worse than the mean. It is null if all actuals are equal.
    """
    error = F.abs(actual - predicted)
    total_sum_of_squares = F.when(
        F.min(actual) < F.max(actual), F.var_pop(actual) * F.count(actual)
    )
    return [
        F.count("*").alias("rows_scored"),
        rounded_mean(error, 4).alias("mae"),
        round_half_up(F.sqrt(F.avg(error * error)), 4).alias("rmse"),
        round_half_up(
            1 - F.try_divide(F.sum(error * error), total_sum_of_squares), 4
        ).alias("r2"),
        rounded_mean(predicted, 3).alias("mean_predicted"),
        rounded_mean(actual, 3).alias("mean_actual"),
    ]


def regression_metrics(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute all :func:`metric_columns` per group in a single pass."""
    return scored.groupBy(*by).agg(*metric_columns(F.col("actual"), F.col("predicted")))


def tip_band(tip: Column) -> Column:
    """Return the first matching band. Negative tips count as under $2, and nulls fall through to the top band."""
    band = F.when(tip == 0, NO_TIP_BAND)
    for upper_bound, label in BANDS_BY_UPPER_BOUND.items():
        band = band.when(tip < upper_bound, label)
    return band.otherwise(TOP_BAND)


def error_by_band(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the trip count, means, MAE and share of the group's absolute error per group and actual tip band."""
    band_metrics = scored.groupBy(*by, tip_band(F.col("actual")).alias("tip_band")).agg(
        F.count("*").alias("trips"),
        rounded_mean(F.col("actual"), 2).alias("avg_actual"),
        rounded_mean(F.col("predicted"), 2).alias("avg_predicted"),
        rounded_mean(_absolute_error(), 2).alias("mae"),
        F.sum(_absolute_error()).alias("error"),
    )
    error_share = F.try_divide("error", F.sum("error").over(Window.partitionBy(*by)))
    return band_metrics.withColumn("error_share", error_share).drop("error")


def decimal_mean(column: str, digits: int) -> Column:
    """Aggregate a column of numeric strings to its exact mean, rounding half away from zero."""
    return exact_mean(
        parse_decimal(F.col(column)), F.col(column).cast("double"), digits
    )


def decimal_mae(digits: int) -> Column:
    """Aggregate ``actual`` and ``predicted`` numeric strings to the exact MAE, rounded like :func:`decimal_mean`."""
    actual = F.col("actual")
    predicted = F.col("predicted")
    approx_error = F.abs(actual.cast("double") - predicted.cast("double"))
    return exact_mean(
        F.abs(parse_decimal(actual) - parse_decimal(predicted)), approx_error, digits
    )


def decimal_error_by_band(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the trip count, means and MAE of :func:`error_by_band` from numeric strings, using exact decimals."""
    return scored.groupBy(
        *by, tip_band(F.col("actual").cast("double")).alias("tip_band")
    ).agg(
        F.count("*").alias("trips"),
        decimal_mean("actual", 2).alias("avg_actual"),
        decimal_mean("predicted", 2).alias("avg_predicted"),
        decimal_mae(2).alias("mae"),
    )


def apply_quality_gate(reports: DataFrame) -> DataFrame:
    """Add ``approved``, true if ``test_mae`` is at most ``max_mae``, and a ``message`` explaining any rejection."""
    mae = F.col("test_mae")
    threshold = F.col("max_mae")
    failure_message = F.format_string(
        "Test MAE %s is above the bar of %s",
        without_trailing_zeros(mae),
        without_trailing_zeros(threshold),
    )
    return reports.withColumns(
        {
            "approved": (mae <= threshold).eqNullSafe(True),
            "message": F.when(mae.isNull(), "No test MAE").when(
                mae > threshold, failure_message
            ),
        }
    )
