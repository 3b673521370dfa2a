"""Distributed exact quantiles. Unlike Spark's ``median``, these do not collect a group's values in one task.

Call :func:`rank_distinct_values`, group its result by the same keys, and aggregate with the functions below.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.operators.ordering import GROUP_TOTAL, RUNNING_TOTAL, with_running_total


def rank_distinct_values(
    df: DataFrame, keys: Sequence[str], value_col: str, *aggregates: Column
) -> DataFrame:
    """Return the frequency (``copies``), cumulative count and ``aggregates`` per group and distinct non-null value."""
    non_null_df = df.where(F.col(value_col).isNotNull())
    value_counts = non_null_df.groupBy(*keys, value_col).agg(
        F.count("*").alias("copies"), *aggregates
    )
    return with_running_total(value_counts, keys, [value_col], F.col("copies"))


def nearest_rank_quantile(value: Column, quantile: float) -> Column:
    """Return an aggregate expression for the value at 1-based rank ``ceil(quantile * n)`` in the sorted group."""
    fraction = Fraction(str(quantile))
    reaches_quantile = (
        F.col(RUNNING_TOTAL) * fraction.denominator
        >= F.col(GROUP_TOTAL) * fraction.numerator
    )
    return F.min(F.when(reaches_quantile, value))


def median(value: Column) -> Column:
    """Return an aggregate expression for the exact median, averaging the two middle values for an even count."""
    upper_median = F.min(F.when(F.col(RUNNING_TOTAL) * 2 > F.col(GROUP_TOTAL), value))
    return (nearest_rank_quantile(value, 0.5) + upper_median) / 2
