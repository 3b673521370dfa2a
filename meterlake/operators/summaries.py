"""Exploratory trip aggregations: counts, daily and monthly totals, payment types and data quality."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.numbers import cents, nan_to_null, rounded_mean
from meterlake.functions.times import day_start, month_start
from meterlake.schemas import DROPOFF, PICKUP, TARGET


def union_with_label(
    label_col: str, dfs_by_label: Mapping[object, DataFrame]
) -> DataFrame:
    """Union DataFrames with the same schema, prepending ``label_col`` to identify each row's source."""
    labeled_dfs = (
        df.select(F.lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    )
    return reduce(DataFrame.unionByName, labeled_dfs)


def count_trips(trips: DataFrame) -> DataFrame:
    """Return one row with the trip count. Counting unfiltered Parquet does not scan any columns."""
    return trips.agg(F.count("*").alias("trips"))


def trips_per_month(trips: DataFrame) -> DataFrame:
    """Count trips per pickup year and month. Trips without a pickup time are grouped under null."""
    return trips.groupBy(month_start(F.col(PICKUP)).alias("pickup_month")).agg(
        F.count("*").alias("trips")
    )


def tips_per_payment_type(trips: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the trip count and mean tip per group and payment type. The mean ignores null and NaN tips."""
    return trips.groupBy(*by, "payment_type").agg(
        F.count("*").alias("trips"),
        rounded_mean(nan_to_null(TARGET), 2).alias("avg_tip"),
    )


def revenue_per_day(trips: DataFrame) -> DataFrame:
    """Compute the trip count and revenue per pickup day ``d``. Revenue is summed in cents, then rounded to dollars."""
    return trips.groupBy(day_start(F.col(PICKUP)).alias("d")).agg(
        F.count("*").alias("trips"),
        F.round(F.sum(cents(nan_to_null("total_amount"))) / 100).alias("revenue"),
    )


def totals_per_day(partitioned_trips: DataFrame) -> DataFrame:
    """Count cleaned trips and sum their fares and minutes per pickup day, keeping the partition columns."""
    return partitioned_trips.groupBy(
        F.col(PICKUP).cast("date").alias("pickup_date"), "year", "month"
    ).agg(
        F.count("*").alias("trips"),
        F.sum("fare_amount").alias("fare_total"),
        F.sum("trip_minutes").alias("minutes_total"),
    )


def count_defects(raw_trips: DataFrame) -> DataFrame:
    """Return one row with the count of each known data quality defect (null if zero) and the pickup time range."""
    defect_conditions = {
        "null_passengers": F.isnull("passenger_count"),
        "zero_distance": F.col("trip_distance") <= 0,
        "nonpositive_total": F.col("total_amount") <= 0,
        "dropoff_before_pickup": F.col(DROPOFF) < F.col(PICKUP),
    }
    return raw_trips.agg(
        F.count("*").alias("rows_total"),
        *[
            F.nullif(F.count_if(condition), F.lit(0)).alias(name)
            for name, condition in defect_conditions.items()
        ],
        F.min(PICKUP).alias("first_pickup"),
        F.max(PICKUP).alias("last_pickup"),
    )
