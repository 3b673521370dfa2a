"""Data quality rules for cleaning raw trips and selecting the modelling population."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.times import elapsed_seconds
from meterlake.periods import STUDY, Period
from meterlake.schemas import CLEAN_TRIP_COLUMNS, DROPOFF, PICKUP, TARGET

# Plausibility bounds for a trip. Tips are only recorded for card payments.
CARD_PAYMENT = 1
MINUTES_RANGE = (1, 180)
DISTANCE_UPPER_BOUND = 100
FARE_RANGE = (2.5, 500)
TIP_UPPER_BOUND = 200


def _is_positive(column_name: str) -> Column:
    return (F.col(column_name) > 0) & ~F.isnan(column_name)


def _passes_all(rules: Iterable[Column]) -> Column:
    return reduce(and_, rules)


def _with_trip_minutes(trips: DataFrame) -> DataFrame:
    return trips.withColumn(
        "trip_minutes", elapsed_seconds(F.col(PICKUP), F.col(DROPOFF)) / 60
    )


def cleaning_rules(period: Period) -> dict[str, Column]:
    """Return the rules a raw row must pass to be a valid trip. Null and NaN fail every rule."""
    return {
        "period": period.contains(PICKUP),
        "positive_distance": _is_positive("trip_distance"),
        "positive_fare": _is_positive("fare_amount"),
        "dropoff_after_pickup": F.col(DROPOFF) > F.col(PICKUP),
    }


def modelling_rules() -> dict[str, Column]:
    """Return the rules a clean trip must pass to be used for tip modelling."""
    return {
        "card_payment": F.col("payment_type") == CARD_PAYMENT,
        "duration": F.col("trip_minutes").between(*MINUTES_RANGE),
        "distance_cap": F.col("trip_distance") < DISTANCE_UPPER_BOUND,
        "fare_range": F.col("fare_amount").between(*FARE_RANGE),
        "tip_range": (F.col(TARGET) >= 0) & (F.col(TARGET) < TIP_UPPER_BOUND),
    }


def filter_valid_trips(
    raw_trips: DataFrame, period: Period = STUDY.period
) -> DataFrame:
    """Keep the raw rows that pass the cleaning rules and add ``trip_minutes``."""
    return _with_trip_minutes(
        raw_trips.where(_passes_all(cleaning_rules(period).values()))
    )


def clean_trips(raw_trips: DataFrame, period: Period = STUDY.period) -> DataFrame:
    """Apply :func:`filter_valid_trips` and conform the result to the clean table's schema.

    Accepts the Parquet table, the CSV feed or a stream. Values that overflow their target type become null.
    """
    trips = filter_valid_trips(raw_trips, period).select(*CLEAN_TRIP_COLUMNS)
    columns_to_cast = [
        name for name, dtype in trips.dtypes if dtype != CLEAN_TRIP_COLUMNS[name]
    ]
    return trips.withColumns(
        {
            name: F.col(name).try_cast(CLEAN_TRIP_COLUMNS[name])
            for name in columns_to_cast
        }
    )


def filter_modelling_population(trips: DataFrame) -> DataFrame:
    """Keep the clean trips that pass the modelling rules."""
    return trips.where(_passes_all(modelling_rules().values()))


def compute_rule_funnel(
    raw_trips: DataFrame, period: Period = STUDY.period
) -> DataFrame:
    """Count the rows that reach, fail and pass each rule when applied in order, using a single table scan."""
    rules = cleaning_rules(period) | modelling_rules()
    failed_indices = [
        F.when(~rule.eqNullSafe(True), index)
        for index, rule in enumerate(rules.values())
    ]
    evaluated = _with_trip_minutes(raw_trips).select(
        F.coalesce(*failed_indices, F.lit(len(rules))).alias("rules_passed")
    )
    pass_counts = F.array(
        *[F.count_if(F.col("rules_passed") >= step) for step in range(len(rules) + 1)]
    )
    steps = evaluated.agg(pass_counts.alias("left")).select(
        "left", F.posexplode(F.lit(list(rules))).alias("at", "rule")
    )
    rows_in = F.get("left", F.col("at"))
    rows_out = F.get("left", F.col("at") + 1)
    return steps.select(
        (F.col("at") + 1).alias("step"),
        "rule",
        rows_in.alias("rows_in"),
        (rows_in - rows_out).alias("dropped"),
        rows_out.alias("rows_out"),
    )
