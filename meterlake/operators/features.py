"""Feature engineering for tip prediction."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.numbers import round_half_up, rounded_mean
from meterlake.functions.times import timestamp_ntz_literal
from meterlake.operators.cleaning import filter_modelling_population, filter_valid_trips
from meterlake.operators.history import (
    previous_value,
    rolling_mean,
    seconds_since_previous,
    with_window_features,
)
from meterlake.operators.ordering import top_n_per_group
from meterlake.operators.sizing import broadcast_if_small
from meterlake.operators.splits import is_train, is_valid, with_split
from meterlake.periods import STUDY, StudyDates
from meterlake.schemas import FEATURE_TABLE_COLUMNS, PICKUP, TARGET, ZONE
from meterlake.session import materialize

# Hours of the day, and ISO days of the week (Monday = 1).
RUSH_HOURS = (7, 8, 9, 16, 17, 18)
WEEKEND_DAYS = (6, 7)

ROLLING_TRIPS = 20

# Break ties between trips with the same pickup zone and timestamp.
_TIEBREAK_COLUMNS = (
    "fare_amount",
    TARGET,
    "trip_distance",
    "trip_minutes",
    "dolocationid",
    "passenger_count",
    "tolls_amount",
)


def tip_rate() -> Column:
    """Return the tip as a fraction of the fare."""
    return F.try_divide(TARGET, "fare_amount")


def model_trips(raw_trips: DataFrame, dates: StudyDates = STUDY) -> DataFrame:
    """Keep the raw trips that pass the cleaning and modelling rules, and assign each a ``split``."""
    return with_split(
        filter_modelling_population(filter_valid_trips(raw_trips, dates.period)),
        dates.valid_from,
    )


def with_calendar(trips: DataFrame) -> DataFrame:
    """Add the pickup's hour and day of the week, and 0/1 flags for weekends and rush hours."""
    hour, day = F.hour(PICKUP), F.weekday(PICKUP) + 1
    return trips.withColumns(
        {
            "pickup_hour": hour,
            "pickup_dow": day,
            "is_weekend": day.isin(*WEEKEND_DAYS).cast("int"),
            "is_rush_hour": hour.isin(*RUSH_HOURS).cast("int"),
        }
    )


def with_ratios(trips: DataFrame) -> DataFrame:
    """Add speed and fare per minute; both are null for zero-duration trips."""
    return trips.withColumns(
        {
            "avg_mph": F.try_divide("trip_distance", "trip_minutes") * 60,
            "fare_per_minute": F.try_divide("fare_amount", "trip_minutes"),
        }
    )


def fit_zone_encoding(trips: DataFrame) -> DataFrame:
    """Fit a target encoding per pickup zone: the mean training tip rate, plus training and validation trip counts.

    Validation tips are excluded, so the rate is null for zones with no training trips. It is also null for the
    null zone. No smoothing is applied, and a training trip's own tip contributes to its zone's rate.
    """
    train_tip_rate = F.when(is_train() & F.col(ZONE).isNotNull(), tip_rate())
    return trips.groupBy(ZONE).agg(
        F.avg(train_tip_rate).alias("zone_tip_rate"),
        F.nullif(F.count(train_tip_rate), F.lit(0)).alias("zone_trips"),
        F.count_if(is_valid()).alias("valid_trips"),
    )


def with_zone_encoding(trips: DataFrame, encoding: DataFrame) -> DataFrame:
    """Add ``zone_tip_rate`` and ``zone_trips``, which are null where the encoding does not cover the zone."""
    return trips.join(
        broadcast_if_small(encoding.select(ZONE, "zone_tip_rate", "zone_trips")),
        ZONE,
        "left",
    )


def with_zone_window_features(trips: DataFrame) -> DataFrame:
    """Add rolling and lag features over the zone's preceding trips; all are null for a zone's first trip.

    Trips are ordered by pickup time, so the previous trip may still be in progress and its tip not yet known.
    """
    columns = {
        "zone_rolling_fare_20": rolling_mean("fare_amount", ROLLING_TRIPS),
        "zone_prev_tip": previous_value(TARGET),
        "zone_seconds_since_prev": seconds_since_previous(PICKUP),
    }
    return with_window_features(trips, ZONE, PICKUP, columns, _TIEBREAK_COLUMNS)


def _with_zone_window_features_since(trips: DataFrame, since: datetime) -> DataFrame:
    """Apply :func:`with_zone_window_features` from ``since`` on, shuffling only the earlier trips needed for lookback."""
    in_range = F.col(PICKUP) >= timestamp_ntz_literal(since)
    latest_first = [F.desc_nulls_first(name) for name in (PICKUP, *_TIEBREAK_COLUMNS)]
    lookback_trips = top_n_per_group(
        trips.where(~in_range), [ZONE], latest_first, ROLLING_TRIPS
    )
    return with_zone_window_features(
        trips.where(in_range).union(materialize(lookback_trips))
    ).where(in_range)


def build_features(
    clean_trips: DataFrame,
    valid_from: datetime = STUDY.valid_from,
    since: datetime | None = None,
) -> DataFrame:
    """Build the feature table with one row per trip in the modelling population, optionally only from ``since`` on.

    Zone window features span the train/validation boundary. Only the columns they need are shuffled; all other
    features are derived afterwards.
    """
    trips = filter_modelling_population(clean_trips).select(
        ZONE, PICKUP, *_TIEBREAK_COLUMNS
    )
    return (
        (
            _with_zone_window_features_since(trips, since)
            if since
            else with_zone_window_features(trips)
        )
        .transform(with_zone_encoding, fit_zone_encoding(with_split(trips, valid_from)))
        .transform(with_calendar)
        .transform(with_ratios)
        .transform(with_split, valid_from)
        .select(*FEATURE_TABLE_COLUMNS)
    )


def summarize_splits(encoded_trips: DataFrame) -> DataFrame:
    """Return size, mean tip and encoding coverage per split. ``null_zone_rate`` is null if every trip has a rate."""
    return encoded_trips.groupBy("split").agg(
        F.count("*").alias("trips"),
        rounded_mean(F.col(TARGET), 3).alias("avg_tip"),
        round_half_up(F.avg("zone_tip_rate"), 4).alias("avg_zone_rate"),
        F.nullif(F.count_if(F.isnull("zone_tip_rate")), F.lit(0)).alias(
            "null_zone_rate"
        ),
    )
