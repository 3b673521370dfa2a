"""Jobs that build, validate and export the feature table for training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.operators import profiling
from meterlake.operators.features import (
    fit_zone_encoding,
    model_trips,
    summarize_splits,
    with_zone_encoding,
)
from meterlake.operators.sampling import sample_exact
from meterlake.operators.splits import (
    HOLDOUT_CHANNELS,
    TRAINING_CHANNELS,
    is_train,
    is_valid,
)
from meterlake.operators.summaries import union_with_label
from meterlake.periods import STUDY, StudyDates
from meterlake.plans.flow import TripFlow
from meterlake.schemas import DROPOFF, PICKUP, TARGET, ZONE
from meterlake.sources.channels import read_channel
from meterlake.sources.tables import read_table


def trip_features_build(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_root: str | None = None,
    dates: StudyDates = STUDY,
) -> DataFrame:
    """Build, register and return the feature table of card-paid trips, partitioned by split."""
    return TripFlow(spark, data_dir, lake_root, dates).features.rows


def feature_table_check(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_root: str | None = None,
    dates: StudyDates = STUDY,
) -> DataFrame:
    """Check the stored feature table for missing values, invalid ranges, drift between splits and target leakage."""
    return profiling.build_feature_report(
        TripFlow(spark, data_dir, lake_root, dates).features.rows
    )


def valid_split_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_root: str | None = None,
    dates: StudyDates = STUDY,
) -> DataFrame:
    """Profile the numeric columns of the feature table's validation split, scanning only that partition."""
    validation_df = TripFlow(spark, data_dir, lake_root, dates).features.rows.where(
        is_valid()
    )
    return profiling.profile_columns(
        validation_df, profiling.numeric_columns(validation_df)
    ).withColumnRenamed("rows", "split_rows")


def zone_tip_encoding(
    spark: SparkSession, data_dir: str, *, dates: StudyDates = STUDY
) -> DataFrame:
    """Fit the tip rate encoding for each pickup zone on the training split, and report zones it does not cover."""
    return fit_zone_encoding(
        model_trips(read_table(spark, data_dir, "yellow_trips"), dates)
    )


def split_summary(
    spark: SparkSession, data_dir: str, *, dates: StudyDates = STUDY
) -> DataFrame:
    """Compare the training and validation splits by row count, mean tip and zone encoding coverage."""
    trips_df = model_trips(read_table(spark, data_dir, "yellow_trips"), dates)
    return summarize_splits(with_zone_encoding(trips_df, fit_zone_encoding(trips_df)))


def tip_median_approx(
    spark: SparkSession, data_dir: str, *, dates: StudyDates = STUDY
) -> DataFrame:
    """Compute approximate median tips by split and pickup zone to detect target drift."""
    return profiling.target_by_split_and_zone(
        model_trips(read_table(spark, data_dir, "yellow_trips"), dates)
    )


def exact_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    dates: StudyDates = STUDY,
    sizes: tuple[int, ...] = (1000, 1_500_000),
    seed: int = 42,
) -> DataFrame:
    """Draw a reproducible uniform sample of each exact size from the training split."""
    train_df = model_trips(read_table(spark, data_dir, "yellow_trips"), dates).where(
        is_train()
    )
    trips_df = train_df.select(
        PICKUP, DROPOFF, ZONE, "trip_distance", "fare_amount", TARGET
    )
    return union_with_label(
        "sample_size", {size: sample_exact(trips_df, size, seed) for size in sizes}
    )


def training_channels_export(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_root: str | None = None,
    dates: StudyDates = STUDY,
) -> DataFrame:
    """Export the feature table as the train and validation channels, and return the exported rows."""
    root = TripFlow(spark, data_dir, lake_root, dates).channels
    return union_with_label(
        "channel",
        {name: read_channel(spark, f"{root}/{name}") for name in TRAINING_CHANNELS},
    )


def summarize_channels(spark: SparkSession, root: str) -> DataFrame:
    """Read each holdout channel under ``root`` and return its row count and mean tip."""
    agg_exprs = F.count("*").alias("row_count"), F.avg(TARGET).alias("mean_tip")
    return union_with_label(
        "channel",
        {
            name: read_channel(spark, f"{root}/{name}").agg(*agg_exprs)
            for name in HOLDOUT_CHANNELS
        },
    )


def holdout_channels_prepare(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_root: str | None = None,
    dates: StudyDates = STUDY,
) -> DataFrame:
    """Split the feature table into train, validation and held-out test channels without dropping rows."""
    return summarize_channels(
        spark, TripFlow(spark, data_dir, lake_root, dates).holdout_channels()
    )
