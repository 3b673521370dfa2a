"""Streaming ingestion of trip files and incremental zone feature updates for online scoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterlake.operators.cleaning import clean_trips
from meterlake.operators.features import ROLLING_TRIPS, model_trips, tip_rate
from meterlake.operators.ordering import top_n_per_group
from meterlake.operators.splits import is_train
from meterlake.periods import STUDY, Period, StudyDates
from meterlake.schemas import (
    CLEAN_TRIP_COLUMNS,
    MONTH_COLUMNS,
    PICKUP,
    TARGET,
    ZONE,
    to_ddl,
)
from meterlake.sources.monthly_table import with_month
from meterlake.streaming.runner import StreamJob, trigger
from meterlake.streaming.tables import UpsertTable

_RECENT_FIELDS = (PICKUP, "fare_amount", TARGET)

# The complete per-zone state. Summaries are mergeable, and their size stays bounded after a merge.
_ZONE_SUMMARY_SCHEMA = (
    f"{ZONE} int, rate_sum double, train_trips bigint, "
    f"recent array<struct<{PICKUP} timestamp_ntz, fare_amount double, {TARGET} double>>"
)


def start_trip_ingest(
    raw_df: DataFrame,
    base_dir: str,
    period: Period = STUDY.period,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Clean incoming trips and append them to a Parquet table partitioned by month.

    Spark's file source tracks processed files and its file sink commits each batch atomically, so
    restarts do not produce duplicate rows.
    """
    return (
        with_month(clean_trips(raw_df, period))
        .writeStream.format("parquet")
        .partitionBy(*MONTH_COLUMNS)
        .options(compression="snappy", checkpointLocation=f"{base_dir}/checkpoint")
        .trigger(**trigger(trigger_interval))
        .start(f"{base_dir}/table")
    )


def read_ingested_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the rows committed by :func:`start_trip_ingest`."""
    return spark.read.schema(to_ddl(CLEAN_TRIP_COLUMNS | MONTH_COLUMNS)).parquet(
        f"{base_dir}/table"
    )


def _merge_zone_summaries(existing_df: DataFrame, trips_df: DataFrame) -> DataFrame:
    """Return updated summaries for the zones in ``trips_df``. Trips are reduced map-side before any shuffle."""
    totals_df = trips_df.groupBy(ZONE).agg(
        F.sum(F.when(is_train(), tip_rate())).alias("rate_sum"),
        F.count_if(is_train()).alias("train_trips"),
        F.lit(True).alias("touched"),
    )
    latest_df = top_n_per_group(
        trips_df, [ZONE], [F.desc(name) for name in _RECENT_FIELDS], ROLLING_TRIPS
    )
    recent_df = latest_df.select(
        ZONE, F.array(F.struct(*_RECENT_FIELDS)).alias("recent")
    )
    newest_first = F.sort_array(F.flatten(F.collect_list("recent")), asc=False)
    return (
        totals_df.unionByName(recent_df, allowMissingColumns=True)
        .unionByName(existing_df, allowMissingColumns=True)
        .groupBy(ZONE)
        .agg(
            F.sum("rate_sum").alias("rate_sum"),
            F.sum("train_trips").alias("train_trips"),
            F.slice(newest_first, 1, ROLLING_TRIPS).alias("recent"),
            F.bool_or("touched").alias("touched"),
        )
        .where("touched")
    )


def build_zone_summary_job(
    raw_df: DataFrame, base_dir: str, dates: StudyDates = STUDY
) -> StreamJob:
    """Build a job that upserts each zone's training totals and latest trips, ordering late data by pickup time."""
    trips_df = (
        model_trips(raw_df, dates)
        .where(F.col(ZONE).isNotNull())
        .select(ZONE, "split", *_RECENT_FIELDS)
    )
    table = UpsertTable(
        raw_df.sparkSession, f"{base_dir}/table", _ZONE_SUMMARY_SCHEMA, [ZONE]
    )
    return StreamJob(
        trips_df,
        table,
        f"{base_dir}/checkpoint",
        per_batch=lambda df: _merge_zone_summaries(table.read(), df),
    )


def zone_features(summaries_df: DataFrame) -> DataFrame:
    """Compute the zone features for the next trip in each zone from the summary lookup table."""
    recent = F.col("recent")
    fare_sum = F.aggregate(
        recent["fare_amount"], F.lit(0.0), lambda acc, fare: acc + fare
    )
    return summaries_df.select(
        ZONE,
        F.try_divide("rate_sum", "train_trips").alias("zone_tip_rate"),
        F.nullif("train_trips", F.lit(0)).alias("zone_trips"),
        (fare_sum / F.size(recent)).alias("zone_rolling_fare_20"),
        recent[0][TARGET].alias("zone_prev_tip"),
        recent[0][PICKUP].alias("last_pickup"),
    )
