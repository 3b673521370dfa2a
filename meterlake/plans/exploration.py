"""Exploratory analysis and data profiling of the raw trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.operators import summaries
from meterlake.operators.cleaning import compute_rule_funnel
from meterlake.operators.csv_lines import filter_data_lines
from meterlake.operators.features import model_trips
from meterlake.operators.ordering import with_summary_rank
from meterlake.operators.profiling import count_missing_values, target_correlations
from meterlake.operators.splits import is_train
from meterlake.periods import REPORT_MONTH, STUDY, Period, StudyDates
from meterlake.schemas import PICKUP, TARGET, TRIP_COLUMNS
from meterlake.sources.lake import Lake
from meterlake.sources.tables import read_table, register_raw_trips, table_path


def raw_table_register(
    spark: SparkSession, data_dir: str, *, lake_root: str | None = None
) -> DataFrame:
    """Register the raw trips as an external table and count them per pickup month to reveal out-of-range dates."""
    table_name = register_raw_trips(
        Lake(spark, lake_root), table_path(data_dir, "yellow_trips")
    )
    return summaries.trips_per_month(spark.table(table_name))


def trip_counts_by_source(
    spark: SparkSession, data_dir: str, *, month: Period = REPORT_MONTH
) -> DataFrame:
    """Count the trips in the full Parquet table, in one month of it, and in the CSV feed."""
    trips = read_table(spark, data_dir, "yellow_trips")
    sources = {
        "parquet_all": trips,
        f"parquet_{month.start:%B}".lower(): trips.where(month.contains(PICKUP)),
        "csv": filter_data_lines(read_table(spark, data_dir, "trip_csv_lines")),
    }
    return summaries.union_with_label(
        "source", {name: summaries.count_trips(df) for name, df in sources.items()}
    )


def tip_by_payment_type(
    spark: SparkSession, data_dir: str, *, period: Period = REPORT_MONTH
) -> DataFrame:
    """Return the trip count and mean tip per payment type, ordered by descending trip count."""
    trips = read_table(spark, data_dir, "yellow_trips").where(period.contains(PICKUP))
    return summaries.tips_per_payment_type(trips).orderBy(
        F.desc("trips"), F.asc_nulls_last("payment_type")
    )


def daily_revenue(
    spark: SparkSession, data_dir: str, *, period: Period = REPORT_MONTH
) -> DataFrame:
    """Return daily trip counts and revenue in date order, to identify low-volume days."""
    trips = read_table(spark, data_dir, "yellow_trips").where(period.contains(PICKUP))
    return summaries.revenue_per_day(trips).orderBy("d")


def raw_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count known data quality defects in the raw trips and report the pickup time range."""
    return summaries.count_defects(read_table(spark, data_dir, "yellow_trips"))


def raw_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and NaN values per raw column, omitting columns with none."""
    return count_missing_values(read_table(spark, data_dir, "yellow_trips"))


def trips_preview(
    spark: SparkSession,
    data_dir: str,
    *,
    rows: int = 10,
    columns: tuple[str, ...] = (PICKUP, TARGET),
) -> DataFrame:
    """Preview selected columns of the raw trips. The scan stops once the row limit is reached."""
    return read_table(spark, data_dir, "yellow_trips").select(*columns).limit(rows)


def cleaning_funnel(
    spark: SparkSession, data_dir: str, *, dates: StudyDates = STUDY
) -> DataFrame:
    """Count the rows dropped by each cleaning rule between the raw trips and the feature table."""
    return compute_rule_funnel(
        read_table(spark, data_dir, "yellow_trips"), dates.period
    )


def leakage_correlations(
    spark: SparkSession, data_dir: str, *, dates: StudyDates = STUDY
) -> DataFrame:
    """Rank the raw numeric columns by their correlation with the tip to detect target leakage."""
    train_df = model_trips(read_table(spark, data_dir, "yellow_trips"), dates).where(
        is_train()
    )
    correlations = target_correlations(train_df.select(*TRIP_COLUMNS))
    return with_summary_rank(
        correlations, F.desc_nulls_last("correlation"), "column_name"
    )
