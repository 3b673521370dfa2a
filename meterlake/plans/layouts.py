"""Jobs that build the clean trip tables and measure how file format and partitioning affect size and scan cost."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.operators import file_sizes
from meterlake.operators.cleaning import clean_trips
from meterlake.operators.csv_lines import parse_lines
from meterlake.operators.summaries import union_with_label, tips_per_payment_type
from meterlake.periods import REPORT_MONTH, STUDY, Period, StudyDates
from meterlake.plans.flow import ZONE_BUCKETS, TripFlow
from meterlake.schemas import (
    CLEAN_TRIP_COLUMNS,
    CSV_TRIP_COLUMNS,
    MONTH_COLUMNS,
    PICKUP,
    TARGET,
    TRIP_COLUMNS,
)
from meterlake.sources.csv_files import export_csv, read_csv_export
from meterlake.sources.folders import resolve_folder
from meterlake.sources.lake import Lake
from meterlake.sources.listing import read_data_files
from meterlake.sources.monthly_table import estimate_files_per_bucket, select_period
from meterlake.sources.tables import read_table_repartitioned, read_table


def trips_clean_build(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_root: str | None = None,
    dates: StudyDates = STUDY,
) -> DataFrame:
    """Build and register the cleaned, typed trip table, and return its rows."""
    return TripFlow(spark, data_dir, lake_root, dates).clean.rows


def trips_partition_build(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_root: str | None = None,
    dates: StudyDates = STUDY,
    buckets: int = ZONE_BUCKETS,
    files_per_bucket: int = 1,
) -> DataFrame:
    """Rewrite the clean table partitioned by month and bucketed by pickup zone, and summarize each partition.

    Each file is written by one task. Increase ``files_per_bucket`` if a skewed zone is too large for a single task.
    """
    pipeline = TripFlow(spark, data_dir, lake_root, dates)
    grouped_by_month = (
        pipeline.monthly_table(buckets, files_per_bucket=files_per_bucket)
        .read()
        .groupBy(*MONTH_COLUMNS)
    )
    return grouped_by_month.agg(
        F.count("*").alias("trips"),
        F.min(PICKUP).alias("first_pickup"),
        F.max(PICKUP).alias("last_pickup"),
    )


def month_partition_reload(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_root: str | None = None,
    dates: StudyDates = STUDY,
    month: Period = REPORT_MONTH,
) -> DataFrame:
    """Overwrite one monthly partition with trips from the CSV feed and summarize every partition.

    Large buckets are split into multiple files, each written by a separate task.
    """
    pipeline = TripFlow(spark, data_dir, lake_root, dates)
    parsed_df = parse_lines(
        read_table_repartitioned(spark, data_dir, "trip_csv_lines"), CSV_TRIP_COLUMNS
    )
    # Materialize first: predicate pushdown would otherwise repeat the CSV parsing for each cleaning rule.
    staged_df = pipeline.lake.publish_rows("processed/trip_deliveries", parsed_df)
    sources = (pipeline.raw.rows, dates.period), (staged_df, month)
    files_per_bucket = max(
        estimate_files_per_bucket(df.count(), period, ZONE_BUCKETS)
        for df, period in sources
    )
    table = pipeline.monthly_table(from_raw=True, files_per_bucket=files_per_bucket)
    table.replace_month(
        clean_trips(staged_df, dates.period), month.start.year, month.start.month
    )
    grouped_by_month = table.read().groupBy(*MONTH_COLUMNS)
    return grouped_by_month.agg(
        F.count("*").alias("trips"), F.sum("fare_amount").alias("fare_total")
    )


def _ensure_clean_csv(pipeline: TripFlow) -> str:
    dataset = pipeline.lake.dataset("processed/trips_clean_csv")
    return dataset.ensure(
        lambda version_dir: export_csv(pipeline.clean.rows, version_dir),
        pipeline.clean.origin,
    )


def tips_by_layout(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_root: str | None = None,
    dates: StudyDates = STUDY,
    month: Period = REPORT_MONTH,
) -> DataFrame:
    """Aggregate a month's tips by payment type from CSV, flat Parquet and partitioned Parquet; results must match."""
    pipeline = TripFlow(spark, data_dir, lake_root, dates)
    partitioned_df = pipeline.monthly_table(buckets=None).read()
    layouts = {
        "csv": read_csv_export(
            spark, _ensure_clean_csv(pipeline), CLEAN_TRIP_COLUMNS
        ).where(month.contains(PICKUP)),
        "flat": pipeline.clean.rows.where(month.contains(PICKUP)),
        "partitioned_by_time": select_period(partitioned_df, month),
        "partitioned_by_keys": partitioned_df.where(month.month_partitions()),
    }
    combined_df = union_with_label(
        "layout",
        {name: df.select("payment_type", TARGET) for name, df in layouts.items()},
    )
    return tips_per_payment_type(combined_df, by=["layout"])


def scan_bytes_by_layout(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_root: str | None = None,
    dates: StudyDates = STUDY,
    month: Period = REPORT_MONTH,
    price_per_tb: float = file_sizes.PRICE_PER_TB_SCANNED,
) -> DataFrame:
    """Estimate the bytes scanned and cost of querying a month's tips by payment type in each layout.

    ``partitioned_unpruned`` shows that filtering on pickup time alone does not prune partitions and scans every month.
    """
    pipeline = TripFlow(spark, data_dir, lake_root, dates)
    all_files_df = read_data_files(
        spark, pipeline.monthly_table(buckets=None).folder, MONTH_COLUMNS
    )
    month_files_df = all_files_df.where(month.month_partitions())
    root = resolve_folder(spark, pipeline.lake.root)
    query_columns = ["payment_type", TARGET]
    scans = {
        "csv": file_sizes.estimate_full_scan_bytes(
            read_data_files(spark, _ensure_clean_csv(pipeline))
        ),
        "flat": file_sizes.estimate_column_scan_bytes(
            read_data_files(spark, pipeline.clean.origin),
            root,
            [PICKUP, *query_columns],
        ),
        "partitioned_unpruned": file_sizes.estimate_column_scan_bytes(
            all_files_df, root, [PICKUP, *query_columns]
        ),
        "partitioned_by_time": file_sizes.estimate_column_scan_bytes(
            month_files_df, root, [PICKUP, *query_columns]
        ),
        "partitioned_by_keys": file_sizes.estimate_column_scan_bytes(
            month_files_df, root, query_columns
        ),
    }
    return file_sizes.estimate_scan_costs(
        union_with_label("layout", scans), price_per_tb
    )


def format_size_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_root: str | None = None,
    period: Period = REPORT_MONTH,
) -> DataFrame:
    """Write a period of raw trips as both CSV and Parquet and compare their storage sizes."""
    lake = Lake(spark, lake_root)
    trips_df = read_table(spark, data_dir, "yellow_trips").where(
        period.contains(PICKUP)
    )
    csv_dir = lake.dataset("outputs/format_sizes/csv").publish(
        lambda version_dir: export_csv(trips_df, version_dir)
    )
    parquet_dir = lake.dataset("outputs/format_sizes/parquet").publish(
        lambda version_dir: trips_df.write.parquet(version_dir, compression="snappy")
    )
    exports = {
        "csv": (
            read_csv_export(spark, csv_dir, TRIP_COLUMNS),
            read_data_files(spark, csv_dir),
        ),
        "parquet": (
            spark.read.schema(trips_df.schema).parquet(parquet_dir),
            read_data_files(spark, parquet_dir),
        ),
    }
    return file_sizes.compare_formats(exports)
