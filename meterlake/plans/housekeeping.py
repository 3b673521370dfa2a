"""Cost, inventory and cleanup reports for the cloud account. These jobs never stop or delete resources."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.operators import billing, objects, resources
from meterlake.periods import BILLING_PERIOD, RECORDS_AS_OF, Period
from meterlake.sources.lake import Lake
from meterlake.sources.listing import read_data_files
from meterlake.sources.tables import read_table

PROJECT = "fare-study"


def monthly_cost_report(
    spark: SparkSession, data_dir: str, *, period: Period = BILLING_PERIOD
) -> DataFrame:
    """Report the cost of each service per month, with each month's total."""
    return billing.cost_by_service(
        read_table(spark, data_dir, "billing_lines").where(period.has_day("usage_date"))
    )


def cost_by_project_tag(
    spark: SparkSession, data_dir: str, *, period: Period = BILLING_PERIOD
) -> DataFrame:
    """Report monthly cost per project using each resource's cost allocation tag, including unallocated cost."""
    billing_df = read_table(spark, data_dir, "billing_lines").where(
        period.has_day("usage_date")
    )
    return billing.cost_by_project(
        billing_df, read_table(spark, data_dir, "cloud_resources")
    )


def tagged_resource_counts(
    spark: SparkSession, data_dir: str, *, project: str = PROJECT
) -> DataFrame:
    """Count the resources tagged with ``project``, grouped by kind."""
    tagged_df = resources.filter_project_resources(
        read_table(spark, data_dir, "cloud_resources"), project
    )
    return tagged_df.groupBy("kind").agg(F.count("*").alias("resources"))


def teardown_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    project: str = PROJECT,
    levels: tuple[str, ...] = ("default", "all"),
) -> DataFrame:
    """List teardown actions for a project's billable (level ``default``) and free (level ``all``) resources."""
    return resources.plan_teardown_actions(
        read_table(spark, data_dir, "cloud_resources"), project, levels
    )


def resource_tag_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_root: str | None = None,
    project: str = PROJECT,
) -> DataFrame:
    """Write an inventory copy with the cost allocation tag set on manually provisioned resources, and list all tags."""
    merged_df = resources.with_cost_tag(
        read_table(spark, data_dir, "cloud_resources"), project
    )
    return resources.explode_tags(
        Lake(spark, lake_root).publish_rows("processed/resources", merged_df)
    )


def lake_file_inventory(
    spark: SparkSession, data_dir: str, *, bucket_root: str | None = None
) -> DataFrame:
    """Report the count and size of current files per folder, including the number of small files.

    If ``bucket_root`` is set, list the files under it instead of reading the exported version listing.
    """
    if bucket_root:
        return objects.summarize_folder_sizes(read_data_files(spark, bucket_root))
    return objects.summarize_folder_sizes(
        objects.get_current_objects(read_table(spark, data_dir, "object_versions"))
    )


def reclaimable_storage(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_root: str | None = None,
    price_per_gb: float = objects.PRICE_PER_GB_MONTH,
) -> DataFrame:
    """Write the purge list of noncurrent versions and delete markers, and report their monthly storage cost."""
    purgeable_df = objects.purge_list(read_table(spark, data_dir, "object_versions"))
    return objects.summarize_purge(
        Lake(spark, lake_root).publish_rows("outputs/purge_list", purgeable_df),
        price_per_gb,
    )


def expired_outputs(
    spark: SparkSession,
    data_dir: str,
    *,
    prefix: str = "outputs/",
    as_of: datetime = RECORDS_AS_OF,
    days: int = 30,
) -> DataFrame:
    """List the stored outputs that a lifecycle rule would expire after ``days`` days."""
    return objects.find_expired_objects(
        read_table(spark, data_dir, "object_versions"), prefix, as_of, days
    )


def surplus_images(
    spark: SparkSession, data_dir: str, *, prefix: str = "images/", keep: int = 3
) -> DataFrame:
    """List all but the latest ``keep`` images in each repository."""
    return objects.find_excess_versions(
        read_table(spark, data_dir, "object_versions"), prefix, keep
    )
