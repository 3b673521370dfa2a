"""Reports on a bucket's object version listing. They identify cleanup candidates but never delete anything."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.numbers import BYTES_PER_GB, BYTES_PER_MB
from meterlake.functions.times import (
    DAY_SECONDS,
    elapsed_seconds,
    timestamp_ntz_literal,
)
from meterlake.operators.ordering import with_row_number

# Below this size, the overhead of opening a file outweighs the cost of reading it.
SMALL_FILE_BYTES = 128_000_000

# Storage price in USD per GB-month.
PRICE_PER_GB_MONTH = 0.025

_VERSION_COLUMNS = ("object_key", "version_id", "size_bytes", "modified_at")


def get_current_objects(versions: DataFrame) -> DataFrame:
    """Return the latest version of each object, excluding delete markers."""
    return versions.where(F.col("is_latest") & ~F.col("is_delete_marker"))


def summarize_folder_sizes(files: DataFrame) -> DataFrame:
    """Summarize the count and size of non-empty files in each folder, non-recursively."""
    name_length = F.length(F.substring_index("object_key", "/", -1))
    folder = F.left("object_key", F.length("object_key") - name_length)
    return (
        files.where(F.col("size_bytes") > 0)
        .groupBy(folder.alias("folder"))
        .agg(
            F.count("*").alias("files"),
            (F.sum("size_bytes") / BYTES_PER_MB).alias("total_mb"),
            (F.max("size_bytes") / BYTES_PER_MB).alias("largest_mb"),
            F.count_if(F.col("size_bytes") < SMALL_FILE_BYTES).alias("small_files"),
        )
    )


def purge_list(versions: DataFrame) -> DataFrame:
    """Return noncurrent versions and all delete markers, with the reclaimable bytes of each."""
    reclaimable_bytes = F.coalesce(
        F.when(~F.col("is_delete_marker"), F.col("size_bytes")), F.lit(0)
    )
    purgeable = versions.where(~F.col("is_latest") | F.col("is_delete_marker"))
    return purgeable.select(
        "object_key",
        "version_id",
        "is_delete_marker",
        reclaimable_bytes.alias("size_bytes"),
    )


def summarize_purge(
    purgeable: DataFrame, price_per_gb: float = PRICE_PER_GB_MONTH
) -> DataFrame:
    """Return a single-row summary of a purge list's size and monthly storage cost."""
    total_bytes = F.coalesce(F.sum("size_bytes"), F.lit(0))
    return purgeable.agg(
        F.count("*").alias("versions"),
        F.count_if("is_delete_marker").alias("delete_markers"),
        total_bytes.alias("total_bytes"),
        (total_bytes / BYTES_PER_GB).alias("size_gb"),
        (total_bytes / BYTES_PER_GB * price_per_gb).alias("monthly_cost_usd"),
    )


def find_expired_objects(
    versions: DataFrame, prefix: str, as_of: datetime, days: int
) -> DataFrame:
    """Return current objects under ``prefix`` that are more than ``days`` old, with ``age_days`` rounded down."""
    modified_at = F.col("modified_at")
    is_expired = F.col("object_key").startswith(prefix) & (
        modified_at < timestamp_ntz_literal(as_of - timedelta(days=days))
    )
    age_days = F.floor(
        elapsed_seconds(modified_at, timestamp_ntz_literal(as_of)) / DAY_SECONDS
    ).cast("int")
    return (
        get_current_objects(versions)
        .where(is_expired)
        .select(*_VERSION_COLUMNS, age_days.alias("age_days"))
    )


def find_excess_versions(
    versions: DataFrame, prefix: str, max_versions: int
) -> DataFrame:
    """Return versions under ``prefix`` beyond the latest ``max_versions`` per key, ranked by recency in ``newness``."""
    candidates = versions.where(
        F.col("object_key").startswith(prefix) & ~F.col("is_delete_marker")
    )
    newest_first = [F.desc("modified_at"), F.desc("version_id")]
    ranked = with_row_number(
        candidates.select(*_VERSION_COLUMNS), ["object_key"], newest_first, "newness"
    )
    return ranked.where(F.col("newness") > max_versions)
