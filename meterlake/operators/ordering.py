"""Row numbers and running totals within groups that may be too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.session import materialize

SortOrder = Sequence[Column | str]

SLICE = "_slice"
RUNNING_TOTAL = "_running_total"
GROUP_TOTAL = "_group_total"


def with_range_slices(
    df: DataFrame, order: SortOrder, num_slices: int | None = None
) -> DataFrame:
    """Range-partition the rows evenly by ``order`` and add the partition ID as ``SLICE``. Ties share a slice.

    Spark samples the data to choose range boundaries, so the result is checkpointed to keep them stable.
    """
    partitioned = (
        df.repartitionByRange(num_slices, *order)
        if num_slices
        else df.repartitionByRange(*order)
    )
    return materialize(partitioned.withColumn(SLICE, F.spark_partition_id()))


def with_salted_range_slices(
    df: DataFrame, order: SortOrder, num_slices: int
) -> DataFrame:
    """Apply :func:`with_range_slices` with a unique ID as salt, so that duplicate rows can span slices.

    ``order`` must cover all columns. Sorting first keeps the IDs deterministic across task retries.
    """
    salted = df.sortWithinPartitions(*order).withColumn(
        "_serial", F.monotonically_increasing_id()
    )
    return with_range_slices(salted, [*order, "_serial"], num_slices).drop("_serial")


def with_running_total(
    df: DataFrame, keys: Sequence[str], order: SortOrder, weight: Column
) -> DataFrame:
    """Add the cumulative sum of ``weight`` per group as ``RUNNING_TOTAL`` and its overall sum as ``GROUP_TOTAL``.

    No task sorts more than one slice of a group. Each slice is prefixed with an offset row that holds
    the total weight of the group's preceding slices.
    """
    sliced = with_range_slices(df, [*keys, *order]).withColumn("_weight", weight)
    offset_window = Window.partitionBy(*keys).orderBy(SLICE)
    group_window = offset_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        sliced.groupBy(*keys, SLICE)
        .agg(F.sum("_weight").alias("_weight"))
        .select(
            *keys,
            SLICE,
            (F.sum("_weight").over(offset_window) - F.col("_weight")).alias("_weight"),
            F.sum("_weight").over(group_window).alias("_announced_total"),
        )
    )
    is_data = F.col("_announced_total").isNull()
    running_window = (
        Window.partitionBy(*keys, SLICE)
        .orderBy(is_data, *order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sliced.unionByName(offsets, allowMissingColumns=True)
        .withColumns(
            {
                RUNNING_TOTAL: F.sum("_weight").over(running_window),
                GROUP_TOTAL: F.max("_announced_total").over(running_window),
            }
        )
        .where(is_data)
        .select(*df.columns, RUNNING_TOTAL, GROUP_TOTAL)
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: SortOrder, output_col: str
) -> DataFrame:
    """Add a 1-based row number per group. Like ``row_number``, but scales to groups or whole tables of any size."""
    numbered = with_running_total(df, keys, order, F.lit(1).cast("bigint"))
    return numbered.drop(GROUP_TOTAL).withColumnRenamed(RUNNING_TOTAL, output_col)


def with_summary_rank(summary: DataFrame, *order: Column | str) -> DataFrame:
    """Add a ``place`` row number to a fixed-size summary, such as one row per model or per column."""
    return summary.withColumn("place", F.row_number().over(Window.orderBy(*order)))


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: SortOrder, n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group. Each task applies the limit locally before the shuffle."""
    ranked = df.withColumn(
        "_rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.where(F.col("_rank") <= n).drop("_rank")
