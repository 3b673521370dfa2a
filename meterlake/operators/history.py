"""Skew-resistant window features computed over each key's preceding rows.

A plain ``Window.partitionBy(key)`` sorts all rows of a key in one task. This module splits each key into
time-ordered slices and windows them independently, which is exact for all but the first ``lookback`` rows
of a slice. Those rows are recomputed from the boundary rows (the first and last ``lookback`` rows of each
slice), which cover their window frames and are a small fraction of the data.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from meterlake.functions.times import DAY_SECONDS, elapsed_seconds, time_bucket_index
from meterlake.operators.ordering import SLICE, SortOrder, with_salted_range_slices
from meterlake.operators.sizing import measure_group_sizes

MIN_SLICE_ROWS = 10_000
MAX_SLICE_ROWS = 2_000_000


@dataclass(frozen=True)
class WindowFeature:
    """A window expression and the number of preceding rows that it reads."""

    rows: int
    over: Callable[[WindowSpec], Column]


def rolling_mean(column: str, lookback: int) -> WindowFeature:
    """Build a feature for the mean of ``column`` over up to ``lookback`` preceding rows, excluding the current row."""
    return WindowFeature(
        lookback, lambda window: F.avg(column).over(window.rowsBetween(-lookback, -1))
    )


def previous_value(column: str) -> WindowFeature:
    """Build a lag feature for the previous row's value of ``column``."""
    return WindowFeature(1, lambda window: F.lag(column).over(window))


def seconds_since_previous(time_col: str) -> WindowFeature:
    """Build a feature for the whole seconds elapsed since the previous row's ``time_col``."""
    return WindowFeature(
        1, lambda window: elapsed_seconds(F.lag(time_col).over(window), F.col(time_col))
    )


def with_window_features(
    df: DataFrame,
    key: str,
    time_col: str,
    features: dict[str, WindowFeature],
    tiebreakers: Sequence[str] = (),
    max_slice_rows: int = MAX_SLICE_ROWS,
) -> DataFrame:
    """Add a column for each of ``features``, computed from the preceding rows with the same ``key``.

    Rows are ordered by ``time_col``, ``tiebreakers`` and then all other columns, nulls last, so the result
    does not depend on input order or partitioning. Null keys form their own group.
    """
    sort_cols = [
        name
        for name in dict.fromkeys([time_col, *tiebreakers, *df.columns])
        if name != key
    ]
    order = [F.col(name).asc_nulls_last() for name in sort_cols]
    sliced, num_slices = _assign_slices(df, key, time_col, order, max_slice_rows)
    return _apply_sliced_windows(
        sliced, key, order, features, num_slices, max_slice_rows
    ).select(*df.columns, *features)


def _assign_slices(
    df: DataFrame, key: str, time_col: str, order: SortOrder, max_rows: int
) -> tuple[DataFrame, int]:
    """Return ``df`` with a ``SLICE`` column, and an upper bound on the number of slices per key.

    Time buckets need no extra shuffle, so they are tried first, sized from the largest daily row count.
    Falls back to range partitioning when rows are concentrated in a few timestamps.
    """
    daily_stats = measure_group_sizes(
        df, key, time_bucket_index(F.col(time_col), DAY_SECONDS)
    )
    rows_per_task = daily_stats.rows // df.sparkSession.sparkContext.defaultParallelism
    row_limit = min(max(rows_per_task, MIN_SLICE_ROWS), max_rows)
    if daily_stats.largest <= row_limit:
        bucket_days = max(1, row_limit // (4 * max(daily_stats.largest, 1)))
        return (
            df.withColumn(
                SLICE, time_bucket_index(F.col(time_col), bucket_days * DAY_SECONDS)
            ),
            daily_stats.groups,
        )

    bucket = time_bucket_index(
        F.col(time_col), max(1, DAY_SECONDS * row_limit // (4 * daily_stats.largest))
    )
    bucket_stats = measure_group_sizes(df, key, bucket)
    if bucket_stats.largest <= row_limit:
        return df.withColumn(SLICE, bucket), bucket_stats.groups

    num_slices = 2 * daily_stats.rows // row_limit
    return with_salted_range_slices(df, [key, *order], num_slices), num_slices


def _apply_sliced_windows(
    sliced: DataFrame,
    key: str,
    order: SortOrder,
    features: dict[str, WindowFeature],
    num_slices: int,
    max_rows: int,
    level: int = 0,
) -> DataFrame:
    """Window each slice, then recompute its leading rows from the boundary rows, recursing if there are too many."""
    lookback = max(feature.rows for feature in features.values())
    origin_col = f"_origin_{level}"
    position_col = f"_position_{level}"

    def build_feature_columns(window: WindowSpec) -> dict[str, Column]:
        return {name: feature.over(window) for name, feature in features.items()}

    slice_window = Window.partitionBy(key, SLICE).orderBy(*order)
    windowed = sliced.withColumns(
        {
            position_col: F.row_number().over(slice_window),
            "_is_last": F.lead(SLICE, lookback, -1).over(slice_window).eqNullSafe(-1),
            **build_feature_columns(slice_window),
        }
    )
    is_leading = F.col(position_col) <= lookback
    boundary_df = (
        windowed.where(is_leading | F.col("_is_last"))
        .drop("_is_last", *features)
        .withColumn(origin_col, F.col(SLICE))
    )
    boundary_order = [F.col(origin_col).asc_nulls_last(), F.col(position_col)]

    fan_in = max(2, max_rows // (2 * lookback))
    if num_slices <= fan_in:
        boundary_df = boundary_df.withColumns(
            build_feature_columns(Window.partitionBy(key).orderBy(*boundary_order))
        )
    else:
        merged = boundary_df.withColumn(SLICE, F.floor(F.col(SLICE) / fan_in))
        boundary_df = _apply_sliced_windows(
            merged,
            key,
            boundary_order,
            features,
            num_slices // fan_in + 1,
            max_rows,
            level + 1,
        )

    # Both branches sort by all columns, which prevents column pruning and lets them reuse the same shuffle.
    output_cols = [*sliced.columns, *features]
    return (
        windowed.where(~is_leading)
        .select(*output_cols)
        .union(boundary_df.where(is_leading).select(*output_cols))
    )
