"""Column profiling to detect missing values (null or NaN), out-of-range values, drift and target leakage."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from meterlake.functions.numbers import nan_to_null
from meterlake.operators.quantiles import median, rank_distinct_values
from meterlake.operators.splits import is_train
from meterlake.operators.summaries import union_with_label
from meterlake.schemas import TARGET, ZONE
from meterlake.session import materialize

# Correlation with the target above this threshold suggests target leakage.
LEAKAGE_CORRELATION_THRESHOLD = 0.9

# The rank error of an approximate quantile is at most the group size divided by this value.
SKETCH_ACCURACY = 10_000


def numeric_columns(df: DataFrame, *exclude: str) -> list[str]:
    """Return the names of the numeric columns that are not in ``exclude``."""
    numeric_cols = (
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    )
    return [name for name in numeric_cols if name not in exclude]


def _aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    build_stats: Callable[[Column], list[Column]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row of statistics per group and ``column_name``, computed in a single wide aggregation."""
    stat_structs = [
        F.struct(F.lit(name).alias("column_name"), *build_stats(nan_to_null(name)))
        for name in columns
    ]
    return (
        df.groupBy(*by)
        .agg(F.array(*stat_structs).alias("figures"))
        .select(*by, F.inline("figures"))
    )


def count_missing_values(df: DataFrame) -> DataFrame:
    """Count missing values per column, omitting columns that have none."""
    counts = [
        F.count_if(
            F.isnull(nan_to_null(name) if dtype in ("float", "double") else name)
        ).alias(name)
        for name, dtype in df.dtypes
    ]
    return (
        df.agg(F.count("*").alias("rows_total"), *counts)
        .unpivot("rows_total", df.columns, "column_name", "missing")
        .where(F.col("missing") > 0)
        .select("column_name", "missing", "rows_total")
    )


def profile_columns(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the row count, non-missing count, minimum, mean and maximum per group and column."""

    def build_stats(value: Column) -> list[Column]:
        return [
            F.count("*").alias("rows"),
            F.count(value).alias("present"),
            F.min(value).alias("min_value"),
            F.try_divide(F.sum(value), F.count(value)).alias("mean_value"),
            F.max(value).alias("max_value"),
        ]

    return _aggregate_per_column(df, columns, build_stats, by)


def target_correlations(
    df: DataFrame,
    target: str = TARGET,
    threshold: float = LEAKAGE_CORRELATION_THRESHOLD,
) -> DataFrame:
    """Compute each numeric column's Pearson correlation with the target, over rows where both are present.

    The correlation is null if either side is constant. Correlations above ``threshold`` are flagged ``suspicious``.
    """

    def build_stats(value: Column) -> list[Column]:
        paired_target = F.when(value.isNotNull(), F.col(target))
        # Compare min and max, since rounding in merged variances can give a constant column a nonzero variance.
        has_variance = (F.min(value) < F.max(value)) & (
            F.min(paired_target) < F.max(paired_target)
        )
        pearson = F.try_divide(
            F.covar_pop(value, paired_target),
            F.stddev_pop(value) * F.stddev_pop(paired_target),
        )
        return [
            F.count(value).alias("pairs"),
            F.when(has_variance, nan_to_null(pearson)).alias("correlation"),
        ]

    correlations = _aggregate_per_column(
        df.where(nan_to_null(target).isNotNull()),
        numeric_columns(df, target),
        build_stats,
    )
    return correlations.withColumn(
        "suspicious", (F.col("correlation") > threshold).eqNullSafe(True)
    )


def target_by_split(features: DataFrame) -> DataFrame:
    """Return the tip count, mean, exact median and maximum per split. Differences between splits indicate drift."""
    tip, frequency = F.col(TARGET), F.col("copies")
    ranks = rank_distinct_values(
        features.select("split", nan_to_null(TARGET).alias(TARGET)), ["split"], TARGET
    )
    return ranks.groupBy("split").agg(
        F.sum(frequency).alias("count"),
        (F.sum(tip * frequency) / F.sum(frequency)).alias("mean"),
        median(tip).alias("median"),
        F.max(tip).alias("max"),
    )


def target_by_split_and_zone(trips: DataFrame) -> DataFrame:
    """Compute target drift statistics per split and pickup zone in a single pass, with an approximate median."""
    return trips.groupBy("split", ZONE).agg(
        F.count("*").alias("trips"),
        F.avg(TARGET).alias("mean_tip"),
        F.percentile_approx(TARGET, 0.5, SKETCH_ACCURACY).alias("median_tip"),
        F.max(TARGET).alias("max_tip"),
    )


def _to_report_section(
    summary: DataFrame, subject_col: str, stat_columns: Mapping[str, str]
) -> DataFrame:
    is_suspicious = (
        F.col("suspicious") if "suspicious" in summary.columns else F.lit(False)
    )
    stat_structs = [
        F.struct(
            F.lit(statistic).alias("statistic"),
            F.col(column).cast("double").alias("value"),
        )
        for statistic, column in stat_columns.items()
    ]
    return summary.select(
        F.col(subject_col).alias("subject"),
        F.inline(F.array(*stat_structs)),
        is_suspicious.alias("suspicious"),
    )


def build_feature_report(features: DataFrame) -> DataFrame:
    """Return all profiling checks for a feature table as ``(section, subject, statistic, value, suspicious)`` rows."""
    numeric_cols = numeric_columns(features)
    # Encode non-numeric columns as 0 or null so that one pass yields both missing counts and numeric ranges.
    presence_markers = {
        name: F.when(F.isnotnull(name), 0)
        for name in features.columns
        if name not in numeric_cols
    }
    profile = materialize(
        profile_columns(features.withColumns(presence_markers), features.columns)
    )
    missing_counts = profile.withColumn(
        "missing", F.col("rows") - F.col("present")
    ).where("missing > 0")
    ranges = profile.where(
        F.col("column_name").isin(numeric_cols) & (F.col("column_name") != TARGET)
    )
    correlations = target_correlations(features.where(is_train()))
    sections = {
        "rows": _to_report_section(
            features.groupBy("split").count(), "split", {"count": "count"}
        ),
        "nulls": _to_report_section(
            missing_counts, "column_name", {"count": "missing"}
        ),
        "range": _to_report_section(
            ranges,
            "column_name",
            {name: f"{name}_value" for name in ("min", "mean", "max")},
        ),
        "target": _to_report_section(
            target_by_split(features),
            "split",
            {name: name for name in ("count", "mean", "median", "max")},
        ),
        "correlation": _to_report_section(
            correlations, "column_name", {"pearson": "correlation"}
        ),
    }
    return union_with_label("section", sections)
