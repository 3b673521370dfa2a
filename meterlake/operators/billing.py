"""Account cost aggregations using exact decimals. Line items with a null amount count as zero."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.entries import last_value
from meterlake.operators.resources import COST_TAG

_COST_TYPE = "decimal(28,6)"


def _aggregate_monthly_cost(line_items: DataFrame, key: str) -> DataFrame:
    return line_items.groupBy(
        F.trunc("usage_date", "month").alias("usage_month"), key
    ).agg(
        F.count("*").alias("line_count"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(_COST_TYPE).alias("cost"),
    )


def cost_by_service(line_items: DataFrame) -> DataFrame:
    """Aggregate cost by month and service, adding the monthly total, rounded to the cent, to each row."""
    month_total = F.round(
        F.sum("cost").over(Window.partitionBy("usage_month")), 2
    ).cast("decimal(28,2)")
    return (
        _aggregate_monthly_cost(line_items, "service")
        .drop("line_count")
        .withColumn("month_total", month_total)
    )


def cost_by_project(line_items: DataFrame, resources: DataFrame) -> DataFrame:
    """Aggregate cost by month and cost tag. Unallocated costs have a null project.

    Line items are pre-aggregated before the join, so even a high-volume resource joins as one row per month.
    """
    projects = resources.select(
        "resource_name", last_value("tags", COST_TAG).alias("project")
    )
    return (
        _aggregate_monthly_cost(line_items, "resource_name")
        .join(projects, "resource_name", "left")
        .groupBy("usage_month", "project")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum("cost").cast(_COST_TYPE).alias("cost"),
        )
    )
