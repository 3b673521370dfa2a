"""Scoring job output: headerless ``actual,predicted`` CSV files in one directory per job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.text import DECIMAL, anchor_pattern
from meterlake.sources.catalog import TableLayout, register_table

PREDICTION_COLUMNS = {"actual": "double", "predicted": "double"}


def write_predictions(scored_df: DataFrame, folder: str) -> None:
    """Write the ``actual`` and ``predicted`` columns as CSV."""
    scored_df.select(*PREDICTION_COLUMNS).write.csv(folder, compression="none")


def register_predictions(
    spark: SparkSession, table_name: str, folder: str
) -> DataFrame:
    """Register the output of :func:`write_predictions` as a catalog table."""
    return register_table(
        spark, table_name, folder, TableLayout(PREDICTION_COLUMNS, file_format="csv")
    )


def parse_prediction_cells(lines_df: DataFrame) -> DataFrame:
    """Return each line's ``job_name`` and raw ``actual`` and ``predicted`` strings. Non-numeric fields are null."""
    split_df = lines_df.select(
        "job_name",
        F.split("line_text", ",", len(PREDICTION_COLUMNS) + 1).alias("cells"),
    )
    fields = {
        name: F.get("cells", position)
        for position, name in enumerate(PREDICTION_COLUMNS)
    }
    numeric_fields = {
        name: F.when(field.rlike(anchor_pattern(DECIMAL)), field)
        for name, field in fields.items()
    }
    return split_df.withColumns(numeric_fields).drop("cells")
