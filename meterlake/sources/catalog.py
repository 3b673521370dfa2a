"""Catalog helpers for external tables, whose data files are retained when the table is dropped."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from meterlake.schemas import to_ddl


@dataclass(frozen=True)
class TableLayout:
    """A table's schema, partitioning, bucketing and file format."""

    columns: Mapping[str, str]
    partitioned_by: tuple[str, ...] = ()
    bucketed_by: str | None = None
    buckets: int = 1
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)


def _sql_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def create_database(spark: SparkSession, name: str, location: str) -> None:
    """Create a database if it does not exist."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {_sql_literal(location)}")


def register_table(
    spark: SparkSession, name: str, location: str, layout: TableLayout
) -> DataFrame:
    """Return the table, first registering it at ``location`` and recovering its partitions if it does not exist."""
    if not spark.catalog.tableExists(name):
        clauses = [
            f"CREATE TABLE IF NOT EXISTS {name} ({to_ddl(layout.columns)}) USING {layout.file_format}"
        ]
        if layout.options:
            options = (
                f"{_sql_literal(key)} {_sql_literal(value)}"
                for key, value in layout.options.items()
            )
            clauses.append(f"OPTIONS ({', '.join(options)})")
        if layout.partitioned_by:
            clauses.append(f"PARTITIONED BY ({', '.join(layout.partitioned_by)})")
        if layout.bucketed_by:
            clauses.append(
                f"CLUSTERED BY ({layout.bucketed_by}) INTO {layout.buckets} BUCKETS"
            )
        spark.sql(" ".join([*clauses, f"LOCATION {_sql_literal(location)}"]))
        if layout.partitioned_by:
            spark.catalog.recoverPartitions(name)
    return spark.table(name)


def write_table(df: DataFrame, name: str, location: str, layout: TableLayout) -> None:
    """Write ``df`` to a new directory with Snappy compression and register it as an external table."""
    # Catalog entries can outlive their files, so drop any stale entry from an earlier lake at the same root.
    unregister_table(df.sparkSession, name)
    writer = df.select(*layout.columns).write.format(layout.file_format)
    if layout.partitioned_by:
        writer = writer.partitionBy(*layout.partitioned_by)
    if layout.bucketed_by:
        writer = writer.bucketBy(layout.buckets, layout.bucketed_by)
    writer.options(**layout.options).saveAsTable(
        name, path=location, compression="snappy"
    )


def get_table_ddl(spark: SparkSession, name: str) -> str:
    """Return the ``CREATE TABLE`` statement of a registered table."""
    return spark.sql(f"SHOW CREATE TABLE {name}").first()[0]


def unregister_table(spark: SparkSession, name: str) -> None:
    """Drop an external table if it exists. Raise for a managed table, since dropping it would delete its data."""
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} is not an external table")
        spark.sql(f"DROP TABLE {name}")


def refresh_partitions(spark: SparkSession, name: str) -> None:
    """Recover a table's partitions and refresh its cached file listing, if the table exists."""
    if spark.catalog.tableExists(name):
        spark.catalog.recoverPartitions(name)
        spark.catalog.refreshTable(name)
