"""Test helpers for building input rows, tables and files."""

import json
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterlake.schemas import INPUT_TABLES

at = datetime.fromisoformat


def _to_arrow_table(schema: StructType, rows: Iterable[dict | tuple]) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is either a DDL string or the name of an input table."""
    spark_schema = StructType.fromDDL(INPUT_TABLES.get(schema, schema))
    return spark.createDataFrame(_to_arrow_table(spark_schema, rows), spark_schema)


def append_input_file(data_dir: Path, table: str, rows: Iterable[dict | tuple]) -> str:
    """Append a Parquet part file to an input table and return the data directory."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_index = len(list(table_dir.iterdir()))
    pq.write_table(
        _to_arrow_table(StructType.fromDDL(INPUT_TABLES[table]), rows),
        table_dir / f"part-{part_index}.parquet",
    )
    return str(data_dir)


def read_stored_rows(data_dir: str, table: str) -> list[dict]:
    """Read all rows of an input table without using Spark."""
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def trip(
    pickup: str | None = "2024-01-10 12:00:00",
    seconds: float | None = 600,
    **changes: object,
) -> dict:
    """Build a raw card-payment trip that is valid by default. ``changes`` overrides individual fields."""
    start = pickup and at(pickup)
    return {
        "vendorid": 1,
        "tpep_pickup_datetime": start,
        "tpep_dropoff_datetime": (
            None
            if start is None or seconds is None
            else start + timedelta(seconds=seconds)
        ),
        "passenger_count": 1,
        "trip_distance": 2.0,
        "pulocationid": 7,
        "dolocationid": 8,
        "payment_type": 1,
        "fare_amount": 10.0,
        "tip_amount": 2.0,
        "tolls_amount": 0.0,
        "total_amount": 12.0,
        **changes,
    }


def make_parquet_bytes(row_group_size: int | None = None, **columns: pa.Array) -> bytes:
    """Serialize the given columns to an in-memory Parquet file and return its bytes."""
    sink = pa.BufferOutputStream()
    pq.write_table(pa.table(columns), sink, row_group_size=row_group_size)
    return sink.getvalue().to_pybytes()


def make_notification(*keys: str | None) -> str:
    """Build an S3 event notification body with one record per URL-encoded key."""
    records = [
        {"s3": {"bucket": {"name": "b"}, "object": {"key": key, "size": 5}}}
        for key in keys
    ]
    return json.dumps({"Records": records})


def get_file_mtimes(directory: Path | str) -> dict[Path, int]:
    """Return the modification time of every file under a directory, for asserting that nothing changed."""
    root = Path(str(directory).removeprefix("file:"))
    return {path: path.stat().st_mtime_ns for path in root.rglob("*") if path.is_file()}


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
