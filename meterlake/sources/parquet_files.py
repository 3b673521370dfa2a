"""Read incoming Parquet files that may be corrupt or have inconsistent schemas.

Spark's built-in reader cannot read a file from a binary column, or report which file failed and continue.
Files are therefore distributed across tasks and opened with Arrow. Each file is passed either as bytes or as
an object key within ``folder``; when reading from storage, only the required byte ranges are fetched.
"""

import sys
from collections.abc import Callable, Collection, Iterator, Mapping
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from meterlake.schemas import to_ddl
from meterlake.sources.folders import Folder

# Pickle this module by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FOOTER_COUNTS_SCHEMA = "struct<row_count bigint, column_count int, row_groups int>"
_FOOTER_LAYOUT_SCHEMA = (
    "struct<row_count bigint, columns array<struct<name string, type string>>>"
)
_READ_ERRORS = (pa.ArrowException, OSError, ValueError)
_FILES_PER_OUTPUT_BATCH = 256
_ROWS_PER_OUTPUT_BATCH = 65_536


def _extract_spark_types(metadata: pq.FileMetaData) -> list[tuple[str, str]]:
    """Return the name and Spark type of each top-level column. Unsupported types keep their Arrow type name."""
    int96_columns = {
        leaf.path for leaf in metadata.schema if leaf.physical_type == "INT96"
    }
    column_types = []
    for field in metadata.schema.to_arrow_schema():
        try:
            dtype = from_arrow_type(
                field.type, prefer_timestamp_ntz=field.name not in int96_columns
            ).simpleString()
        except TypeError:
            dtype = str(field.type)
        column_types.append((field.name, dtype))
    return column_types


def _extract_counts(metadata: pq.FileMetaData) -> tuple[int, int, int]:
    return metadata.num_rows, metadata.num_columns, metadata.num_row_groups


def _layout(metadata: pq.FileMetaData) -> tuple[int, list[tuple[str, str]]]:
    return metadata.num_rows, [
        (name.lower(), dtype) for name, dtype in _extract_spark_types(metadata)
    ]


def _open_source(source: bytes | str, folder: Folder | None) -> pa.NativeFile:
    return folder.open(source) if folder else pa.BufferReader(source)


def _footer_column(
    source: Column,
    folder: Folder | None,
    value_type: str,
    extract: Callable[[pq.FileMetaData], Any],
) -> Column:
    """Apply ``extract`` to each footer and return a ``(value, error)`` struct, or null for a null source."""
    result_schema = StructType.fromDDL(f"value {value_type}, error string")
    arrow_type = to_arrow_type(result_schema)

    def try_read_footer(item: Any) -> tuple:
        try:
            with _open_source(item, folder) as file:
                return extract(pq.read_metadata(file)), None
        except _READ_ERRORS as exc:
            return None, str(exc) or type(exc).__name__

    @F.arrow_udf(result_schema)
    def read_footers(sources: pa.Array) -> pa.Array:
        return pa.array(
            [
                try_read_footer(item.as_py()) if item.is_valid else None
                for item in sources
            ],
            arrow_type,
        )

    return read_footers(source)


def footer_bytes(content: Column) -> Column:
    """Extract a file's footer bytes so that row data is neither shuffled nor sent to Python.

    A Parquet file ends with the footer, its length in four little-endian bytes, and four magic bytes.
    """
    length_bytes = F.concat(
        *[F.substring(content, position, 1) for position in (-5, -6, -7, -8)]
    )
    size = F.conv(F.hex(length_bytes), 16, 10).try_cast("bigint") + 8
    size = F.when(size <= F.length(content), size).otherwise(8).cast("int")
    return F.substring(content, -size, size)


def footer_counts(source: Column, folder: Folder | None = None) -> Column:
    """Return the footer's row, leaf column and row group counts as ``value``, or an ``error`` if unreadable."""
    return _footer_column(source, folder, _FOOTER_COUNTS_SCHEMA, _extract_counts)


def footer_layout(source: Column, folder: Folder | None = None) -> Column:
    """Return the footer's ``row_count`` and ``columns`` (lowercase ``name``, Spark ``type``); null if unreadable."""
    return _footer_column(source, folder, _FOOTER_LAYOUT_SCHEMA, _layout)["value"]


def footer_column_bytes(
    source: Column, columns: Collection[str], folder: Folder | None = None
) -> Column:
    """Return the total compressed size of ``columns`` from the footer; null if unreadable."""

    def sum_compressed_bytes(metadata: pq.FileMetaData) -> int:
        row_groups = map(metadata.row_group, range(metadata.num_row_groups))
        chunks = (
            row_group.column(index)
            for row_group in row_groups
            for index in range(row_group.num_columns)
        )
        return sum(
            chunk.total_compressed_size
            for chunk in chunks
            if chunk.path_in_schema in columns
        )

    return _footer_column(source, folder, "bigint", sum_compressed_bytes)["value"]


def _read_declared_columns(
    source: pa.NativeFile, declared_types: Mapping[str, str]
) -> tuple[int, dict[str, pa.ChunkedArray]]:
    """Read a file's row count and declared columns. Raise if one is duplicated or has a mismatched type."""
    file = pq.ParquetFile(source)
    stored_names = {}
    for name, dtype in _extract_spark_types(file.metadata):
        if name.lower() in stored_names:
            raise ValueError(f"{name.lower()} is stored twice")
        if name.lower() in declared_types:
            if dtype != declared_types[name.lower()]:
                raise ValueError(
                    f"{name.lower()} is stored as {dtype}, not {declared_types[name.lower()]}"
                )
            stored_names[name.lower()] = name
    table = file.read(columns=list(stored_names.values()), use_threads=False)
    return file.metadata.num_rows, {
        name: table[stored_name] for name, stored_name in stored_names.items()
    }


def _build_null_padded_table(
    schema: pa.Schema, key: str, num_rows: int, columns: Mapping[str, object]
) -> pa.Table:
    data = {"object_key": pa.repeat(key, num_rows), **columns}
    arrays = [
        data[field.name] if field.name in data else pa.nulls(num_rows, field.type)
        for field in schema
    ]
    return pa.Table.from_arrays(arrays, schema=schema)


def decode_files(
    files_df: DataFrame, declared_types: Mapping[str, str], folder: Folder | None = None
) -> DataFrame:
    """Decode ``(object_key, content)`` files, or keys in ``folder``, matching column names case-insensitively.

    Missing columns are null and undeclared columns are not read. A file that is unreadable or has a type
    mismatch in a declared column yields a single row with ``rejected_because`` set instead of its data.
    """
    schema = StructType.fromDDL(
        to_ddl({"object_key": "string", **declared_types, "rejected_because": "string"})
    )
    arrow_schema = to_arrow_schema(schema)

    def decode_file(key: str, source: bytes | str) -> pa.Table:
        try:
            with _open_source(source, folder) as file:
                return _build_null_padded_table(
                    arrow_schema, key, *_read_declared_columns(file, declared_types)
                )
        except _READ_ERRORS as exc:
            return _build_null_padded_table(
                arrow_schema, key, 1, {"rejected_because": [str(exc)]}
            )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffer, buffered_rows = [], 0
            for file_count, (key, source) in enumerate(
                zip(batch["object_key"], batch["source"]), start=1
            ):
                buffer.append(decode_file(key.as_py(), source.as_py()))
                buffered_rows += buffer[-1].num_rows
                is_full = (
                    len(buffer) == _FILES_PER_OUTPUT_BATCH
                    or buffered_rows >= _ROWS_PER_OUTPUT_BATCH
                )
                if is_full or file_count == batch.num_rows:
                    yield from pa.concat_tables(buffer).combine_chunks().to_batches(
                        _ROWS_PER_OUTPUT_BATCH
                    )
                    buffer, buffered_rows = [], 0

    source = F.col("object_key" if folder else "content").alias("source")
    return files_df.select("object_key", source).mapInArrow(decode_batches, schema)
