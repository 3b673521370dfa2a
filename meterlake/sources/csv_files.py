"""Lossless CSV exports and external tables over raw, possibly malformed CSV files."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.numbers import nan_to_null
from meterlake.functions.text import parse_cell_sql
from meterlake.schemas import to_ddl
from meterlake.session import temporary_checkpoint
from meterlake.sources.catalog import TableLayout, register_table
from meterlake.sources.storage import Storage

_EXPORT_OPTIONS = {
    "header": "true",
    "escape": '"',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Read lines verbatim. Using a comma as the quote character disables quoting, since no field starts with one.
# Only the multi-line parser preserves whitespace-only lines.
_VERBATIM_OPTIONS = {"quote": ",", "lineSep": "\n", "multiLine": "true"}
_LINES_PER_FILE = 1_000_000


def export_csv(df: DataFrame, path: str) -> None:
    """Write uncompressed CSV with headers. Lossless, except that null, NaN and empty strings become empty fields."""
    normalized_cols = {
        name: nan_to_null(name) for name, dtype in df.dtypes if dtype == "double"
    }
    normalized_cols |= {
        name: F.nullif(name, F.lit(""))
        for name, dtype in df.dtypes
        if dtype == "string"
    }
    df.withColumns(normalized_cols).write.options(**_EXPORT_OPTIONS).csv(
        path, compression="none"
    )


def read_csv_export(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read :func:`export_csv` output. Multi-line mode prevents file splitting, so only string columns enable it."""
    reader = spark.read.schema(to_ddl(columns)).options(**_EXPORT_OPTIONS)
    return reader.csv(path, mode="FAILFAST", multiLine="string" in columns.values())


def write_line_files(
    lines: DataFrame, path: str, source_col: str, header: Iterable[str] | None = None
) -> None:
    """Write the non-empty lines of a ``(file_name, line_no, line_text)`` table to CSV files, byte for byte.

    Output is partitioned by a hash of ``source_col`` so that values can be any length; ``_layout`` stores the mapping.
    Large files are split into chunks, each written by one task. Every file starts with ``header`` if provided.
    """
    source_hash = F.substring(F.sha2(source_col, 256), 1, 32).alias("source")
    chunk = F.floor(F.col("line_no") / _LINES_PER_FILE).alias("piece")
    chunk_keys = ["source", "file_name", "piece"]
    df = lines.where(F.col("line_text") != "").select(
        source_hash, F.col(source_col).alias("value"), chunk, *lines.columns
    )
    comma_count = F.octet_length("line_text") - F.octet_length(
        F.replace("line_text", F.lit(","))
    )
    with temporary_checkpoint(
        df.groupBy(*chunk_keys, "value").agg(F.max(comma_count).alias("commas"))
    ) as chunk_stats:
        df = df.select(*chunk_keys, "line_no", "line_text")
        if header is not None:
            df = df.unionByName(
                chunk_stats.select(
                    *chunk_keys, F.lit(",".join(header)).alias("line_text")
                ),
                True,
            )
        partition_cols = ["source"] if header is None else ["source", "piece"]
        sorted_df = df.repartition(*chunk_keys).sortWithinPartitions(
            *partition_cols, "file_name", F.asc_nulls_first("line_no")
        )
        sorted_df.select(*partition_cols, "line_text").write.partitionBy(
            *partition_cols
        ).text(path, "none", lineSep="\n")
        chunk_stats.select("source", "value").distinct().write.parquet(
            f"{path}/_layout/sources"
        )
        max_columns = (chunk_stats.agg(F.max("commas")).first()[0] or 0) + 1
    Storage(lines.sparkSession).write_json(
        f"{path}/_layout/most_cells.json", max_columns
    )


def read_source_mapping(spark: SparkSession, path: str, value_col: str) -> DataFrame:
    """Read the ``source`` hashes from :func:`write_line_files`, with their original values in ``value_col``."""
    return (
        spark.read.schema("source string, value string")
        .parquet(f"{path}/_layout/sources")
        .toDF("source", value_col)
    )


def register_csv_table(
    spark: SparkSession, name: str, path: str, columns: Mapping[str, str], header: bool
) -> DataFrame:
    """Register the output of :func:`write_line_files` as a typed view in which unparseable values are null.

    Spark's CSV reader accepts ``1d``, ``NaN`` and padded values as numbers, so the external table
    ``<name>_cells`` holds strings and the view ``name`` parses them to the declared types. Tables over
    headerless files are partitioned by ``source``.
    """
    partition_cols = () if header else ("source",)
    max_columns = max(
        Storage(spark).read_json(f"{path}/_layout/most_cells.json"), len(columns)
    )
    options = {
        "header": str(header),
        "recursiveFileLookup": str(header),
        "maxColumns": str(max_columns + 1),
    }
    layout = TableLayout(
        dict.fromkeys([*columns, *partition_cols], "string"),
        partition_cols,
        file_format="csv",
        options=_VERBATIM_OPTIONS | options,
    )
    register_table(spark, f"{name}_cells", path, layout)
    casts = [
        f"{parse_cell_sql(column, dtype)} AS `{column}`"
        for column, dtype in columns.items()
    ]
    spark.sql(
        f"CREATE VIEW IF NOT EXISTS {name} AS SELECT {', '.join([*casts, *partition_cols])} FROM {name}_cells"
    )
    return spark.table(name)
