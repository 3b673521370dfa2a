"""Table discovery in a directory tree, based on file paths, Parquet footers and CSV contents."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.operators.csv_lines import classify_cell, cell_class_to_type
from meterlake.operators.landings import is_csv, is_parquet, is_visible
from meterlake.operators.sizing import broadcast_if_small
from meterlake.session import materialize
from meterlake.sources.folders import Folder, read_lines, repartition_by_file_size
from meterlake.sources.parquet_files import footer_layout

_TABLE_KEYS = ["location", "format"]
_PARTITION_DIR_PATTERN = r"\A[^=]+="


def _with_table_location(files: DataFrame) -> DataFrame:
    """Add each file's table location, format and partition keys, derived from its path."""
    parts = F.split("object_key", "/")
    dirs = F.slice(parts, 1, F.size(parts) - 1)
    partition_dirs = F.filter(dirs, lambda name: name.rlike(_PARTITION_DIR_PATTERN))
    return files.withColumns(
        {
            "location": F.array_join(
                F.filter(dirs, lambda name: ~name.rlike(_PARTITION_DIR_PATTERN)), "/"
            ),
            "format": F.substring_index("object_key", ".", -1),
            "partition_keys": F.transform(
                partition_dirs, lambda name: F.substring_index(name, "=", 1)
            ),
        }
    )


def _inspect_csv_files(files: DataFrame, folder: Folder) -> tuple[DataFrame, DataFrame]:
    """Return the ``row_count`` and column ``names`` per non-empty file, and the inferred column types per table."""
    lines = read_lines(files, folder).withColumnRenamed("file_name", "object_key")
    file_metadata = lines.groupBy("object_key").agg(
        F.count_if((F.col("line_no") > 1) & (F.col("line_text") != "")).alias(
            "row_count"
        ),
        F.max(F.when(F.col("line_no") == 1, F.col("line_text"))).alias("header"),
    )
    file_metadata = materialize(
        _with_table_location(file_metadata).withColumn(
            "names", F.split(F.lower("header"), ",")
        )
    )
    rows = lines.join(
        broadcast_if_small(file_metadata.select("object_key", "header")), "object_key"
    )
    cells = F.split("line_text", ",")
    well_formed = rows.where(
        (F.col("line_text") != F.col("header"))
        & (F.size(cells) == F.size(F.split("header", ",")))
    )
    cell_classes = well_formed.select(
        "object_key", F.posexplode(cells).alias("at", "cell")
    ).groupBy("object_key", "at")
    cell_classes = cell_classes.agg(F.max(classify_cell(F.col("cell"))).alias("class"))
    columns = file_metadata.select(
        *_TABLE_KEYS, "object_key", F.posexplode("names").alias("at", "name")
    )
    column_types = columns.join(cell_classes, ["object_key", "at"], "left").groupBy(
        *_TABLE_KEYS, "name"
    )
    return file_metadata, column_types.agg(
        cell_class_to_type(F.max("class")).alias("type")
    )


def _inspect_parquet_files(
    files: DataFrame, folder: Folder
) -> tuple[DataFrame, DataFrame]:
    """Like :func:`_inspect_csv_files`, but take the metadata and stored types from the readable Parquet footers."""
    footers = repartition_by_file_size(files).withColumn(
        "footer", footer_layout(F.col("object_key"), folder)
    )
    file_metadata = (
        materialize(footers)
        .where("footer IS NOT NULL")
        .select(*_TABLE_KEYS, "footer.*")
    )
    column_types = file_metadata.select(*_TABLE_KEYS, F.inline("columns")).distinct()
    return file_metadata.withColumn("names", F.col("columns.name")), column_types


def _collect_sorted_set(values: Column | str) -> Column:
    return F.sort_array(F.collect_set(values))


def discover_tables(
    files: DataFrame, folder: Folder, declared_schema: Mapping[str, str]
) -> DataFrame:
    """Return one row per table found among a folder's visible Parquet and CSV ``files``.

    A table is identified by its ``location`` (the path without ``name=value`` directories) and ``format``. Empty
    files and Parquet files without a readable footer count as ``unreadable`` and contribute no rows or columns.
    ``drifted`` lists the ``declared_schema`` columns that are missing from a readable file or have a different type.
    """
    files = _with_table_location(files.where(is_visible() & (is_parquet() | is_csv())))
    parquet_metadata, parquet_types = _inspect_parquet_files(
        files.where(is_parquet()), folder
    )
    csv_metadata, csv_types = _inspect_csv_files(files.where(is_csv()), folder)
    declared_names = F.lit(list(declared_schema))
    empty_array = F.array().cast("array<string>")
    declared_type = F.try_element_at(
        F.map_from_arrays(declared_names, F.lit(list(declared_schema.values()))), "name"
    )

    keys_by_table = files.select(
        *_TABLE_KEYS, F.posexplode_outer("partition_keys").alias("at", "key")
    ).groupBy(*_TABLE_KEYS)
    listing_stats = keys_by_table.agg(
        F.count_if(F.coalesce("at", F.lit(0)) == 0).alias("files"),
        _collect_sorted_set("key").alias("keys"),
    )
    metadata_by_table = parquet_metadata.unionByName(
        csv_metadata, allowMissingColumns=True
    ).groupBy(*_TABLE_KEYS)
    read_stats = metadata_by_table.agg(
        F.count("*").alias("readable"),
        F.sum("row_count").alias("row_count"),
        F.array(
            *(
                F.max(F.when(~F.array_contains("names", name), name))
                for name in declared_schema
            )
        ).alias("absent"),
    )
    schemas = parquet_types.unionByName(csv_types).groupBy(*_TABLE_KEYS)
    schemas = schemas.agg(
        _collect_sorted_set(F.concat_ws(":", "name", "type")).alias("found"),
        _collect_sorted_set(
            F.when(F.col("type") != declared_type, F.col("name"))
        ).alias("retyped"),
    )
    tables = (
        listing_stats.join(read_stats, _TABLE_KEYS, "left")
        .join(schemas, _TABLE_KEYS, "left")
        .fillna(0)
    )
    return tables.select(
        *_TABLE_KEYS,
        "files",
        (F.col("files") - F.col("readable")).alias("unreadable"),
        "row_count",
        F.col("keys").alias("partition_keys"),
        F.coalesce("found", empty_array).alias("found_columns"),
        F.coalesce(
            F.sort_array(F.array_union(F.array_compact("absent"), "retyped")),
            empty_array,
        ).alias("drifted"),
    )
