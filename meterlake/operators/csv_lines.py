"""Parsing and validation of CSV files represented as ``(file_name, line_no, line_text)`` rows.

Line 1 of a file is its header. Cells are unquoted, are not trimmed, and map to columns by position.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.text import (
    DECIMAL,
    INTEGER,
    parse_cell,
    anchor_pattern,
    whole_number_cell,
)
from meterlake.operators.ordering import (
    RUNNING_TOTAL,
    with_row_number,
    with_running_total,
)
from meterlake.operators.sizing import broadcast_if_small

_CELL_TYPE_COUNT_COLUMNS = (
    "empty_cells",
    "integer_cells",
    "decimal_cells",
    "text_cells",
)


def filter_data_lines(lines: DataFrame, header_lines: int = 1) -> DataFrame:
    """Drop header lines and empty lines."""
    return lines.where((F.col("line_no") > header_lines) & (F.col("line_text") != ""))


def _with_cells(lines: DataFrame, num_columns: int) -> DataFrame:
    """Split each line into ``cells``. Anything beyond ``num_columns`` cells stays unsplit in one extra element."""
    return lines.withColumn("cells", F.split("line_text", ",", num_columns + 1))


def parse_lines(lines: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Parse each data line into a typed row. Missing or invalid cells become null; extra cells are ignored."""
    values = [
        parse_cell(F.get("cells", index), dtype).alias(name)
        for index, (name, dtype) in enumerate(schema.items())
    ]
    return _with_cells(filter_data_lines(lines), len(schema)).select(*values)


def parse_and_validate_lines(lines: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Add the typed ``schema`` columns to each data line, setting ``rejected_because`` if a value would be lost.

    A line is valid if it has exactly one cell per column and each cell is empty or parses as its column's type.
    """
    cells = {name: F.get("cells", index) for index, name in enumerate(schema)}
    typed_columns = {
        name: (
            whole_number_cell(cells[name])
            if dtype == "bigint"
            else parse_cell(cells[name], dtype)
        )
        for name, dtype in schema.items()
    }
    reason = F.when(
        F.size("cells") != len(schema), f"does not have {len(schema)} cells"
    )
    for name, dtype in schema.items():
        reason = reason.when(
            F.isnull(name) & (cells[name] != ""), f"{name} is not a {dtype}"
        )
    parsed = _with_cells(filter_data_lines(lines), len(schema)).withColumns(
        typed_columns
    )
    return parsed.withColumn("rejected_because", reason).drop("cells")


def count_rejections(parsed_lines: DataFrame) -> DataFrame:
    """Count the lines rejected by :func:`parse_and_validate_lines` per file and reason, with the first line number."""
    counts = parsed_lines.groupBy(
        "file_name", F.col("rejected_because").alias("reason")
    ).agg(
        F.count("rejected_because").alias("lines"),
        F.min("line_no").alias("first_line_no"),
    )
    # Filter on the count: a predicate on the reason would be pushed down and repeat the parsing.
    return counts.where(F.col("lines") > 0)


def _drop_headers(lines: DataFrame) -> DataFrame:
    """Drop every line that matches its file's header (line 1)."""
    headers = lines.where(F.col("line_no") == 1).select("file_name", "line_text")
    return lines.join(
        broadcast_if_small(headers), ["file_name", "line_text"], "left_anti"
    )


def classify_cell(cell: Column) -> Column:
    """Return 0 for an empty cell, 1 for an integer, 2 for any other number and 3 for any other text."""
    return (
        F.when(cell == "", 0)
        .when(cell.rlike(anchor_pattern(INTEGER)), 1)
        .when(cell.rlike(anchor_pattern(DECIMAL)), 2)
        .otherwise(3)
    )


def cell_class_to_type(max_class: Column) -> Column:
    """Map a column's highest :func:`classify_cell` result to its data type."""
    return (
        F.when(max_class == 1, "bigint")
        .when(max_class == 2, "double")
        .otherwise("string")
    )


def infer_types(lines: DataFrame, declared_schema: Mapping[str, str]) -> DataFrame:
    """Infer each column's type from all of its cells and flag mismatches with the declared type.

    Headers and lines with the wrong number of cells are skipped. A single text cell makes a column a string and
    a single decimal cell makes it a double, which is how a schema crawler loses timestamps and nullable integers.
    """
    well_formed = _with_cells(_drop_headers(lines), len(declared_schema)).where(
        F.size("cells") == len(declared_schema)
    )
    counts = (
        well_formed.select(F.posexplode("cells").alias("at", "cell"))
        .select(
            (F.col("at") + 1).alias("position"),
            classify_cell(F.col("cell")).alias("class"),
        )
        .groupBy("position")
        .agg(
            *[
                F.count_if(F.col("class") == index).alias(name)
                for index, name in enumerate(_CELL_TYPE_COUNT_COLUMNS)
            ],
            F.max("class").alias("highest"),
        )
    )
    columns = lines.sparkSession.range(
        1, len(declared_schema) + 1, numPartitions=1
    ).select(
        F.col("id").cast("int").alias("position"),
        F.element_at(F.lit(list(declared_schema)), F.col("id").cast("int")).alias(
            "column_name"
        ),
        F.element_at(
            F.lit(list(declared_schema.values())), F.col("id").cast("int")
        ).alias("declared_type"),
    )
    inferred_type = cell_class_to_type(F.col("highest"))
    widened_type = F.when(F.col("declared_type") == "int", "bigint").otherwise(
        F.col("declared_type")
    )
    return (
        columns.join(F.broadcast(counts), "position", "left")
        .fillna(0, list(_CELL_TYPE_COUNT_COLUMNS))
        .withColumns(
            {"inferred_type": inferred_type, "differs": inferred_type != widened_type}
        )
        .drop("highest")
    )


def take_first_lines(lines: DataFrame, limit: int, header_lines: int = 1) -> DataFrame:
    """Return the first ``limit`` data lines by file name and line number, with a 1-based ``position``.

    Lines are first counted per block, so only the blocks that overlap the result are sorted. Both blocks and
    lines are numbered in slices, so ``limit`` can be arbitrarily large.
    """
    block_keys = ["file_name", "block"]
    data_lines = filter_data_lines(lines, header_lines).withColumn(
        "block", F.floor(F.col("line_no") / max(limit, 1))
    )
    totals = with_running_total(
        data_lines.groupBy(*block_keys).count(), [], block_keys, F.col("count")
    )
    leading_blocks = totals.where(F.col(RUNNING_TOTAL) - F.col("count") < limit).select(
        *block_keys
    )
    candidate_lines = data_lines.join(
        broadcast_if_small(leading_blocks), block_keys, "left_semi"
    )
    numbered = with_row_number(
        candidate_lines, [], ["file_name", "line_no"], "position"
    )
    return numbered.where(F.col("position") <= limit).select(
        "position", "file_name", "line_no", "line_text"
    )
