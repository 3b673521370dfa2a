"""DuckDB reference queries for :mod:`meterlake.plans.csv_feed`."""

from meterlake.plans.shared_sql import DECIMAL, IS_JANUARY, number, present
from meterlake.schemas import CSV_TRIP_COLUMNS, TRIP_COLUMNS

_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"

_LINES_SUBQUERY = "(SELECT *, string_split(line_text, ',') AS c FROM trip_csv_lines WHERE line_no > 1 AND line_text <> '')"


def _cast_cell_sql(position: int, dtype: str, any_whole_number: bool) -> str:
    cell = f"c[{position}]"
    if dtype == "bigint" and any_whole_number:
        return f"CASE WHEN {number(cell)} % 1 = 0 THEN TRY_CAST({cell} AS BIGINT) END"
    return {
        "bigint": f"CASE WHEN regexp_full_match({cell}, '[+-]?[0-9]+') THEN TRY_CAST({cell} AS BIGINT) END",
        "double": number(cell),
        "timestamp_ntz": f"CASE WHEN regexp_full_match({cell}, '{_TIMESTAMP_PATTERN}') THEN TRY_CAST({cell} AS TIMESTAMP) END",
        "string": f"nullif({cell}, '')",
    }[dtype]


def _typed_columns_sql(any_whole_number: bool) -> str:
    columns = enumerate(CSV_TRIP_COLUMNS.items(), start=1)
    return ", ".join(
        f"{_cast_cell_sql(position, dtype, any_whole_number)} AS {name}"
        for position, (name, dtype) in columns
    )


_TYPE_MISMATCH_CASES = " ".join(
    f"WHEN c[{position}] <> '' AND {name} IS NULL THEN '{name} is not a {dtype}'"
    for position, (name, dtype) in enumerate(CSV_TRIP_COLUMNS.items(), start=1)
)

_VALIDATED_SUBQUERY = f"""(
    SELECT *, CASE WHEN len(c) <> 19 THEN 'does not have 19 cells' {_TYPE_MISMATCH_CASES} END AS reason
    FROM (SELECT *, {_typed_columns_sql(any_whole_number=True)} FROM {_LINES_SUBQUERY}))"""

CSV_TABLE_READ = (
    f"SELECT {_typed_columns_sql(any_whole_number=False)} FROM {_LINES_SUBQUERY}"
)

CSV_TO_PARQUET_CONVERT = f"SELECT {', '.join(CSV_TRIP_COLUMNS)} FROM {_VALIDATED_SUBQUERY} WHERE reason IS NULL"

CSV_REJECTED_LINES = f"""
SELECT file_name, reason, count(*) AS lines, min(line_no) AS first_line_no
FROM {_VALIDATED_SUBQUERY} WHERE reason IS NOT NULL GROUP BY ALL"""

_DECLARED_SCHEMA_VALUES = ", ".join(
    f"({position}, '{name}', '{dtype}')"
    for position, (name, dtype) in enumerate(TRIP_COLUMNS.items(), 1)
)

CSV_SCHEMA_INFER = f"""
WITH complete AS (
    SELECT string_split(line.line_text, ',') AS c
    FROM trip_csv_lines AS line
    LEFT JOIN trip_csv_lines AS head ON head.file_name = line.file_name AND head.line_no = 1
    WHERE line.line_text IS DISTINCT FROM head.line_text AND len(c) = 19),
cells AS (
    SELECT place, CASE WHEN cell = '' THEN 'empty' WHEN regexp_full_match(cell, '[+-]?[0-9]+') THEN 'integer'
                       WHEN regexp_full_match(cell, '{DECIMAL}') THEN 'decimal' ELSE 'text' END AS class
    FROM (SELECT unnest(c) AS cell, generate_subscripts(c, 1) AS place FROM complete))
SELECT place AS position, column_name, declared_type,
       count(*) FILTER (class = 'empty') AS empty_cells, count(*) FILTER (class = 'integer') AS integer_cells,
       count(*) FILTER (class = 'decimal') AS decimal_cells, count(*) FILTER (class = 'text') AS text_cells,
       CASE WHEN text_cells > 0 OR integer_cells + decimal_cells = 0 THEN 'string'
            WHEN decimal_cells > 0 THEN 'double' ELSE 'bigint' END AS inferred_type,
       inferred_type <> if(declared_type = 'int', 'bigint', declared_type) AS differs
FROM (VALUES {_DECLARED_SCHEMA_VALUES}) AS declared(place, column_name, declared_type) LEFT JOIN cells USING (place)
GROUP BY place, column_name, declared_type"""

FIRST_LINES_IN_FILE_ORDER = """
SELECT row_number() OVER (ORDER BY file_name, line_no) AS position, file_name, line_no, line_text
FROM trip_csv_lines WHERE line_no > 1 AND line_text <> '' ORDER BY 1 LIMIT 20000"""

_NAN_TO_NULL_COLUMNS = ", ".join(
    f"{present(name)} AS {name}"
    for name, dtype in TRIP_COLUMNS.items()
    if dtype == "double"
)

TRIPS_CSV_EXPORT = f"""
SELECT * REPLACE ({_NAN_TO_NULL_COLUMNS}, nullif(store_and_fwd_flag, '') AS store_and_fwd_flag)
FROM yellow_trips WHERE {IS_JANUARY}"""
