"""Strict parsers for CSV cells, URL-encoded keys, base64 payloads and JSON documents."""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER = r"[+-]?[0-9]+"
DECIMAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
JSON_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
TIMESTAMP = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"

# Patterns a cell must match before casting. A plain cast would also accept " 1", "1d", "NaN" or "2024".
_TYPE_PATTERNS = {
    "bigint": "[-+0-9]+",
    "double": "[-+.0-9eE]+",
    "timestamp_ntz": TIMESTAMP,
}

# Spark's JSON reader enables both of these extensions by default.
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def anchor_pattern(pattern: str) -> str:
    """Anchor a regex to match the entire string. Avoids ``$``, which would allow a trailing newline."""
    return rf"\A(?:{pattern})\z"


def parse_cell(cell: Column, data_type: str) -> Column:
    """Parse a cell as ``data_type``, returning null if it is empty or malformed."""
    if data_type == "string":
        return F.when(cell != "", cell)
    return F.when(
        cell.rlike(anchor_pattern(_TYPE_PATTERNS[data_type])), cell.try_cast(data_type)
    )


def parse_cell_sql(name: str, data_type: str) -> str:
    """Return the SQL equivalent of :func:`parse_cell` for column ``name``, for use in view definitions."""
    if data_type == "string":
        return f"nullif(`{name}`, '')"
    return f"CASE WHEN `{name}` RLIKE r'{anchor_pattern(_TYPE_PATTERNS[data_type])}' THEN try_cast(`{name}` AS {data_type}) END"


def whole_number_cell(cell: Column) -> Column:
    """Parse a cell as a bigint if it holds an integer in any notation, such as 2, 2.0 or 0.2e1."""
    number = F.when(
        F.abs(parse_cell(cell, "double")) < 1e19, cell.try_cast("decimal(38,19)")
    )
    return F.coalesce(
        parse_cell(cell, "bigint"), F.when(number % 1 == 0, number.try_cast("bigint"))
    )


def url_decoded(text: Column) -> Column:
    """URL-decode once: ``+`` becomes a space and ``%XX`` a UTF-8 byte. Malformed escapes are left unchanged."""
    return F.url_decode(F.regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25"))


def decode_base64(text: Column) -> Column:
    """Decode base64 to a string, returning null for invalid base64 or invalid UTF-8."""
    return F.try_validate_utf8(F.try_to_binary(text, F.lit("base64")).cast("string"))


def parse_json_members(text: Column) -> Column:
    """Parse a JSON object into ordered ``(name, value)`` string pairs, returning null for any other input.

    ``from_json`` ignores anything after the object's closing brace. To reject trailing content, the text is
    wrapped in an array with a sentinel element that is only reached if nothing follows the object.
    """
    wrapped = F.concat(F.lit("["), text, F.lit(',{"\\u0000":""}]'))
    items = F.from_json(wrapped, "array<map<string,string>>", _STRICT_JSON_OPTIONS)

    def extract_members(parsed: Column) -> Column:
        has_sentinel = (F.size(parsed) == 2) & F.map_contains_key(
            F.get(parsed, 1), "\0"
        )
        return F.when(has_sentinel, F.map_entries(F.get(parsed, 0)))

    # Bind the parsed array to a lambda argument so Spark does not re-parse it on every reference.
    return F.transform(F.array(items), extract_members)[0].cast(
        "array<struct<name string, value string>>"
    )


def parse_compact_json_members(text: Column) -> Column:
    """Parse like :func:`parse_json_members`, but return each value as compact JSON.

    Strings keep their quotes and numbers keep their original notation. The text is processed token by token,
    so this is best suited to small datasets such as reports.
    """

    def unescape_token(token: Column) -> Column:
        return F.from_json(F.concat(F.lit("["), token, F.lit("]")), "array<string>")

    def normalize_escapes(token: Column) -> Column:
        return F.when(
            token.contains("\\"), F.btrim(F.to_json(unescape_token(token)), F.lit("[]"))
        ).otherwise(token)

    def append_token(acc: Column, token: Column) -> Column:
        # Compact JSON contains no tabs or newlines, so they are safe delimiters for top-level members.
        depth = (
            acc["depth"]
            + token.isin("{", "[").cast("int")
            - token.isin("}", "]").cast("int")
        )
        is_boundary = (
            (acc["depth"] == 0) | (depth == 0) | ((depth == 1) & (token == ","))
        )
        output = (
            F.when(is_boundary, "\n")
            .when((depth == 1) & (token == ":"), "\t")
            .otherwise(normalize_escapes(token))
        )
        return F.struct(
            depth.alias("depth"), F.concat(acc["text"], output).alias("text")
        )

    def parse_member(line: Column) -> Column:
        name, value = (F.substring_index(line, "\t", side) for side in (1, -1))
        return F.struct(
            F.get(unescape_token(name), 0).alias("name"), value.alias("value")
        )

    tokens = F.regexp_extract_all(text, F.lit(rf"{JSON_STRING}|[-+.\w]+|\S"), 0)
    initial_state = F.struct(F.lit(0), F.lit("")).cast("struct<depth int, text string>")
    lines = F.array_remove(
        F.split(F.aggregate(tokens, initial_state, append_token)["text"], "\n"), ""
    )
    return F.when(
        parse_json_members(text).isNotNull(), F.transform(lines, parse_member)
    )
