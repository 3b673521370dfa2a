"""Parsers for scoring request bodies. An invalid request yields a row with an ``error`` instead of failing the job.

Both parsers add ``error``, null for a valid request, and ``trips``, null for an invalid one. A trip is an
array of the features in model order, with null for a missing value.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.entries import has_name, last_value
from meterlake.functions.text import (
    DECIMAL,
    decode_base64,
    parse_json_members,
    anchor_pattern,
)
from meterlake.operators.deliveries import deduplicate_by_key
from meterlake.schemas import FEATURES, to_ddl
from meterlake.sources.channels import MISSING

MAX_JSON_TRIPS = 1000
CSV_CONTENT_TYPE = "text/csv"

_CSV_LINE_PATTERN = anchor_pattern(
    rf"(?:{DECIMAL})?(?:,(?:{DECIMAL})?){{0,{len(FEATURES) - 1}}}"
)
_JSON_VALUE_PATTERN = anchor_pattern(f" *{DECIMAL} *|true|false|")


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate redelivered requests by ``request_id``."""
    return deduplicate_by_key(requests, "request_id")


def _wrap_trips_json(json_array: Column) -> Column:
    return F.concat(F.lit('{"trips":'), json_array, F.lit("}"))


def _extract_feature_values(document: Column, dtype: str) -> Column:
    """Parse ``{"trips": [...]}`` into one array of ``dtype`` features per trip; null unless all trips are objects."""
    trips = F.from_json(
        document, f"trips array<struct<{to_ddl(dict.fromkeys(FEATURES, dtype))}>>"
    )["trips"]
    return F.transform(trips, lambda trip: F.array(*[trip[name] for name in FEATURES]))


def _is_boolean(text: Column) -> Column:
    return text.isin("true", "false")


def _is_quoted_boolean(value: Column) -> Column:
    """Check whether a variant is the string ``"true"`` or ``"false"``. Unlike booleans, these do not cast to double."""
    return (
        _is_boolean(F.try_variant_get(value, "$", "string"))
        & F.try_variant_get(value, "$", "double").isNull()
    )


def _parse_json_number(text: Column) -> Column:
    return F.when(_is_boolean(text), (text == "true").cast("double")).when(
        text != "", text.try_cast("double")
    )


def parse_json_requests(requests: DataFrame) -> DataFrame:
    """Parse ``{"trips": [...]}`` or a single trip object, base64-encoded if ``is_base64``. The body defaults to ``{}``.

    A feature must be a number, a numeric string, a boolean or missing; anything else invalidates the request.
    Also adds ``ignored_keys``, the trips' keys that are not features.
    """
    body = F.col("body")
    text = F.col("_text")
    members = F.col("_members")
    decoded = F.when(body.isNull() | (body == ""), "{}").when(
        F.col("is_base64"), decode_base64(body)
    )
    has_trips_key = has_name(members, "trips")
    wrapped_trip = _wrap_trips_json(F.concat(F.lit("["), text, F.lit("]")))
    # Read values from the original body, where a string cannot be mistaken for an array. Read keys from the
    # last "trips" member, so that a valid earlier duplicate cannot mask an invalid later one.
    document = F.when(has_trips_key, text).otherwise(wrapped_trip)
    last_trips_json = F.when(
        has_trips_key, _wrap_trips_json(last_value(members, "trips"))
    ).otherwise(wrapped_trip)
    keys = F.flatten(
        F.transform(
            F.from_json(last_trips_json, "trips array<map<string,string>>")["trips"],
            F.map_keys,
        )
    )
    parsed = (
        requests.withColumn("_text", decoded.otherwise(body))
        .withColumn("_members", parse_json_members(text))
        .withColumns(
            {"_values": _extract_feature_values(document, "string"), "_keys": keys}
        )
    )
    values = F.flatten("_values")
    variants = F.when(
        F.exists(values, _is_boolean),
        F.flatten(_extract_feature_values(document, "variant")),
    )
    has_invalid_value = F.exists(
        values, lambda value: ~value.rlike(_JSON_VALUE_PATTERN)
    ) | F.exists(variants, _is_quoted_boolean)
    error = (
        F.when(text.isNull(), "the body is not base64-encoded UTF-8")
        .when(members.isNull(), "the body is not a JSON object")
        .when(
            F.isnull("_values") | F.isnull("_keys"), "trips must be a list of objects"
        )
        .when(
            ~F.size("_values").between(1, MAX_JSON_TRIPS),
            f"a request holds 1 to {MAX_JSON_TRIPS} trips",
        )
        .when(has_invalid_value, "a feature's value is not a number")
    )
    is_valid = F.isnull("error")
    ignored_keys = F.array_sort(F.array_except("_keys", F.lit(list(FEATURES))))
    return parsed.withColumn("error", error).select(
        *requests.columns,
        "error",
        F.when(
            is_valid,
            F.transform("_values", lambda trip: F.transform(trip, _parse_json_number)),
        ).alias("trips"),
        F.when(is_valid, ignored_keys).alias("ignored_keys"),
    )


def _parse_csv_trip(line: Column) -> Column:
    values = F.transform(
        F.split(line, ","), lambda field: F.when(field != "", field.try_cast("double"))
    )
    return F.transform(values, lambda value: F.when(value != MISSING, value))


def parse_csv_requests(requests: DataFrame) -> DataFrame:
    """Parse one trip per non-empty CSV line. Fields that are empty, absent or -1 are treated as missing."""
    lines = F.array_remove(F.split(F.coalesce("body", F.lit("")), r"\r?\n"), "")
    error = (
        F.when(
            ~F.col("content_type").eqNullSafe(CSV_CONTENT_TYPE),
            f"the content type must be {CSV_CONTENT_TYPE}",
        )
        .when(F.size("_lines") == 0, "the body has no lines")
        .when(
            ~F.forall("_lines", lambda line: line.rlike(_CSV_LINE_PATTERN)),
            f"a line holds at most {len(FEATURES)} cells, each empty or a number",
        )
    )
    validated = requests.withColumn("_lines", lines).withColumn("error", error)
    return validated.withColumn(
        "trips", F.when(F.isnull("error"), F.transform("_lines", _parse_csv_trip))
    ).drop("_lines")


def parse_requests(requests: DataFrame) -> DataFrame:
    """Route each request to the JSON or CSV parser based on its ``api`` column."""
    api = F.col("api")
    unsupported = requests.where(~api.isin("json", "csv")).withColumn(
        "error", F.lit("there is no such service")
    )
    return (
        parse_json_requests(requests.where(api == "json"))
        .unionByName(
            parse_csv_requests(requests.where(api == "csv")), allowMissingColumns=True
        )
        .unionByName(unsupported, allowMissingColumns=True)
    )


def explode_trips(parsed: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``columns``, ``trip_no`` and the features per trip. An invalid request has one row, with null ``trip_no``."""
    trips = parsed.select("*", F.posexplode_outer("trips").alias("_at", "_trip"))
    features = [
        F.get("_trip", index).alias(name) for index, name in enumerate(FEATURES)
    ]
    return trips.withColumn("trip_no", F.col("_at") + 1).select(
        *columns, "trip_no", *features
    )


def valid_trips(parsed: DataFrame, *columns: str) -> DataFrame:
    """Return one row per trip, excluding invalid requests."""
    return explode_trips(parsed, *columns).where(F.col("trip_no").isNotNull())
