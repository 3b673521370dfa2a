"""Schemas for the input and derived tables."""

from collections.abc import Mapping

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
ZONE = "pulocationid"
TARGET = "tip_amount"

# Raw trip schema from the taxi meters, in source column order.
TRIP_COLUMNS = {
    "vendorid": "int",
    "tpep_pickup_datetime": "timestamp_ntz",
    "tpep_dropoff_datetime": "timestamp_ntz",
    "passenger_count": "bigint",
    "trip_distance": "double",
    "ratecodeid": "bigint",
    "store_and_fwd_flag": "string",
    "pulocationid": "int",
    "dolocationid": "int",
    "payment_type": "bigint",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
    "airport_fee": "double",
}

# The CSV feed writes two nullable integer columns as floats (e.g. 1.0), and its IDs are unbounded.
CSV_TRIP_COLUMNS = TRIP_COLUMNS | {
    "vendorid": "bigint",
    "passenger_count": "double",
    "ratecodeid": "double",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
}

CLEAN_TRIP_COLUMNS = {
    name: dtype for name, dtype in TRIP_COLUMNS.items() if name != "store_and_fwd_flag"
} | {
    "passenger_count": "int",
    "ratecodeid": "int",
    "payment_type": "int",
    "trip_minutes": "double",
}

MONTH_COLUMNS = {"year": "int", "month": "int"}

# Model features, in the column order used by channel files and CSV scoring requests.
FEATURE_COLUMNS = {
    "passenger_count": "int",
    "trip_distance": "double",
    "trip_minutes": "double",
    "fare_amount": "double",
    "tolls_amount": "double",
    "avg_mph": "double",
    "fare_per_minute": "double",
    "pickup_hour": "int",
    "pickup_dow": "int",
    "is_weekend": "int",
    "is_rush_hour": "int",
    "zone_tip_rate": "double",
    "zone_trips": "bigint",
    "zone_rolling_fare_20": "double",
    "zone_prev_tip": "double",
    "zone_seconds_since_prev": "bigint",
}
FEATURES = tuple(FEATURE_COLUMNS)
CHANNEL_COLUMNS = (TARGET, *FEATURES)

# total_amount is excluded to prevent target leakage: it includes the tip.
FEATURE_TABLE_COLUMNS = {
    ZONE: "int",
    "dolocationid": "int",
    **FEATURE_COLUMNS,
    TARGET: "double",
    PICKUP: "timestamp_ntz",
    "split": "string",
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a name-to-type mapping to a Spark DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


INPUT_TABLES = {
    "yellow_trips": to_ddl(TRIP_COLUMNS),
    "trip_csv_lines": "file_name string, line_no bigint, line_text string",
    "landed_files": "object_key string, landed_at timestamp_ntz, content binary",
    "landing_events": "event_id bigint, ts timestamp_ntz, body string",
    "score_requests": (
        "request_id bigint, ts timestamp_ntz, endpoint string, api string, content_type string, "
        "is_base64 boolean, body string, latency_ms double"
    ),
    "prediction_lines": "job_name string, file_name string, line_no bigint, line_text string",
    "training_runs": (
        "job_name string, observed_at timestamp_ntz, status string, created_at timestamp_ntz, "
        "params array<struct<name string, value string>>, metrics array<struct<name string, value double>>, "
        "billable_s bigint, artifact string"
    ),
    "log_lines": "line_id bigint, ts timestamp_ntz, log_group string, job_name string, message string",
    "audit_events": "event_id bigint, event_time timestamp_ntz, event_name string, detail string",
    "cloud_resources": "resource_name string, status string, tags array<struct<name string, value string>>",
    "billing_lines": "usage_date date, service string, resource_name string, amount decimal(18,6)",
    "object_versions": (
        "object_key string, version_id string, size_bytes bigint, is_latest boolean, "
        "is_delete_marker boolean, modified_at timestamp_ntz"
    ),
}
