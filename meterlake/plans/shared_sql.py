"""DuckDB SQL fragments shared by the queries of several job modules."""

DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

IS_JANUARY = "tpep_pickup_datetime >= DATE '2024-01-01' AND tpep_pickup_datetime < DATE '2024-02-01'"


def number(expr: str) -> str:
    """Return SQL that parses a decimal string as a double, yielding null for any other input."""
    return f"CASE WHEN regexp_full_match({expr}, '{DECIMAL}') THEN TRY_CAST({expr} AS DOUBLE) END"


def present(expr: str) -> str:
    """Return SQL that replaces NaN with null."""
    return f"CASE WHEN NOT isnan({expr}) THEN {expr} END"


def exact_mean(expr: str, scale: int) -> str:
    """Return SQL for the mean in integer arithmetic, rounded half away from zero to ``scale`` decimal places."""
    scaled_sum = f"sum(CAST(round(({expr}) * 1e10) AS HUGEINT))"
    divisor = f"nullif(count({expr}), 0)::HUGEINT * {10 ** (10 - scale)}"
    return f"CAST(sign({scaled_sum}) * ((2 * abs({scaled_sum}) + {divisor}) // (2 * {divisor})) AS DOUBLE) / {10**scale}"


def tip_band(tip: str) -> str:
    """Return SQL that maps a tip amount to its band label."""
    return f"""CASE WHEN {tip} = 0 THEN 'a. $0 (no tip)' WHEN {tip} < 2 THEN 'b. under $2'
        WHEN {tip} < 5 THEN 'c. $2-5' WHEN {tip} < 10 THEN 'd. $5-10' ELSE 'e. $10+' END"""


IS_CLEAN = f"""year(tpep_pickup_datetime) = 2024 AND quarter(tpep_pickup_datetime) = 1
    AND {present("trip_distance")} > 0 AND {present("fare_amount")} > 0
    AND tpep_pickup_datetime < tpep_dropoff_datetime"""

IS_MODELLED = """payment_type = 1 AND trip_distance < 100 AND fare_amount BETWEEN 2.5 AND 500
    AND tip_amount >= 0 AND tip_amount < 200
    AND date_sub('second', tpep_pickup_datetime, tpep_dropoff_datetime) BETWEEN 60 AND 10800"""


def cleaned(source_table: str) -> str:
    """Return a query that cleans the raw trips in ``source_table``."""
    return f"""
    SELECT * EXCLUDE (store_and_fwd_flag)
             REPLACE (TRY_CAST(passenger_count AS INTEGER) AS passenger_count,
                      TRY_CAST(ratecodeid AS INTEGER) AS ratecodeid,
                      TRY_CAST(payment_type AS INTEGER) AS payment_type),
           date_sub('second', tpep_pickup_datetime, tpep_dropoff_datetime) / 60 AS trip_minutes
    FROM {source_table} WHERE {IS_CLEAN}"""


CLEAN_CTE = f"clean AS ({cleaned('yellow_trips')})"

# Defines the model_trips, zones and rated CTEs.
MODEL_TRIPS_CTES = f"""{CLEAN_CTE},
model_trips AS (
    SELECT *, if(tpep_pickup_datetime < DATE '2024-03-01', 'train', 'valid') AS split
    FROM clean WHERE {IS_MODELLED}),
zones AS (
    SELECT pulocationid, avg(tip_amount / fare_amount) AS zone_tip_rate, count(*) AS zone_trips
    FROM model_trips WHERE split = 'train' GROUP BY ALL),
rated AS (SELECT * FROM model_trips LEFT JOIN zones USING (pulocationid))"""

FEATURE_TABLE_CTES = f"""{MODEL_TRIPS_CTES},
features AS (
    SELECT pulocationid, dolocationid, passenger_count, trip_distance, trip_minutes, fare_amount, tolls_amount,
           trip_distance / trip_minutes * 60 AS avg_mph,
           fare_amount / trip_minutes AS fare_per_minute,
           hour(tpep_pickup_datetime)::INTEGER AS pickup_hour,
           isodow(tpep_pickup_datetime)::INTEGER AS pickup_dow,
           (pickup_dow IN (6, 7))::INTEGER AS is_weekend,
           (pickup_hour IN (7, 8, 9, 16, 17, 18))::INTEGER AS is_rush_hour,
           zone_tip_rate, zone_trips,
           list_avg(list(fare_amount) OVER earlier) AS zone_rolling_fare_20,
           last_value(tip_amount) OVER earlier AS zone_prev_tip,
           date_sub('second', max(tpep_pickup_datetime) OVER earlier, tpep_pickup_datetime)
               AS zone_seconds_since_prev,
           tip_amount, tpep_pickup_datetime, split
    FROM rated
    WINDOW earlier AS (
        PARTITION BY pulocationid
        ORDER BY tpep_pickup_datetime, fare_amount, tip_amount, trip_distance, trip_minutes,
                 dolocationid, passenger_count, tolls_amount
        ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING))"""
