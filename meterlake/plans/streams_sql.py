"""DuckDB queries for the final tables of :mod:`meterlake.plans.streams` that can be expressed in SQL."""

from meterlake.plans.experiments_sql import LATEST_RUN_RECORDS, last_entry_value
from meterlake.plans.monitoring_sql import alarm_transitions_sql
from meterlake.plans.shared_sql import CLEAN_CTE, MODEL_TRIPS_CTES

ERROR_METRIC_STREAM = """
SELECT log_group, date_trunc('minute', ts) AS minute_start, count(*) AS line_count,
       count(*) FILTER (contains(message, '[ERROR]')) AS errors
FROM log_lines GROUP BY ALL"""

ERROR_ALARM_STREAM = alarm_transitions_sql(threshold=1)

TRIPS_INGEST_STREAM = f"""
WITH {CLEAN_CTE}
SELECT tpep_pickup_datetime::DATE AS pickup_date,
       year(tpep_pickup_datetime)::INTEGER AS "year", month(tpep_pickup_datetime)::INTEGER AS "month",
       count(*) AS trips, sum(fare_amount) AS fare_total, sum(trip_minutes) AS minutes_total
FROM clean GROUP BY ALL"""

ZONE_FEATURES_STREAM = f"""
WITH {MODEL_TRIPS_CTES},
latest AS (
    SELECT *, row_number() OVER (PARTITION BY pulocationid
                                 ORDER BY tpep_pickup_datetime DESC, fare_amount DESC, tip_amount DESC) AS age
    FROM rated WHERE pulocationid IS NOT NULL QUALIFY age <= 20)
SELECT pulocationid, zone_tip_rate, zone_trips, avg(fare_amount) AS zone_rolling_fare_20,
       arg_min(tip_amount, age) AS zone_prev_tip, max(tpep_pickup_datetime) AS last_pickup
FROM latest GROUP BY ALL"""

RUN_TABLE_UPSERT_STREAM = f"""
SELECT job_name, observed_at, status, created_at, {last_entry_value("metrics", "validation:mae")} AS valid_mae,
       billable_s, artifact
FROM {LATEST_RUN_RECORDS}"""
