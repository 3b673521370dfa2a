"""DuckDB reference queries for :mod:`meterlake.plans.exploration`."""

from meterlake.plans.shared_sql import (
    IS_CLEAN,
    IS_MODELLED,
    IS_JANUARY,
    exact_mean,
    present,
)
from meterlake.schemas import TARGET, TRIP_COLUMNS

RAW_TABLE_REGISTER = """
SELECT date_trunc('month', tpep_pickup_datetime)::TIMESTAMP AS pickup_month, count(*) AS trips
FROM yellow_trips GROUP BY ALL"""

TRIP_COUNTS_BY_SOURCE = f"""
SELECT 'parquet_all' AS source, count(*) AS trips FROM yellow_trips
UNION ALL SELECT 'parquet_january', count(*) FROM yellow_trips WHERE {IS_JANUARY}
UNION ALL SELECT 'csv', count(*) FROM trip_csv_lines WHERE line_no > 1 AND line_text <> ''"""

TIP_BY_PAYMENT_TYPE = f"""
SELECT payment_type, count(*) AS trips, {exact_mean(present("tip_amount"), 2)} AS avg_tip
FROM yellow_trips WHERE {IS_JANUARY}
GROUP BY payment_type ORDER BY trips DESC, payment_type NULLS LAST"""

DAILY_REVENUE = f"""
SELECT tpep_pickup_datetime::DATE::TIMESTAMP AS d, count(*) AS trips,
       round(sum(CAST({present("total_amount")} AS DECIMAL(30, 2))))::DOUBLE AS revenue
FROM yellow_trips WHERE {IS_JANUARY} GROUP BY d ORDER BY d"""

RAW_QUALITY_PROFILE = """
SELECT count(*) AS rows_total,
       nullif(count(*) - count(passenger_count), 0) AS null_passengers,
       nullif(count(*) FILTER (trip_distance <= 0), 0) AS zero_distance,
       nullif(count(*) FILTER (total_amount <= 0), 0) AS nonpositive_total,
       nullif(count(*) FILTER (tpep_dropoff_datetime < tpep_pickup_datetime), 0) AS dropoff_before_pickup,
       min(tpep_pickup_datetime) AS first_pickup,
       max(tpep_pickup_datetime) AS last_pickup
FROM yellow_trips"""

RAW_NULL_COUNTS = "\nUNION ALL\n".join(f"""SELECT '{name}' AS column_name,
               count(*) - count({present(name) if dtype == "double" else name}) AS missing,
               count(*) AS rows_total
        FROM yellow_trips HAVING missing > 0""" for name, dtype in TRIP_COLUMNS.items())

CLEANING_FUNNEL = f"""
WITH after_1 AS (FROM yellow_trips WHERE year(tpep_pickup_datetime) = 2024 AND month(tpep_pickup_datetime) <= 3),
after_2 AS (FROM after_1 WHERE {present("trip_distance")} > 0),
after_3 AS (FROM after_2 WHERE {present("fare_amount")} > 0),
after_4 AS (FROM after_3 WHERE tpep_pickup_datetime < tpep_dropoff_datetime),
after_5 AS (FROM after_4 WHERE payment_type = 1),
after_6 AS (
    FROM after_5 WHERE date_sub('second', tpep_pickup_datetime, tpep_dropoff_datetime) BETWEEN 60 AND 10800),
after_7 AS (FROM after_6 WHERE trip_distance < 100),
after_8 AS (FROM after_7 WHERE fare_amount BETWEEN 2.5 AND 500),
after_9 AS (FROM after_8 WHERE tip_amount >= 0 AND tip_amount < 200),
steps(step, rule, rows_out) AS (
    SELECT 0, 'raw', count(*) FROM yellow_trips
    UNION ALL SELECT 1, 'period', count(*) FROM after_1
    UNION ALL SELECT 2, 'positive_distance', count(*) FROM after_2
    UNION ALL SELECT 3, 'positive_fare', count(*) FROM after_3
    UNION ALL SELECT 4, 'dropoff_after_pickup', count(*) FROM after_4
    UNION ALL SELECT 5, 'card_payment', count(*) FROM after_5
    UNION ALL SELECT 6, 'duration', count(*) FROM after_6
    UNION ALL SELECT 7, 'distance_cap', count(*) FROM after_7
    UNION ALL SELECT 8, 'fare_range', count(*) FROM after_8
    UNION ALL SELECT 9, 'tip_range', count(*) FROM after_9)
SELECT step, rule, lag(rows_out) OVER (ORDER BY step) AS rows_in, rows_in - rows_out AS dropped, rows_out
FROM steps QUALIFY step > 0"""

_CORRELATIONS = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS column_name, count(*) AS pairs,
               CASE WHEN count(DISTINCT {name}) > 1 AND count(DISTINCT tip_amount) > 1
                    THEN corr({name}, tip_amount) END AS correlation
        FROM train WHERE NOT isnan({name})"""
    for name, dtype in TRIP_COLUMNS.items()
    if dtype in ("int", "bigint", "double") and name != TARGET
)

LEAKAGE_CORRELATIONS = f"""
WITH train AS (FROM yellow_trips WHERE {IS_CLEAN} AND {IS_MODELLED} AND month(tpep_pickup_datetime) < 3)
SELECT *, coalesce(correlation > 0.9, false) AS suspicious,
       row_number() OVER (ORDER BY correlation DESC NULLS LAST, column_name)::INTEGER AS place
FROM ({_CORRELATIONS})"""
