"""DuckDB SQL equivalents of the jobs in :mod:`meterlake.plans.layouts`."""

from meterlake.plans.csv_feed_sql import CSV_TABLE_READ
from meterlake.plans.shared_sql import (
    CLEAN_CTE,
    IS_JANUARY,
    cleaned,
    exact_mean,
    present,
)

_YEAR_MONTH_COLUMNS = 'year(tpep_pickup_datetime)::INTEGER AS "year", month(tpep_pickup_datetime)::INTEGER AS "month"'

TRIPS_CLEAN_BUILD = cleaned("yellow_trips")

TRIPS_PARTITION_BUILD = f"""
WITH {CLEAN_CTE}
SELECT {_YEAR_MONTH_COLUMNS}, count(*) AS trips,
       min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup
FROM clean GROUP BY ALL"""

MONTH_PARTITION_RELOAD = f"""
WITH {CLEAN_CTE}, feed AS ({CSV_TABLE_READ}), delivery AS ({cleaned("feed")})
SELECT {_YEAR_MONTH_COLUMNS}, count(*) AS trips, sum(fare_amount) AS fare_total
FROM (FROM clean WHERE NOT ({IS_JANUARY}) UNION ALL FROM delivery WHERE {IS_JANUARY}) GROUP BY ALL"""

TIPS_BY_LAYOUT = f"""
WITH {CLEAN_CTE}
SELECT unnest(['csv', 'flat', 'partitioned_by_time', 'partitioned_by_keys']) AS layout, *
FROM (SELECT payment_type, count(*) AS trips, {exact_mean(present("tip_amount"), 2)} AS avg_tip
      FROM clean WHERE {IS_JANUARY} GROUP BY payment_type)"""
