"""DuckDB SQL equivalents of the jobs in :mod:`meterlake.plans.feature_table`."""

from meterlake.plans.shared_sql import (
    FEATURE_TABLE_CTES,
    MODEL_TRIPS_CTES,
    exact_mean,
    present,
)
from meterlake.schemas import CHANNEL_COLUMNS

_UNPIVOTED_FEATURES = "\nUNION ALL ".join(
    f"SELECT split, tip_amount, '{name}' AS column_name, {present(f'{name}::DOUBLE')} AS x FROM features"
    for name in ("pulocationid", "dolocationid", *CHANNEL_COLUMNS)
)

TRIP_FEATURES_BUILD = f"WITH {FEATURE_TABLE_CTES} SELECT * FROM features"

FEATURE_TABLE_CHECK = f"""
WITH {FEATURE_TABLE_CTES}, cells AS ({_UNPIVOTED_FEATURES}),
report(section, subject, statistic, value) AS (
    SELECT 'rows', split, 'count', count(*)::DOUBLE FROM features GROUP BY split
    UNION ALL SELECT 'nulls', column_name, 'count', count(*) FROM cells WHERE x IS NULL GROUP BY column_name
    UNION ALL SELECT 'range', column_name, unnest(['min', 'mean', 'max']), unnest([min(x), avg(x), max(x)])
              FROM cells WHERE column_name <> 'tip_amount' GROUP BY column_name
    UNION ALL SELECT 'target', split, unnest(['count', 'mean', 'median', 'max']),
                     unnest([count(x), avg(x), median(x), max(x)])
              FROM cells WHERE column_name = 'tip_amount' GROUP BY split
    UNION ALL SELECT 'correlation', column_name, 'pearson',
                     CASE WHEN count(DISTINCT x) FILTER (split = 'train') > 1
                          THEN corr(x, tip_amount) FILTER (split = 'train') END
              FROM cells WHERE column_name <> 'tip_amount' GROUP BY column_name)
SELECT *, coalesce(section = 'correlation' AND value > 0.9, false) AS suspicious FROM report"""

VALID_SPLIT_PROFILE = f"""
WITH {FEATURE_TABLE_CTES}, cells AS ({_UNPIVOTED_FEATURES})
SELECT column_name, count(*) AS split_rows, count(x) AS present,
       min(x) AS min_value, avg(x) AS mean_value, max(x) AS max_value
FROM cells WHERE split = 'valid' GROUP BY ALL"""

ZONE_TIP_ENCODING = f"""
WITH {MODEL_TRIPS_CTES}
SELECT pulocationid, zone_tip_rate, zone_trips, count(*) FILTER (split = 'valid') AS valid_trips
FROM rated GROUP BY ALL"""

SPLIT_SUMMARY = f"""
WITH {MODEL_TRIPS_CTES}
SELECT split, count(*) AS trips, {exact_mean("tip_amount", 3)} AS avg_tip,
       round(avg(zone_tip_rate), 4) AS avg_zone_rate,
       nullif(count(*) - count(zone_tip_rate), 0) AS null_zone_rate
FROM rated GROUP BY split"""

_ENCODED_COLUMNS = ", ".join(
    f"coalesce({present(f'{name}::DOUBLE')}, -1) AS {name}" for name in CHANNEL_COLUMNS
)

TRAINING_CHANNELS_EXPORT = f"""
WITH {FEATURE_TABLE_CTES}
SELECT if(split = 'train', 'train', 'validation') AS channel, {_ENCODED_COLUMNS} FROM features"""

HOLDOUT_CHANNELS_PREPARE = f"""
WITH {MODEL_TRIPS_CTES}
SELECT 'train' AS channel, count(*) AS row_count, avg(tip_amount) AS mean_tip
FROM model_trips WHERE split = 'train'
UNION ALL SELECT 'validation', count(*), avg(tip_amount)
FROM model_trips WHERE split = 'valid' AND day(tpep_pickup_datetime) < 16
UNION ALL SELECT 'test', count(*), avg(tip_amount)
FROM model_trips WHERE split = 'valid' AND day(tpep_pickup_datetime) >= 16"""
