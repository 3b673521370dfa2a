"""DuckDB SQL equivalents of the :mod:`meterlake.plans.serving` jobs that need no trained model."""

from meterlake.plans.shared_sql import DECIMAL, number
from meterlake.schemas import FEATURES

_FEATURE_NAMES = list(FEATURES)

# The JSON and CSV CTEs both produce (request_id, trip_no, feature, x) rows for valid requests.
_JSON_CELLS_CTES = f"""
bodies AS (
    SELECT DISTINCT request_id,
           CASE WHEN coalesce(body, '') = '' THEN '{{}}'
                WHEN is_base64 THEN TRY(decode(from_base64(body))) ELSE body END AS document
    FROM score_requests WHERE api = 'json'),
lists AS (
    SELECT request_id,
           CASE WHEN NOT list_contains(json_keys(parsed), 'trips') THEN [parsed]
                WHEN json_type(parsed, '$.trips') = 'ARRAY' THEN json_extract(parsed, '$.trips[*]') END AS trips
    FROM (SELECT request_id, TRY_CAST(document AS JSON) AS parsed FROM bodies)
    WHERE json_type(parsed) = 'OBJECT'),
json_values AS (
    SELECT *, json_type(trip, feature) AS kind, json_extract_string(trip, feature) AS spelled
    FROM (SELECT *, unnest({_FEATURE_NAMES}) AS feature
          FROM (SELECT request_id, unnest(trips) AS trip, generate_subscripts(trips, 1) AS trip_no
                FROM lists WHERE len(trips) <= 1000))),
json_cells AS (
    SELECT request_id, trip_no, feature,
           if(kind = 'BOOLEAN', (spelled = 'true')::DOUBLE, {number("trim(spelled, ' ')")}) AS x
    FROM json_values
    QUALIFY bool_and(json_type(trip) = 'OBJECT' AND (x IS NOT NULL OR coalesce(spelled, '') = ''))
            OVER (PARTITION BY request_id))"""

_CSV_CELLS_CTES = rf"""
csv_lines AS (
    SELECT request_id, string_split(unnest(lines), ',') AS c, generate_subscripts(lines, 1) AS trip_no
    FROM (SELECT DISTINCT request_id, [line FOR line IN string_split_regex(body, '\r?\n') IF line <> ''] AS lines
          FROM score_requests WHERE api = 'csv' AND content_type = 'text/csv')),
csv_cells AS (
    SELECT request_id, trip_no, unnest({_FEATURE_NAMES}) AS feature, nullif(TRY_CAST(unnest(c) AS DOUBLE), -1) AS x
    FROM csv_lines
    WHERE request_id NOT IN (
        SELECT request_id FROM (SELECT request_id, len(c) AS cells, unnest(c) AS cell FROM csv_lines)
        WHERE cells > 16 OR NOT regexp_full_match(cell, '|{DECIMAL}')))"""

_RULE_SCORE_SELECT = """
SELECT request_id, trip_no::INTEGER AS trip_no,
       max(x) FILTER (feature = 'fare_amount') AS fare_amount,
       max(x) FILTER (feature = 'zone_tip_rate') AS zone_tip_rate,
       CASE WHEN fare_amount IS NOT NULL
            THEN greatest(coalesce(zone_tip_rate, 0.2) * fare_amount, 0) END AS predicted_tip"""

JSON_REQUESTS_RULE_SCORE = (
    f"WITH {_JSON_CELLS_CTES} {_RULE_SCORE_SELECT} FROM json_cells GROUP BY 1, 2"
)

CSV_REQUESTS_RULE_SCORE = (
    f"WITH {_CSV_CELLS_CTES} {_RULE_SCORE_SELECT} FROM csv_cells GROUP BY 1, 2"
)

REQUEST_FEATURE_PROFILE = f"""
WITH {_JSON_CELLS_CTES}, {_CSV_CELLS_CTES}
SELECT api, feature, count(*) AS trips, count(*) - count(x) AS missing,
       min(x) AS min_value, avg(x) AS mean_value, max(x) AS max_value
FROM (SELECT 'json' AS api, * FROM json_cells UNION ALL SELECT 'csv', * FROM csv_cells) GROUP BY ALL"""

ENDPOINT_LATENCY_SUMMARY = """
SELECT endpoint, count(*) AS calls, median(latency_ms) AS median_ms,
       list(latency_ms ORDER BY latency_ms)[(95 * count(*) + 99) // 100] AS p95_ms, max(latency_ms) AS max_ms
FROM (SELECT DISTINCT request_id, endpoint, latency_ms FROM score_requests WHERE NOT isnan(latency_ms))
GROUP BY endpoint"""
