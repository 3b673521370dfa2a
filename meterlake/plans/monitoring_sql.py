"""DuckDB SQL equivalents of the jobs in :mod:`meterlake.plans.monitoring`."""

from meterlake.plans.shared_sql import number


def alarm_transitions_sql(threshold: int) -> str:
    """Build a query for the state transitions of an alarm that fires at ``threshold`` errors per minute."""
    return f"""
    WITH breaches AS (
        SELECT log_group, date_trunc('minute', ts) AS minute_start, count(*) AS errors
        FROM log_lines WHERE contains(message, '[ERROR]') GROUP BY ALL HAVING errors >= {threshold}),
    successors AS (SELECT log_group, minute_start + INTERVAL 1 MINUTE AS minute_start FROM breaches)
    SELECT log_group, minute_start, 'ALARM' AS state, errors
    FROM breaches ANTI JOIN successors USING (log_group, minute_start)
    UNION ALL
    SELECT log_group, minute_start, 'OK',
           (SELECT count(*) FROM log_lines AS line
            WHERE line.log_group = successors.log_group AND date_trunc('minute', ts) = successors.minute_start
              AND contains(message, '[ERROR]'))
    FROM successors ANTI JOIN breaches USING (log_group, minute_start)"""


ALARM_BACKTEST = alarm_transitions_sql(threshold=2)

ALARM_EPISODES = """
WITH errors AS (
    SELECT log_group, ts, line_id, date_trunc('minute', ts) AS minute_start,
           coalesce(minute_start - lag(minute_start) OVER (PARTITION BY log_group ORDER BY ts, line_id)
                    > INTERVAL 1 MINUTE, true) AS opens
    FROM log_lines WHERE contains(message, '[ERROR]'))
SELECT log_group, min(minute_start) AS alarm_start, max(minute_start) + INTERVAL 1 MINUTE AS ok_at,
       count(DISTINCT minute_start) AS minutes, count(*) AS errors, min(ts) AS first_error_at
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY log_group ORDER BY ts, line_id) AS episode FROM errors)
GROUP BY log_group, episode"""

AUDIT_TRAIL_LATEST = """
WITH latest AS (
    SELECT *, TRY_CAST(detail AS JSON) AS parsed, string_split(parsed ->> 'sourceIPAddress', '.') AS pieces
    FROM (SELECT DISTINCT * FROM audit_events)
    WHERE event_time >= DATE '2024-04-01' AND event_time < DATE '2024-05-01'
      AND event_name IN ('CreateTrainingJob', 'DeleteEndpoint', 'DeleteFunctionUrlConfig', 'DeleteNotebookInstance')
    QUALIFY row_number() OVER (PARTITION BY event_name ORDER BY event_time DESC, event_id DESC) <= 5)
SELECT event_id, event_name, event_time,
       coalesce(string_split(parsed ->> '$.userIdentity.arn', '/')[-1], '?') AS actor,
       coalesce(array_to_string(if(len(pieces) = 4, pieces[:2] || ['x', 'x'], pieces), '.'), '?') AS source_address,
       coalesce(left(parsed ->> 'requestParameters', 70), '{}') AS target
FROM latest"""

COLD_START_REPORT = f"""
WITH reports AS (
    SELECT *, contains(message, 'Init Duration') AS cold, if(cold, 'Init Duration:', 'Duration:') AS marker,
           message[strpos(message, marker) + length(marker):] AS rest
    FROM log_lines WHERE contains(message, 'REPORT') AND contains(message, marker) AND contains(rest, 'ms')),
calls AS (SELECT *, {number("trim(split_part(rest, 'ms', 1), ' ')")} AS x FROM reports)
SELECT log_group, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start,
       count(*) FILTER (cold) AS cold_starts, count(*) FILTER (NOT cold) AS warm_calls,
       last(x ORDER BY ts, line_id) FILTER (cold) AS last_init_ms, median(x) FILTER (NOT cold) AS warm_median_ms
FROM calls WHERE x IS NOT NULL GROUP BY ALL"""

LOG_RETENTION_APPLY = """
SELECT log_group, count(*) AS stored_lines, sum(size)::BIGINT AS stored_bytes,
       count(*) FILTER (NOT kept) AS expired_lines, count(*) FILTER (kept) AS kept_lines,
       sum(if(kept, size, 0))::BIGINT AS kept_bytes
FROM (SELECT log_group, coalesce(strlen(message), 0) AS size, ts >= DATE '2024-04-01' AS kept FROM log_lines)
GROUP BY log_group"""
