"""DuckDB SQL equivalents of the jobs in :mod:`meterlake.plans.landings` that do not read file contents."""

LANDING_EVENTS_PARSE = r"""
WITH events AS (
    SELECT DISTINCT event_id, ts, json_extract(TRY_CAST(body AS JSON), '$.Records[*]') AS records
    FROM landing_events),
records AS (SELECT event_id, ts, unnest(records) AS record, generate_subscripts(records, 1) AS place FROM events)
SELECT event_id, place::INTEGER AS record_no, ts, record ->> '$.s3.bucket.name' AS bucket_name,
       url_decode(regexp_replace(replace(replace(record ->> '$.s3.object.key', '+', ' '), '%', '%25'),
                                 '%25([0-9A-Fa-f]{2})', '%\1', 'g')) AS object_key,
       TRY_CAST(record ->> '$.s3.object.size' AS DOUBLE) / 1e6 AS size_mb
FROM records WHERE object_key IS NOT NULL"""
