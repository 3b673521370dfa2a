"""DuckDB SQL equivalents of the jobs in :mod:`meterlake.plans.housekeeping`."""

from meterlake.operators.resources import (
    FREE_KINDS,
    MANUALLY_PROVISIONED_SERVICES,
    IDLE_KINDS,
    JOB_KINDS,
)
from meterlake.plans.experiments_sql import last_entry_value

_BILLING_SUBQUERY = """(
    SELECT date_trunc('month', usage_date)::DATE AS usage_month, service, resource_name,
           coalesce(amount, 0) AS amount
    FROM billing_lines WHERE usage_date BETWEEN DATE '2024-01-01' AND DATE '2024-04-30')"""

_TAGGED_RESOURCES_SUBQUERY = """(
    SELECT *, string_split(resource_name, ':') AS fields, fields[3] || ' ' || string_split(fields[6], '/')[1] AS kind
    FROM cloud_resources WHERE list_contains(tags, {'name': 'project', 'value': 'fare-study'}))"""

MONTHLY_COST_REPORT = f"""
SELECT usage_month, service, sum(amount)::DECIMAL(28, 6) AS cost,
       round(sum(sum(amount)) OVER (PARTITION BY usage_month), 2)::DECIMAL(28, 2) AS month_total
FROM {_BILLING_SUBQUERY} GROUP BY usage_month, service"""

COST_BY_PROJECT_TAG = f"""
SELECT usage_month, {last_entry_value("tags", "project")} AS project, count(*) AS line_count,
       sum(amount)::DECIMAL(28, 6) AS cost
FROM {_BILLING_SUBQUERY} LEFT JOIN cloud_resources USING (resource_name) GROUP BY 1, 2"""

TAGGED_RESOURCE_COUNTS = f"SELECT kind, count(*) AS resources FROM {_TAGGED_RESOURCES_SUBQUERY} GROUP BY kind"

TEARDOWN_PLAN = f"""
SELECT resource_name, kind, if(kind IN {FREE_KINDS}, 'all', 'default') AS level,
       if(kind LIKE '%-job' OR (kind = 'ml notebook-instance' AND status = 'InService'), 'stop', 'delete') AS action
FROM {_TAGGED_RESOURCES_SUBQUERY}
WHERE kind IN {IDLE_KINDS + FREE_KINDS} OR (kind IN {JOB_KINDS} AND status = 'InProgress')"""

RESOURCE_TAG_MERGE = f"""
WITH merged AS (
    SELECT resource_name, string_split(resource_name, ':') AS fields,
           if(fields[3] IN {MANUALLY_PROVISIONED_SERVICES} OR (fields[3] = 'iam' AND fields[6] LIKE 'role/%'),
              list_append([tag FOR tag IN tags IF tag.name IS DISTINCT FROM 'project'],
                          {{'name': 'project', 'value': 'fare-study'}}),
              tags) AS entries
    FROM cloud_resources)
SELECT resource_name, tag_no::INTEGER AS tag_no, tag.name AS tag_name, tag.value AS tag_value
FROM (SELECT resource_name, unnest(entries) AS tag, generate_subscripts(entries, 1) AS tag_no FROM merged)"""

LAKE_FILE_INVENTORY = """
SELECT regexp_replace(object_key, '[^/]*$', '') AS folder, count(*) AS files, sum(size_bytes) / 1e6 AS total_mb,
       max(size_bytes) / 1e6 AS largest_mb, count(*) FILTER (size_bytes < 128000000) AS small_files
FROM object_versions WHERE is_latest AND NOT is_delete_marker AND size_bytes > 0 GROUP BY folder"""

RECLAIMABLE_STORAGE = """
SELECT count(*) AS versions, count(*) FILTER (is_delete_marker) AS delete_markers,
       coalesce(sum(size_bytes) FILTER (NOT is_delete_marker), 0)::BIGINT AS total_bytes,
       total_bytes / 1e9 AS size_gb, size_gb * 0.025 AS monthly_cost_usd
FROM object_versions WHERE is_delete_marker OR NOT is_latest"""

EXPIRED_OUTPUTS = """
SELECT object_key, version_id, size_bytes, modified_at,
       date_sub('day', modified_at, TIMESTAMP '2024-05-01')::INTEGER AS age_days
FROM object_versions
WHERE starts_with(object_key, 'outputs/') AND is_latest AND NOT is_delete_marker
  AND modified_at < DATE '2024-04-01'"""

SURPLUS_IMAGES = """
SELECT object_key, version_id, size_bytes, modified_at,
       row_number() OVER (PARTITION BY object_key ORDER BY modified_at DESC, version_id DESC) AS newness
FROM object_versions WHERE starts_with(object_key, 'images/') AND NOT is_delete_marker QUALIFY newness > 3"""
