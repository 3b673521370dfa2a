"""DuckDB reference queries for :mod:`meterlake.plans.experiments`."""

from meterlake.plans.shared_sql import DECIMAL, number, present

LATEST_RUN_RECORDS = "(SELECT DISTINCT ON (job_name) * FROM training_runs ORDER BY job_name, observed_at DESC)"


def last_entry_value(entries: str, name: str) -> str:
    """Return a SQL expression for the value of the last entry named ``name`` in the list ``entries``."""
    return f"[entry.value FOR entry IN {entries} IF entry.name = '{name}'][-1]"


def _hyperparameter_sql(name: str) -> str:
    value = f"TRY_CAST({last_entry_value('params', name.replace('_', '-'))} AS JSON)"
    return f"CASE WHEN json_type({value}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN {value}::DOUBLE END AS {name}"


def _metric_sql(name: str) -> str:
    return f"round({present(last_entry_value('metrics', name))}, 4)"


RUN_LEADERBOARD = f"""
SELECT job_name, row_number() OVER (ORDER BY valid_mae NULLS LAST, job_name) AS place, * EXCLUDE (job_name)
FROM (SELECT job_name, {_hyperparameter_sql("learning_rate")}, {_hyperparameter_sql("max_iter")}, {_hyperparameter_sql("max_leaf_nodes")},
             {_hyperparameter_sql("min_samples_leaf")}, {_hyperparameter_sql("l2_regularization")}, {_hyperparameter_sql("max_rows")},
             {_metric_sql("validation:mae")} AS valid_mae, {_metric_sql("validation:rmse")} AS valid_rmse,
             {_metric_sql("validation:r2")} AS valid_r2, {_metric_sql("baseline:mae")} AS baseline_mae,
             coalesce(billable_s, 0) AS billable_s,
             round(coalesce(billable_s, 0) * 1340 / 3600) / 10000 AS cost_usd, artifact
      FROM {LATEST_RUN_RECORDS} WHERE status = 'Completed' AND contains(job_name, 'sk-tips-'))"""

CANDIDATE_PROMOTE = f"""
SELECT count(*) OVER () AS runs, round(sum(cost_usd) OVER (), 4) AS total_cost_usd,
       round(max(valid_mae) OVER () - min(valid_mae) OVER (), 4) AS mae_spread,
       job_name, valid_mae, baseline_mae, artifact
FROM ({RUN_LEADERBOARD}) QUALIFY place = 1"""

LATEST_COMPLETED_RUN = f"""
SELECT DISTINCT ON ("family") "family", job_name, created_at, artifact
FROM (SELECT *, unnest(['sk-tips-', 'sk-tips-byo', 'sk-tips-deep', 'sk-tips-shallow', 'sk-tips-slow',
                        'xgb-tips-']) AS "family"
      FROM {LATEST_RUN_RECORDS} WHERE status = 'Completed')
WHERE contains(job_name, "family") ORDER BY "family", created_at DESC, job_name DESC"""

LOG_METRICS_EXTRACT = f"""
WITH searched AS (
    SELECT job_name, ts, line_id, metric,
           regexp_extract_all(message, metric || '=(' || if(metric LIKE '%r2', '-?', '') || '[0-9.]+);', 1) AS hits
    FROM (SELECT *, unnest(['validation:mae', 'validation:rmse', 'validation:r2', 'baseline:mae']) AS metric
          FROM log_lines WHERE job_name IS NOT NULL)),
found AS (
    SELECT *, {number("hit")} AS x
    FROM (SELECT *, unnest(hits) AS hit, generate_subscripts(hits, 1) AS place FROM searched))
SELECT job_name, metric, last(x ORDER BY ts, line_id, place) AS value, max(ts) AS logged_at, count(*) AS matches
FROM found WHERE x IS NOT NULL GROUP BY job_name, metric"""

LOG_LEARNING_CURVES = rf"""
WITH lines AS (
    SELECT job_name, ts, line_id, TRY_CAST(split_part(message, ']', 1)[2:] AS INTEGER) AS step,
           TRY_CAST(string_split_regex(message, '[\t:]')[3] AS DOUBLE) AS t,
           TRY_CAST(string_split_regex(message, '[\t:]')[5] AS DOUBLE) AS v
    FROM log_lines
    WHERE job_name IS NOT NULL
      AND regexp_full_match(message, '\[\d{{1,9}}\]\ttrain-mae:{DECIMAL}\tvalidation-mae:{DECIMAL}')),
curve AS (SELECT DISTINCT ON (job_name, step) * FROM lines ORDER BY job_name, step, ts DESC, line_id DESC)
SELECT job_name, count(*) AS rounds, first(v ORDER BY step) AS first_mae, last(v ORDER BY step) AS last_mae,
       first(step ORDER BY v, step) AS best_round, min(v) AS best_mae, first(v - t ORDER BY v, step) AS gap
FROM curve GROUP BY job_name"""
