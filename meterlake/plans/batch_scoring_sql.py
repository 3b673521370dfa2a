"""DuckDB reference queries for the :mod:`meterlake.plans.batch_scoring` jobs that need no trained model."""

from meterlake.plans.shared_sql import exact_mean, number, tip_band

_SCORED_SUBQUERY = f"""(
    SELECT job_name, line_text, {number("split_part(line_text, ',', 1)")} AS actual,
           {number("split_part(line_text, ',', 2)")} AS predicted, abs(actual - predicted) AS miss
    FROM prediction_lines)"""

PREDICTION_METRICS = f"""
SELECT job_name, count(*) AS rows_scored, {exact_mean("miss", 4)} AS mae, round(sqrt(avg(miss * miss)), 4) AS rmse,
       CASE WHEN count(DISTINCT actual) > 1
            THEN round(1 - sum(miss * miss) / regr_sxx(actual, actual), 4) END AS r2,
       {exact_mean("predicted", 3)} AS mean_predicted, {exact_mean("actual", 3)} AS mean_actual
FROM {_SCORED_SUBQUERY} WHERE line_text <> '' GROUP BY job_name"""

PREDICTION_ERROR_BY_BAND = f"""
SELECT job_name, {tip_band("actual")} AS tip_band, count(*) AS trips, {exact_mean("actual", 2)} AS avg_actual,
       {exact_mean("predicted", 2)} AS avg_predicted, {exact_mean("miss", 2)} AS mae
FROM {_SCORED_SUBQUERY} WHERE line_text <> '' GROUP BY job_name, tip_band"""

QUALITY_GATE_DECISIONS = f"""
WITH jobs AS (SELECT job_name, {exact_mean("miss", 4)} AS test_mae FROM {_SCORED_SUBQUERY} GROUP BY job_name)
SELECT job_name, max_mae, test_mae, coalesce(test_mae <= max_mae, false) AS approved,
       CASE WHEN test_mae IS NULL THEN 'No test MAE'
            WHEN NOT approved
            THEN 'Test MAE ' || rtrim(rtrim(printf('%.4f', test_mae), '0'), '.') || ' is above the bar of ' || max_mae
       END AS message
FROM (SELECT *, unnest([1.3, 1.2]::DOUBLE[]) AS max_mae FROM jobs)"""
