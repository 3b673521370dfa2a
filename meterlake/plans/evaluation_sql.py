"""DuckDB reference queries for the :mod:`meterlake.plans.evaluation` jobs that need no trained model."""

from meterlake.plans.shared_sql import MODEL_TRIPS_CTES, exact_mean, tip_band

_SCORED_CTES = f"""{MODEL_TRIPS_CTES},
train AS (FROM model_trips WHERE split = 'train'),
scored(model, actual, predicted) AS (
    SELECT 'baseline_mean', tip_amount, (SELECT avg(tip_amount) FROM train) FROM rated WHERE split = 'valid'
    UNION ALL
    SELECT 'baseline_rule', tip_amount,
           coalesce(zone_tip_rate, (SELECT avg(tip_amount / fare_amount) FROM train)) * fare_amount
    FROM rated WHERE split = 'valid')"""

BASELINE_SCORES = f"""
WITH {_SCORED_CTES}
SELECT model, count(*) AS valid_rows, round(avg(abs(miss)), 4) AS mae, round(sqrt(avg(miss * miss)), 4) AS rmse,
       round(1 - avg(miss * miss) / nullif(var_pop(actual), 0), 4) AS r2
FROM (SELECT *, predicted - actual AS miss FROM scored) GROUP BY model"""

RULE_ERROR_BY_BAND = f"""
WITH {_SCORED_CTES}
SELECT {tip_band("actual")} AS tip_band, count(*) AS trips, {exact_mean("actual", 2)} AS avg_actual,
       {exact_mean("predicted", 2)} AS avg_predicted, {exact_mean("abs(actual - predicted)", 2)} AS mae
FROM scored WHERE model = 'baseline_rule' GROUP BY tip_band"""
