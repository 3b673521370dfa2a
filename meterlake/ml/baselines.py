"""Mean and heuristic baselines for tip models, implemented as transformers so they are scored like any other model."""

from pyspark.ml import Transformer
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.operators.features import tip_rate
from meterlake.schemas import TARGET

# Customary tip rate, used for zones without a rate when no training data is available.
DEFAULT_TIP_RATE = 0.2


def _sql_double_literal(value: float | None) -> str:
    return (
        "CAST(NULL AS DOUBLE)"
        if value is None
        else f"CAST('{float(value)!r}' AS DOUBLE)"
    )


def _build_sql_predictor(expression: str) -> Transformer:
    return SQLTransformer(
        statement=f"SELECT *, {expression} AS prediction FROM __THIS__"
    )


def build_heuristic_baseline(
    fallback_rate: float | None = DEFAULT_TIP_RATE,
) -> Transformer:
    """Build a baseline that predicts the zone's tip rate times the fare."""
    return _build_sql_predictor(
        f"coalesce(zone_tip_rate, {_sql_double_literal(fallback_rate)}) * fare_amount"
    )


def fit_baselines(train_df: DataFrame) -> dict[str, Transformer]:
    """Fit the mean-tip baseline and the heuristic baseline, which falls back to the mean training tip rate."""
    mean_tip, mean_rate = train_df.agg(F.avg(TARGET), F.avg(tip_rate())).first()
    return {
        "baseline_mean": _build_sql_predictor(_sql_double_literal(mean_tip)),
        "baseline_rule": build_heuristic_baseline(mean_rate),
    }
