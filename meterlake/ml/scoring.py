"""Scoring of tables and parsed requests. A model can be any ``pyspark.ml`` transformer."""

from collections.abc import Mapping

from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.numbers import floor_at_zero
from meterlake.operators.metrics import metric_columns
from meterlake.operators.requests import explode_trips
from meterlake.schemas import FEATURES, TARGET

BATCH_DECIMALS = 4
RESPONSE_DECIMALS = {"json": 2, "csv": 4}


def predict(
    model: Transformer, df: DataFrame, output_col: str = "predicted"
) -> DataFrame:
    """Add the model's raw prediction as ``output_col``."""
    return model.transform(df).select(
        *df.columns, F.col("prediction").alias(output_col)
    )


def predict_tip(
    model: Transformer, df: DataFrame, output_col: str = "predicted"
) -> DataFrame:
    """Like :func:`predict`, but floor predictions at zero because tips cannot be negative."""
    return predict(model, df, output_col).withColumn(
        output_col, floor_at_zero(F.col(output_col))
    )


def score_batch(model: Transformer, df: DataFrame) -> DataFrame:
    """Return the ``actual`` and ``predicted`` tip for each row. The target column is hidden from the model."""
    scored_df = predict_tip(model, df.select(F.col(TARGET).alias("actual"), *FEATURES))
    return scored_df.select(
        "actual", F.round("predicted", BATCH_DECIMALS).alias("predicted")
    )


def compare_predictions(scored_df: DataFrame, prediction_cols: list[str]) -> DataFrame:
    """Compute one row of metrics per prediction column in a single pass."""
    metric_structs = [
        F.struct(
            F.lit(name).alias("model"), *metric_columns(F.col(TARGET), F.col(name))
        )
        for name in prediction_cols
    ]
    return (
        scored_df.agg(F.array(*metric_structs).alias("results"))
        .select(F.inline("results"))
        .select("model", F.col("rows_scored").alias("valid_rows"), "mae", "rmse", "r2")
    )


def compare_models(models: Mapping[str, Transformer], df: DataFrame) -> DataFrame:
    """Evaluate each model's raw predictions on the same data and return one row of metrics per model."""
    for name, model in models.items():
        df = predict(model, df, name)
    return compare_predictions(df, list(models))


def score_requests(model: Transformer, requests_df: DataFrame) -> DataFrame:
    """Return each parsed request's trip count ``n`` and ``predicted_tip`` array in trip order, or its ``error``.

    Each group holds the trips of one request, which already fit in a single input row. Requests that are already
    partitioned by request ID are regrouped without a shuffle.
    """
    passthrough_cols = [
        name for name in ("error", "ignored_keys") if name in requests_df.columns
    ]
    trips_df = predict_tip(
        model, explode_trips(requests_df, "request_id", "api", *passthrough_cols)
    )
    rounded_tip = F.coalesce(
        *[
            F.when(F.col("api") == api, F.round("predicted", decimals))
            for api, decimals in RESPONSE_DECIMALS.items()
        ]
    )
    sorted_predictions = F.sort_array(
        F.collect_list(F.struct("trip_no", rounded_tip.alias("tip")))
    )
    is_valid = F.count("trip_no") > 0
    return trips_df.groupBy("request_id", "api").agg(
        F.when(is_valid, F.count("trip_no").cast("int")).alias("n"),
        F.when(is_valid, sorted_predictions["tip"]).alias("predicted_tip"),
        *[F.first(name).alias(name) for name in passthrough_cols],
    )


def json_replies(scored_df: DataFrame, model_card: Mapping) -> DataFrame:
    """Build the JSON API responses: status 200 with model metadata, or 400 with the expected features."""
    is_valid = F.isnull("error")
    model_metadata = F.struct(
        F.lit(model_card["scores"]["boosted"]["mae"]).cast("double").alias("valid_mae"),
        F.lit(model_card["trained_at_utc"]).alias("trained_at"),
    )
    return scored_df.select(
        "request_id",
        F.when(is_valid, 200).otherwise(400).alias("status"),
        "n",
        "predicted_tip",
        "ignored_keys",
        "error",
        F.when(is_valid, model_metadata).alias("model"),
        F.when(~is_valid, F.lit(list(FEATURES))).alias("expected_features"),
    )


def format_csv_responses(scored_df: DataFrame) -> DataFrame:
    """Build the CSV API responses, with one line per trip."""
    lines = F.transform(
        "predicted_tip",
        lambda tip: F.format_string(f"%.{RESPONSE_DECIMALS['csv']}f\n", tip),
    )
    return scored_df.select(
        "request_id",
        F.isnull("error").alias("accepted"),
        "n",
        F.array_join(lines, "").alias("reply"),
        "error",
    )
