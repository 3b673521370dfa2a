"""Jobs that score and analyze requests captured from the JSON and CSV scoring APIs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.ml.artifacts import load_artifact
from meterlake.ml.baselines import build_heuristic_baseline
from meterlake.ml.scoring import (
    format_csv_responses,
    json_replies,
    predict_tip,
    score_requests,
)
from meterlake.operators.latency import summarize_daily_latency, summarize_latency
from meterlake.operators.profiling import profile_columns
from meterlake.operators.requests import (
    deduplicate_requests,
    parse_csv_requests,
    parse_json_requests,
    valid_trips,
)
from meterlake.plans.flow import TripFlow
from meterlake.schemas import FEATURES
from meterlake.sources.tables import read_table

_PARSERS = {"json": parse_json_requests, "csv": parse_csv_requests}


def _load_parsed_requests(spark: SparkSession, data_dir: str, api: str) -> DataFrame:
    requests = read_table(spark, data_dir, "score_requests").where(F.col("api") == api)
    return _PARSERS[api](deduplicate_requests(requests))


def json_requests_score(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_root: str | None = None,
    model_folder: str | None = None
) -> DataFrame:
    """Validate each JSON request and write a response with the saved model's predictions or a validation error."""
    pipeline = TripFlow(spark, data_dir, lake_root)
    model, model_card = load_artifact(spark, model_folder or pipeline.serving_model())
    responses = json_replies(
        score_requests(model, _load_parsed_requests(spark, data_dir, "json")),
        model_card,
    )
    output_path = pipeline.lake.dataset("outputs/json_replies").publish(
        responses.write.json
    )
    return spark.read.schema(responses.drop("model", "expected_features").schema).json(
        output_path
    )


def csv_requests_score(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_root: str | None = None,
    model_folder: str | None = None
) -> DataFrame:
    """Score each CSV request with the saved model, returning one prediction per line or a validation error."""
    model, _ = load_artifact(
        spark, model_folder or TripFlow(spark, data_dir, lake_root).serving_model()
    )
    return format_csv_responses(
        score_requests(model, _load_parsed_requests(spark, data_dir, "csv"))
    )


def _score_with_rule(parsed_requests: DataFrame) -> DataFrame:
    trips = valid_trips(parsed_requests, "request_id").select(
        "request_id", "trip_no", "fare_amount", "zone_tip_rate"
    )
    return predict_tip(build_heuristic_baseline(), trips, "predicted_tip")


def json_requests_rule_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the trips in valid JSON requests with the heuristic baseline, for comparison with the served model."""
    return _score_with_rule(_load_parsed_requests(spark, data_dir, "json"))


def csv_requests_rule_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the lines in valid CSV requests with the heuristic baseline, for comparison with the served model."""
    return _score_with_rule(_load_parsed_requests(spark, data_dir, "csv"))


def request_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the missing count, min, mean and max of each feature in valid requests, per API."""
    json_df, csv_df = (
        valid_trips(_load_parsed_requests(spark, data_dir, api), "api")
        for api in _PARSERS
    )
    return profile_columns(json_df.union(csv_df), FEATURES, by=["api"]).select(
        "api",
        F.col("column_name").alias("feature"),
        F.col("rows").alias("trips"),
        (F.col("rows") - F.col("present")).alias("missing"),
        "min_value",
        "mean_value",
        "max_value",
    )


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by endpoint, API and rejection reason (null if accepted) to identify faulty clients."""
    json_df, csv_df = (
        _load_parsed_requests(spark, data_dir, api).select(
            "endpoint", "api", "error", "ts"
        )
        for api in _PARSERS
    )
    outcomes = json_df.union(csv_df).groupBy("endpoint", "api", "error")
    return outcomes.agg(
        F.count("*").alias("requests"), F.max("ts").alias("last_seen_at")
    )


def endpoint_latency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median, p95 and maximum latency per endpoint."""
    return summarize_latency(read_table(spark, data_dir, "score_requests"))


def latency_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and p95 latency per endpoint and day."""
    return summarize_daily_latency(read_table(spark, data_dir, "score_requests"))
