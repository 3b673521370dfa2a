"""Process a stream of scoring requests."""

from pyspark.ml import Transformer
from pyspark.sql import DataFrame

from meterlake.ml.scoring import score_requests
from meterlake.operators.requests import deduplicate_requests, parse_requests
from meterlake.streaming.runner import StreamJob
from meterlake.streaming.tables import AppendTable

_RESPONSE_SCHEMA = "request_id bigint, api string, n int, predicted_tip array<double>, ignored_keys array<string>, error string"


def build_request_scoring_job(
    requests_df: DataFrame, model: Transformer, folder: str
) -> StreamJob:
    """Build a job that appends one response per request, using the same operators as batch scoring.

    Processed request IDs are kept in state, so redeliveries are deduplicated however late they arrive.
    """
    return StreamJob(
        deduplicate_requests(
            requests_df.select("request_id", "api", "content_type", "is_base64", "body")
        ),
        AppendTable(requests_df.sparkSession, f"{folder}/table", _RESPONSE_SCHEMA),
        f"{folder}/checkpoint",
        per_batch=lambda batch_df: score_requests(model, parse_requests(batch_df)),
        reuses_batch=True,
    )
