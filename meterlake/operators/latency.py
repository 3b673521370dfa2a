"""Request latency statistics for the scoring services."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.operators.profiling import SKETCH_ACCURACY
from meterlake.operators.quantiles import (
    median,
    nearest_rank_quantile,
    rank_distinct_values,
)


def _deduplicate_timed_requests(requests: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate requests that have a latency. Redeliveries are exact duplicates, so bodies are not read."""
    timed_requests = requests.where(
        F.col("latency_ms").isNotNull() & ~F.isnan("latency_ms")
    )
    return timed_requests.select("request_id", "latency_ms", *columns).distinct()


def summarize_latency(requests: DataFrame) -> DataFrame:
    """Return the call count and the exact median, nearest-rank p95 and maximum latency per endpoint."""
    latency = F.col("latency_ms")
    ranks = rank_distinct_values(
        _deduplicate_timed_requests(requests, "endpoint"), ["endpoint"], "latency_ms"
    )
    return ranks.groupBy("endpoint").agg(
        F.sum("copies").alias("calls"),
        median(latency).alias("median_ms"),
        nearest_rank_quantile(latency, 0.95).alias("p95_ms"),
        F.max(latency).alias("max_ms"),
    )


def summarize_daily_latency(requests: DataFrame) -> DataFrame:
    """Summarize latency per endpoint and day, approximating the median and p95 with one mergeable sketch."""
    percentiles = F.percentile_approx("latency_ms", [0.5, 0.95], SKETCH_ACCURACY)
    calls = _deduplicate_timed_requests(requests, "endpoint", "ts")
    return calls.groupBy("endpoint", F.col("ts").cast("date").alias("call_date")).agg(
        F.count("*").alias("calls"),
        percentiles[0].alias("median_ms"),
        percentiles[1].alias("p95_ms"),
        F.max("latency_ms").alias("max_ms"),
    )
