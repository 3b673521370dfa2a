"""Maintain the run table from a stream of status polls."""

from pyspark.sql import DataFrame

from meterlake.operators.runs import current_records
from meterlake.streaming.runner import StreamJob
from meterlake.streaming.tables import UpsertTable


def run_table(polls_df: DataFrame, folder: str) -> StreamJob:
    """Build a stream that upserts each job's latest poll by ``observed_at``, ignoring stale or duplicate polls."""
    table = UpsertTable(
        polls_df.sparkSession,
        f"{folder}/table",
        polls_df.schema,
        ["job_name"],
        version="observed_at",
    )
    return StreamJob(polls_df, table, f"{folder}/checkpoint", per_batch=current_records)
