"""Account activity reporting from the audit trail of API calls."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.entries import last_value
from meterlake.functions.text import (
    parse_compact_json_members,
    parse_json_members,
    anchor_pattern,
)
from meterlake.operators.ordering import top_n_per_group
from meterlake.periods import Period

UNKNOWN = "?"
TARGET_WIDTH = 70


def mask_ip_address(address: Column) -> Column:
    """Mask the last two segments of any value with exactly three dots, e.g. ``192.0.x.x``."""
    return F.regexp_replace(
        address, anchor_pattern(r"([^.]*\.[^.]*)\.[^.]*\.[^.]*"), "$1.x.x"
    )


def get_latest_calls(
    events: DataFrame, event_names: Sequence[str], period: Period, limit: int = 5
) -> DataFrame:
    """Return the latest ``limit`` distinct calls for each of ``event_names`` within the period."""
    matching_events = events.where(
        period.contains("event_time") & F.col("event_name").isin(*event_names)
    ).distinct()
    return top_n_per_group(
        matching_events,
        ["event_name"],
        [F.desc("event_time"), F.desc("event_id")],
        limit,
    )


def parse_call_details(events: DataFrame) -> DataFrame:
    """Replace the JSON ``detail`` with the actor, masked source address and truncated request parameters."""
    members = F.col("members")
    address = last_value(parse_json_members(F.col("detail")), "sourceIPAddress")
    user_arn = last_value(
        parse_json_members(last_value(members, "userIdentity")), "arn"
    )
    parameters = F.nullif(last_value(members, "requestParameters"), F.lit("null"))
    return events.withColumn(
        "members", parse_compact_json_members(F.col("detail"))
    ).select(
        "event_id",
        "event_name",
        "event_time",
        F.coalesce(F.substring_index(user_arn, "/", -1), F.lit(UNKNOWN)).alias("actor"),
        F.coalesce(mask_ip_address(address), F.lit(UNKNOWN)).alias("source_address"),
        F.coalesce(F.substring(parameters, 1, TARGET_WIDTH), F.lit("{}")).alias(
            "target"
        ),
    )
