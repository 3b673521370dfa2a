"""Size statistics that operators use to choose partitioning and join strategies."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.session import materialize

MAX_BROADCAST_BYTES = 32 * 2**20

_BYTES_PER_CELL = 16


class GroupSizes(NamedTuple):
    """Total row count, group count, and row count of the largest group."""

    rows: int
    groups: int
    largest: int


def measure_group_sizes(df: DataFrame, *keys: Column | str) -> GroupSizes:
    """Compute group size statistics for ``keys`` in a single pass with partial aggregation."""
    stats = (
        df.groupBy(*keys)
        .count()
        .agg(F.sum("count"), F.count("*"), F.max("count"))
        .first()
    )
    return GroupSizes(*(value or 0 for value in stats))


def broadcast_if_small(
    lookup: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialize a lookup table and add a broadcast hint if its estimated size is at most ``max_bytes``.

    The estimate assumes numeric and string columns. Larger tables use a shuffle join, where adaptive query
    execution handles skewed keys.
    """
    materialized = materialize(lookup)
    string_sizes = [
        F.coalesce(F.octet_length(name), F.lit(0))
        for name, dtype in lookup.dtypes
        if dtype == "string"
    ]
    row_bytes = sum(
        string_sizes, F.lit(_BYTES_PER_CELL * len(lookup.columns)).cast("bigint")
    )
    return (
        F.broadcast(materialized)
        if (materialized.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes
        else materialized
    )
