"""Seeded randomness that depends on the rows alone, not on their order, partitions or task retries."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.operators.sizing import broadcast_if_small
from meterlake.session import materialize

SAMPLE_KEY = "_draw"

_DUPLICATES_PER_CHUNK = 65_536


def _hash_inputs(rows: DataFrame) -> list[Column | str]:
    """What to hash of a row. The hash passes over nulls, so their places are hashed too."""
    return [*rows.columns, *map(F.isnull, rows.columns)]


def with_sample_key(rows: DataFrame, seed: int) -> DataFrame:
    """Add a ``DRAW`` that is uniform in [0, 1). Equal rows are separate rows and get separate draws.

    Copies are counted and then dealt out again with a serial number, which is hashed along with the row.
    Rows with very many copies are dealt out in bundles across tasks; all others stay where they are.
    """
    counted = rows.groupBy(*rows.columns).agg(F.count("*").alias("_copies"))
    bundle_starts = F.sequence(
        F.lit(_DUPLICATES_PER_CHUNK + 1), F.col("_copies"), F.lit(_DUPLICATES_PER_CHUNK)
    )
    further_bundles = (
        counted.where(F.col("_copies") > _DUPLICATES_PER_CHUNK)
        .withColumn("_first", F.explode(bundle_starts))
        .repartition(
            rows.sparkSession.sparkContext.defaultParallelism, "_first", *rows.columns
        )
    )
    bundles = counted.withColumn("_first", F.lit(1).cast("bigint")).union(
        further_bundles
    )
    serials = F.sequence(
        F.col("_first"),
        F.least(F.col("_first") + _DUPLICATES_PER_CHUNK - 1, F.col("_copies")),
    )
    hashed = F.xxhash64(F.lit(seed), "_serial", *_hash_inputs(rows))
    draw = F.shiftrightunsigned(hashed, 11) / float(2**53)
    return bundles.withColumn("_serial", F.explode(serials)).select(
        *rows.columns, draw.alias(SAMPLE_KEY)
    )


def _take_smallest_sample_keys(
    rows: DataFrame, total: int, size: int, seed: int
) -> DataFrame:
    """The ``size`` rows with the smallest draws.

    Draws well below ``size / total`` are taken unsorted, and only a narrow band around it is ranked (Meng,
    "Scalable Simple Random Sampling", 2013).
    """
    margin = 5 * math.sqrt(size) + 10
    while True:
        candidates = materialize(
            with_sample_key(rows, seed).where(
                F.col(SAMPLE_KEY) < (size + margin) / total
            )
        )
        certain = F.col(SAMPLE_KEY) < (size - margin) / total
        taken, available = candidates.agg(F.count_if(certain), F.count("*")).first()
        if taken <= size <= available:
            rest = (
                candidates.where(~certain)
                .orderBy(SAMPLE_KEY, *rows.columns)
                .limit(size - taken)
            )
            return candidates.where(certain).union(rest).drop(SAMPLE_KEY)
        margin *= 2


def sample_exact(rows: DataFrame, size: int, seed: int = 42) -> DataFrame:
    """Exactly ``size`` rows drawn uniformly without replacement, or all rows if there are no more.

    The draw is made among 128-bit hashes of the rows, and only the winners are fetched in full.
    """
    total = rows.count()
    if total <= size:
        return rows
    halves = {
        name: F.xxhash64(F.lit(name), *_hash_inputs(rows)) for name in ("_high", "_low")
    }
    hashed = rows.withColumns(halves)
    key = list(halves)
    winners = broadcast_if_small(
        _take_smallest_sample_keys(hashed.select(*key), total, size, seed)
    )
    fetched = hashed.join(winners, key, "left_semi").dropDuplicates(key)
    return materialize(fetched.join(winners, key).select(*rows.columns))
