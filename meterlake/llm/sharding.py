"""Sharding by balanced label propagation (Ugander and Backstrom), using only DataFrame operations.

Linked documents are initially assigned to shards round-robin. In each sweep, a join finds the shards of each
document's neighbours, and a move is proposed to the shard that holds most of them. Quotas per shard pair accept
as many moves as capacity allows, in priority order. Unlinked documents then fill the remaining capacity. Only
counts per shard pair are collected to the driver.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import accumulate, groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.support.documents import digest, text_or_empty
from meterlake.llm.support.scratch import stored
from meterlake.operators.ordering import with_row_number

Moves = Mapping[tuple[int, int], int]


def link_equal_texts(documents: DataFrame) -> DataFrame:
    """Link each duplicate's ``doc_id`` to a ``neighbour``: the smallest id with the same text. Null text is empty."""
    digests = stored(
        documents.select("doc_id", digest(text_or_empty()).alias("digest"))
    )
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("neighbour"), F.count("*").alias("copies")
    )
    return digests.join(stored(groups.where("copies > 1")), "digest").select(
        "doc_id", "neighbour"
    )


def _balanced_shard_sizes(total: int, num_shards: int) -> list[int]:
    return [
        total // num_shards + (shard < total % num_shards)
        for shard in range(num_shards)
    ]


def _remaining_capacity(free_capacity: Sequence[int], moves: Moves) -> list[int]:
    remaining = list(free_capacity)
    for (source, target), count in moves.items():
        remaining[source] += count
        remaining[target] -= count
    return remaining


def compute_move_quotas(
    requested_moves: Moves, free_capacity: Sequence[int]
) -> Counter[tuple[int, int]]:
    """Reduce the requested moves per (source, target) pair until no shard exceeds its capacity.

    Moves in opposite directions cancel out, so they are always accepted.
    """
    quotas = Counter(requested_moves)
    while min(remaining := _remaining_capacity(free_capacity, quotas)) < 0:
        target = remaining.index(min(remaining))
        excess = -remaining[target]
        for source in sorted(
            range(len(free_capacity)), key=lambda shard: -remaining[shard]
        ):
            rejected = min(
                excess, max(quotas[source, target] - quotas[target, source], 0)
            )
            quotas[source, target] -= rejected
            excess -= rejected
    return +quotas


def _build_edges(links: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Return deduplicated edges in both directions, excluding self-loops and unknown ids."""
    links = links.select(
        *(F.col(name).cast("bigint") for name in ("doc_id", "neighbour"))
    ).where("doc_id != neighbour")
    valid_links = links.join(doc_ids, "doc_id", "left_semi").join(
        doc_ids.toDF("neighbour"), "neighbour", "left_semi"
    )
    reverse_edge = F.struct(
        F.col("neighbour").alias("doc_id"), F.col("doc_id").alias("neighbour")
    )
    return valid_links.select(
        F.inline(F.array(F.struct("doc_id", "neighbour"), reverse_edge))
    ).distinct()


def _propose_moves(edges: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return documents with more neighbours on a ``target`` shard than on their own, with the difference as ``gain``.

    ``tier`` increases with the degree of those neighbours, so that small groups can be co-located first.
    """
    neighbours = assignments.select("doc_id", "shard", F.floor(F.log2("degree"))).toDF(
        "neighbour", "target", "tier"
    )
    votes = edges.join(neighbours, "neighbour").groupBy("doc_id", "target")
    votes = votes.agg(F.count("*").alias("votes"), F.min("tier").alias("tier"))
    vote_summary = votes.join(assignments, "doc_id").groupBy(
        "doc_id", "shard", "degree"
    )
    vote_summary = vote_summary.agg(
        F.max(
            F.struct(
                "votes", F.xxhash64("doc_id", "target").alias("lot"), "target", "tier"
            )
        ).alias("best"),
        F.max(
            F.when(F.col("target") == F.col("shard"), F.col("votes")).otherwise(0)
        ).alias("at_home"),
    )
    gain = (F.col("best.votes") - F.col("at_home")).alias("gain")
    return vote_summary.select(
        "doc_id", "shard", "degree", "best.target", "best.tier", gain
    ).where("gain > 0")


def _drop_conflicting_moves(
    moves: DataFrame, edges: DataFrame, sweep: int
) -> DataFrame:
    """Drop moves whose gain depends on neighbours that move first, so that neighbours do not swap indefinitely.

    Low-degree documents take priority in even sweeps, and high-degree documents in odd sweeps.
    """
    priority = F.struct(
        F.col("degree") * (-1) ** sweep, F.xxhash64("doc_id", F.lit(sweep))
    ).alias("turn")
    neighbour_moves = moves.select("doc_id", "shard", priority).toDF(
        "neighbour", "target", "their_turn"
    )
    move_pairs = (
        moves.select("doc_id", "target", priority)
        .join(edges, "doc_id")
        .join(neighbour_moves, ["neighbour", "target"])
    )
    conflicts = move_pairs.where("their_turn < turn").groupBy("doc_id").count()
    return (
        moves.join(conflicts, "doc_id", "left")
        .where(F.col("gain") > F.coalesce("count", F.lit(0)))
        .drop("count")
    )


def _apply_move_quotas(
    moves: DataFrame, free_capacity: Sequence[int]
) -> tuple[DataFrame, Moves]:
    """Return the moves that fit within capacity, prioritised by tier then gain, and their count per shard pair."""
    move_counts = sorted(moves.groupBy("tier", "shard", "target").count().collect())
    quotas, pending = Counter(), Counter()
    for _, tier_rows in groupby(move_counts, lambda row: row.tier):
        pending += {(source, target): count for _, source, target, count in tier_rows}
        accepted = compute_move_quotas(
            pending, _remaining_capacity(free_capacity, quotas)
        )
        quotas, pending = quotas + accepted, pending - accepted
    if quotas and pending:
        quota_matrix = F.lit(
            [
                [quotas[source, target] for target in range(len(free_capacity))]
                for source in range(len(free_capacity))
            ]
        )
        ranked = with_row_number(
            moves,
            ["shard", "target"],
            ["tier", F.col("gain").desc(), "doc_id"],
            "place",
        )
        moves = ranked.where(
            F.col("place") <= quota_matrix[F.col("shard")][F.col("target")]
        )
    return moves.where(F.lit(bool(quotas))).select("doc_id", "target"), quotas


def _propagate_labels(
    edges: DataFrame, capacity: Sequence[int], max_sweeps: int
) -> tuple[DataFrame, list[int]]:
    """Return shard assignments for the linked documents, and the remaining capacity of each shard."""
    num_shards = len(capacity)
    degrees = stored(edges.groupBy("doc_id").agg(F.count("*").alias("degree")))
    ranked = with_row_number(
        degrees, [], [F.col("degree").desc(), F.xxhash64("doc_id")], "place"
    )
    assignments = stored(
        ranked.select(
            "doc_id",
            "degree",
            ((F.col("place") - 1) % num_shards).cast("int").alias("shard"),
        )
    )
    free_capacity = [
        limit - used
        for limit, used in zip(
            capacity, _balanced_shard_sizes(degrees.count(), num_shards), strict=True
        )
    ]
    idle_sweeps = 0
    for sweep in range(max_sweeps):
        if (
            idle_sweeps == 2
            or (proposals := stored(_propose_moves(edges, assignments))).isEmpty()
        ):
            break
        moves, quotas = _apply_move_quotas(
            stored(_drop_conflicting_moves(proposals, edges, sweep)), free_capacity
        )
        idle_sweeps = 0 if quotas else idle_sweeps + 1
        if quotas:
            updated = assignments.join(moves, "doc_id", "left").withColumn(
                "shard", F.coalesce("target", "shard")
            )
            assignments = stored(updated.drop("target"))
            free_capacity = _remaining_capacity(free_capacity, quotas)
    return assignments.select("doc_id", "shard"), free_capacity


def assign_balanced_shards(
    documents: DataFrame, links: DataFrame, shards: int, max_sweeps: int = 10
) -> DataFrame:
    """Assign each ``doc_id`` a ``shard`` and a ``slot`` in it, co-locating linked documents where capacity allows.

    ``links`` holds undirected (``doc_id``, ``neighbour``) pairs; duplicate links, self-loops and links to unknown
    or null ids are ignored. Shard sizes differ by at most one, so a group larger than a shard is split. Slots are
    numbered consecutively from 0 in id order. Rows that share an id, including null, count as one document and
    produce one row. Ties are broken by id hashes, so the result is deterministic. Empty input returns no rows.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    doc_ids = stored(documents.select(F.col("doc_id").cast("bigint")).distinct())
    linked, free_capacity = _propagate_labels(
        stored(_build_edges(links, doc_ids)),
        _balanced_shard_sizes(doc_ids.count(), shards),
        max_sweeps,
    )
    unlinked = with_row_number(
        doc_ids.join(linked, "doc_id", "left_anti"),
        [],
        [F.xxhash64("doc_id"), "doc_id"],
        "place",
    )
    shard_index = F.size(
        F.filter(
            F.lit(list(accumulate(free_capacity))), lambda end: end < F.col("place")
        )
    )
    assignments = linked.unionByName(
        stored(unlinked.select("doc_id", shard_index.alias("shard")))
    )
    return with_row_number(assignments, ["shard"], ["doc_id"], "slot").withColumn(
        "slot", F.col("slot") - 1
    )


def write_shards(documents: DataFrame, assignments: DataFrame, path: str) -> None:
    """Write the documents to a new Parquet dataset, partitioned by shard and sorted by slot.

    The ``shard`` and ``slot`` columns of ``assignments`` replace input columns with the same names.
    """
    input_df = documents.drop("shard", "slot").alias("rows")
    join_condition = F.col("rows.doc_id").eqNullSafe(F.col("placement.doc_id"))
    assigned_df = input_df.join(assignments.alias("placement"), join_condition).select(
        "rows.*", "shard", "slot"
    )
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
