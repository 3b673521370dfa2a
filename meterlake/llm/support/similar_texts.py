"""Cluster near-duplicate texts: LSH banding finds candidates, exact Jaccard verifies them, union-find clusters them.

Candidate pairs are never materialized. Each bucket with two or more distinct texts uses its best-connected member
as its *pivot*, and all buckets with the same pivot form a candidate *group*. A group is sent to a single task as a
*block*, where its members are compared only until they are connected. Exact duplicates are treated as one text.

A group too large for one block is split, with the pivot replicated to every block. Any members left outside the
group's largest component (*outliers*) are then compared with the whole group, block by block, so splitting loses no
connections.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.llm.support.batches import limit_arrow_batch_size
from meterlake.llm.support.components import connected_components
from meterlake.llm.support.documents import digest
from meterlake.llm.support.ragged import RaggedArray
from meterlake.llm.support.repeats import find_duplicate_key_entries
from meterlake.llm.support.scratch import stored
from meterlake.llm.support.shingles import SetLinker, Similarity
from meterlake.llm.support.texts import rebatch_by_bytes

BLOCK_BYTES = 2**20

# Minimum weight of a text in bytes, which also caps the number of members per block.
_MIN_WEIGHT = 1024
# Compute signatures and compare texts in batches small enough to fit in the CPU cache.
_SIGNATURE_BATCH_BYTES = 2**19
_COMPARISON_BATCH_BYTES = 2**17


def _find_shared_buckets(
    texts: DataFrame, text_count: int, similarity: Similarity
) -> DataFrame:
    """Return the members of each ``bucket`` with multiple distinct texts, identified by ``tag`` (the text hash)."""

    def compute_band_entries(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        keys = [
            similarity.band_keys(chunk["text"]).ravel()
            for chunk in rebatch_by_bytes([batch], _SIGNATURE_BATCH_BYTES)
        ]
        return np.concatenate(keys), np.repeat(
            batch["tag"].to_numpy(), similarity.bands
        )

    hashed_texts = texts.select(F.xxhash64("text").alias("tag"), "text")
    entry_count = text_count * similarity.bands
    return find_duplicate_key_entries(
        hashed_texts,
        compute_band_entries,
        ["bucket", "tag"],
        entry_count,
        distinct=True,
    ).distinct()


def _build_candidate_groups(
    texts: DataFrame, text_count: int, similarity: Similarity
) -> DataFrame:
    """Return one row per ``pivot`` and distinct text in its candidate group."""
    buckets = stored(_find_shared_buckets(texts, text_count, similarity))
    sized_buckets = buckets.join(stored(buckets.groupBy("bucket").count()), "bucket")
    connectivity = F.struct(
        F.sum("count").over(Window.partitionBy("tag")), "tag"
    ).alias("standing")
    pivots = (
        sized_buckets.select("bucket", connectivity)
        .groupBy("bucket")
        .agg(F.max("standing")["tag"].alias("pivot"))
    )
    # Use a sort-merge join: the groups grow with the corpus, so they must not be broadcast.
    groups = stored(
        buckets.join(stored(pivots), "bucket").select("pivot", "tag").distinct()
    ).hint("merge")
    candidate_texts = texts.join(
        groups, F.xxhash64("text") == F.col("tag"), "left_semi"
    ).distinct()
    candidates = candidate_texts.select(
        F.xxhash64("text").alias("tag"),
        digest("text").alias("node"),
        F.greatest(F.octet_length("text"), F.lit(_MIN_WEIGHT)).alias("weight"),
        F.make_valid_utf8("text").alias("text"),
    )
    return groups.join(candidates, "tag")


def _verify_candidates(
    members: DataFrame, block_keys: list[str], similarity: Similarity
) -> DataFrame:
    """Return edges within each block from ``probe`` members to similar members of a different ``component``."""

    def verify_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, _COMPARISON_BATCH_BYTES, by="weight"):
            is_not_probe, _, nodes, components, texts = (
                batch["members"].flatten().flatten()
            )
            blocks = RaggedArray.of_lengths(
                np.arange(len(nodes)), batch["members"].value_lengths().to_numpy()
            )
            probe_counts = blocks.holding(
                ~is_not_probe.to_numpy(zero_copy_only=False)
            ).sums()
            component_ids = blocks.holding(
                components.dictionary_encode().indices.to_numpy()
            )
            linker = SetLinker(similarity.shingling.sets(texts), similarity.ratio)
            block_edges = (
                linker.spanning_links(blocks[i], probe_counts[i], component_ids[i])
                for i in range(len(blocks))
            )
            src_indices, dst_indices = (
                np.array(list(chain.from_iterable(block_edges)), np.int64)
                .reshape(-1, 2)
                .T
            )
            yield pa.record_batch(
                {"one": nodes.take(src_indices), "other": nodes.take(dst_indices)}
            )

    # Sorting by this struct puts the probes first, with the pivot first among them.
    member = F.struct(
        ~F.col("probe"), F.col("tag") != F.col("pivot"), "node", "component", "text"
    )
    # Repartition explicitly: after a join on pivot, Spark would keep all blocks of a group in one partition.
    blocks = members.repartition(*block_keys).groupBy(*block_keys)
    blocks = blocks.agg(
        F.sort_array(F.collect_list(member)).alias("members"),
        F.sum("weight").alias("weight"),
    )
    return blocks.select("members", "weight").mapInArrow(
        verify_blocks, "one binary, other binary"
    )


def _block_count(weight: Column, block_bytes: int) -> Column:
    """Return an aggregate for the block count by total ``weight``, capped at one block per two members."""
    return F.least(F.ceil(F.sum(weight) / block_bytes), F.ceil(F.count(weight) / 2))


def _assigned_block(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), block_count_col)


def _all_blocks(block_count_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(block_count_col) - 1)


def _find_unmatchable_members(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Return members that share too few shingles with the rest of their group to reach the similarity threshold.

    This prunes groups formed only by a common passage without comparing their members.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            hashes = similarity.shingling.distinct_hashes(batch["text"])
            exploded = (
                batch.drop_columns("text")
                .append_column("size", pa.array(hashes.lengths))
                .take(hashes.owners())
            )
            yield exploded.append_column(
                "shingle", pa.array(hashes.values.view(np.int64))
            )

    member_shingles = members.select("pivot", "member", "text").mapInArrow(
        explode_shingles, "pivot bigint, member bigint, size bigint, shingle bigint"
    )
    shingle_frequencies = member_shingles.groupBy("pivot", "shingle").agg(
        F.count("*").alias("holders"),
        F.first("member").alias("member"),
        F.first("size").alias("size"),
    )
    unshared_counts = (
        shingle_frequencies.where("holders = 1")
        .groupBy("pivot", "member", "size")
        .count()
    )
    numerator, denominator = similarity.ratio.as_integer_ratio()
    return unshared_counts.where(
        (F.col("size") - F.col("count")) * denominator < F.col("size") * numerator
    )


def _build_block_pairs(
    members: DataFrame, components: DataFrame, similarity: Similarity, block_bytes: int
) -> DataFrame | None:
    """Pair each outlier block with every member block of its split group, or return None if there are no outliers."""
    members = members.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    component_sizes = members.groupBy("pivot", "component").count().groupBy("pivot")
    largest_components = component_sizes.agg(
        F.max(F.struct("count", "component"))["component"].alias("main"),
        F.count("*").alias("classes"),
    )
    if (
        disconnected_groups := stored(largest_components.where("classes > 1"))
    ).isEmpty():
        return None
    members = stored(
        members.join(disconnected_groups, "pivot").withColumn(
            "member", F.xxhash64("node")
        )
    )
    members = members.join(
        stored(_find_unmatchable_members(members, similarity)),
        ["pivot", "member"],
        "left_anti",
    )
    is_outlier = F.col("component") != F.col("main")
    block_counts = members.groupBy("pivot").agg(
        _block_count(F.when(is_outlier, F.col("weight")), block_bytes).alias("rows"),
        _block_count(F.col("weight"), block_bytes).alias("columns"),
    )
    if (block_counts := stored(block_counts.where(F.col("rows") > 0))).isEmpty():
        return None
    members = members.join(block_counts, "pivot")
    probes = members.where(is_outlier).withColumns(
        {"row": _assigned_block("rows"), "column": F.explode(_all_blocks("columns"))}
    )
    targets = members.withColumns(
        {"column": _assigned_block("columns"), "row": F.explode(_all_blocks("rows"))}
    )
    return probes.withColumn("probe", F.lit(True)).unionByName(
        targets.withColumn("probe", F.lit(False))
    )


def cluster_similar_texts(
    texts: DataFrame,
    similarity: Similarity,
    block_bytes: int = BLOCK_BYTES,
    text_count: int | None = None,
) -> DataFrame:
    """Return the ``component`` of each text linked to a different text, keyed by ``node`` (the text digest).

    ``texts`` has a single ``text`` column, and every text must have at least one shingle. Pass ``text_count`` if
    it is known to avoid an extra scan.
    """
    limit_arrow_batch_size(texts.sparkSession)
    members = stored(
        _build_candidate_groups(
            texts, texts.count() if text_count is None else text_count, similarity
        )
    )
    split_groups = members.groupBy("pivot").agg(
        _block_count(F.col("weight"), block_bytes).alias("blocks")
    )
    split_groups = stored(split_groups.where("blocks > 1"))
    block_ids = F.when(F.col("tag") == F.col("pivot"), _all_blocks("blocks")).otherwise(
        F.array(_assigned_block("blocks"))
    )
    block_members = members.join(split_groups, "pivot", "left").fillna({"blocks": 1})
    block_members = block_members.withColumns(
        {
            "block": F.explode(block_ids),
            "probe": F.lit(True),
            "component": F.col("node"),
        }
    )
    components = connected_components(
        _verify_candidates(block_members, ["pivot", "block"], similarity)
    )
    if split_groups.isEmpty():
        return components
    block_pairs = _build_block_pairs(
        members.join(split_groups, "pivot", "left_semi"),
        components,
        similarity,
        block_bytes,
    )
    if (
        block_pairs is None
        or (
            cross_block_edges := stored(
                _verify_candidates(block_pairs, ["pivot", "row", "column"], similarity)
            )
        ).isEmpty()
    ):
        return components
    return connected_components(components.union(cross_block_edges))
