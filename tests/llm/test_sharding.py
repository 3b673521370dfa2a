"""Test that balanced label propagation yields evenly sized shards, contiguous slots and a small edge cut."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from meterlake.llm import jobs
from meterlake.llm.sharding import (
    assign_balanced_shards,
    link_equal_texts,
    compute_move_quotas,
    write_shards,
)
from tests.comparison import assert_same_rows
from tests.llm.builders import documents

LINK_SCHEMA = "doc_id bigint, neighbour bigint"


def validate_shard_assignments(rows, num_shards):
    """Assert that shards are balanced and slots are contiguous, then return the doc_id-to-shard mapping."""
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert (
        sum(map(len, slots_by_shard)) == len(rows) == len({row.doc_id for row in rows})
    )
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1
    return {row.doc_id: row.shard for row in rows}


@pytest.mark.parametrize("seed", range(20))
def test_move_quotas_respect_capacity_and_allow_all_swaps(seed):
    rng = random.Random(seed)
    demand = Counter(tuple(rng.sample(range(5), 2)) for _ in range(60))
    spare_capacity = [rng.randrange(seed + 1) for _ in range(5)]
    quotas = Counter(compute_move_quotas(demand, spare_capacity))
    assert all(
        min(count, demand[move[::-1]]) <= quotas[move] <= count
        for move, count in demand.items()
    )
    assert all(
        sum(quotas[other, shard] - quotas[shard, other] for other in range(5))
        <= spare_capacity[shard]
        for shard in range(5)
    )
    assert compute_move_quotas(demand, [60] * 5) == demand


def test_label_propagation_colocates_communities_without_spare_capacity(spark):
    edges = [
        pair
        for start in range(0, 240, 6)
        for pair in combinations(range(start, start + 6), 2)
    ]
    docs_df = documents(spark, [(n, "") for n in range(240)])
    shard_by_id = validate_shard_assignments(
        assign_balanced_shards(
            docs_df, spark.createDataFrame(edges, LINK_SCHEMA), 4
        ).collect(),
        4,
    )
    # Random shard assignment would cut 75% of the edges.
    assert sum(shard_by_id[src] != shard_by_id[dst] for src, dst in edges) < 0.15 * len(
        edges
    )


def test_splits_only_groups_larger_than_a_shard(spark):
    rows = [
        (n, "hot" if n < 200 else f"group {n // 3}" if n < 320 else f"single {n}")
        for n in range(600)
    ]
    docs_df = documents(spark, rows)
    shard_by_id = validate_shard_assignments(
        assign_balanced_shards(docs_df, link_equal_texts(docs_df), 8).collect(), 8
    )
    shard_counts_by_text = defaultdict(Counter)
    for doc_id, text in rows:
        shard_counts_by_text[text][shard_by_id[doc_id]] += 1
    assert max(shard_counts_by_text.pop("hot").values()) > 50
    assert all(len(shard_counts) == 1 for shard_counts in shard_counts_by_text.values())


def test_edge_case_assignments_are_independent_of_row_order_and_partitioning(
    spark, tmp_path
):
    rows = [
        (1, None),
        (2, ""),
        (3, "x" * 2_000_000),
        (3, "again"),
        (None, "a"),
        (None, "a"),
        (5, "a"),
        (6, "b"),
    ]
    edges_df = spark.createDataFrame(
        [(1, 2), (2, 1), (1, 2), (5, 5), (6, 99), (None, 3)], LINK_SCHEMA
    )
    assignments_df = assign_balanced_shards(documents(spark, rows), edges_df, 3)
    shard_by_id = validate_shard_assignments(assignments_df.collect(), 3)
    assert (
        shard_by_id.keys() == {1, 2, 3, None, 5, 6} and shard_by_id[1] == shard_by_id[2]
    )
    assert_same_rows(
        assign_balanced_shards(
            documents(spark, rows[::-1]).repartition(5), edges_df, 3
        ),
        assignments_df,
    )

    write_shards(documents(spark, rows), assignments_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards")).select(
        "doc_id", "text", "shard"
    )
    assert_same_rows(
        written_df, [(doc_id, text, shard_by_id[doc_id]) for doc_id, text in rows]
    )


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    assert (
        assign_balanced_shards(docs_df, link_equal_texts(docs_df), 16).collect() == []
    )


def test_job_reports_document_metadata_and_colocates_duplicates(spark, small_dir):
    rows = jobs.document_shards(spark, small_dir).collect()
    texts = {
        row.doc_id: row.text.encode()
        for row in jobs.read_corpus_table(spark, small_dir, "documents").collect()
    }
    shard_by_id = validate_shard_assignments(rows, 16)
    metadata = {
        row.doc_id: (row.size, row.text_crc32, row.law, row.grown_shard) for row in rows
    }
    assert metadata == {
        doc_id: (len(text) + 1, zlib.crc32(text), "rows", None)
        for doc_id, text in texts.items()
    }
    assert len({(text, shard_by_id[doc_id]) for doc_id, text in texts.items()}) == len(
        set(texts.values())
    )
