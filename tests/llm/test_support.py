"""Test the utilities shared by the corpus operators."""

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from meterlake.llm.support import repeats
from meterlake.llm.support.components import connected_components
from meterlake.llm.support.repeats import _partition_entries, find_duplicate_key_entries
from meterlake.llm.support.scratch import stored
from meterlake.llm.support.texts import (
    CHUNK_VALUES,
    all_window_hashes,
    rebatch_by_bytes,
    window_hashes,
)
from meterlake.session import get_checkpoint_dir
from tests.llm.builders import brute_force_components


def test_rebatching_is_independent_of_input_batch_boundaries():
    rows = pa.record_batch(
        {
            "text": [
                "x" * size for size in random.Random(1).choices([0, 10, 90, 900], k=100)
            ]
        }
    )
    rebatched = [batch.to_pylist() for batch in rebatch_by_bytes([rows], 300)]
    assert [row for batch in rebatched for row in batch] == rows.to_pylist()
    assert [
        batch.to_pylist()
        for batch in rebatch_by_bytes([rows[:0], rows[:7], rows[7:8], rows[8:]], 300)
    ] == rebatched


def test_window_hashes_match_iff_windows_are_equal():
    values = np.random.default_rng(1).integers(3, size=5000, dtype=np.uint64)
    windows = [values[start : start + 6].tobytes() for start in range(4995)]
    hashes = window_hashes(values, np.arange(4995), 6).tolist()
    assert (
        len(set(windows))
        == len(set(hashes))
        == len(set(zip(windows, hashes, strict=True)))
    )


@pytest.mark.parametrize("length", [0, 6, 7, CHUNK_VALUES + 6, 2 * CHUNK_VALUES + 7])
def test_chunked_hashing_matches_unchunked(length):
    values = np.random.default_rng(1).integers(2**64, size=length, dtype=np.uint64)
    assert (
        all_window_hashes(values, 7).tolist()
        == window_hashes(values, np.arange(length - 6), 7).tolist()
    )


def test_connected_components_of_chain_star_and_random_graph_across_tasks(spark):
    rng = random.Random(1)
    edges = [*pairwise(range(150)), *((leaf, 150) for leaf in range(151, 300))]
    edges += [tuple(rng.sample(range(300, 500), 2)) for _ in range(150)]
    edges_df = spark.createDataFrame(
        [*edges, *edges[:9], (7, 7), (999, 999), (None, 1)], "a bigint, b bigint"
    )
    actual = dict(connected_components(edges_df, links_per_task=60).collect())
    pairs = {frozenset(edge) for edge in edges}
    expected = brute_force_components(
        sorted(set().union(*pairs)), lambda *edge: frozenset(edge) in pairs
    )
    assert actual.keys() == expected.keys()
    assert all(
        expected[label] == expected[node] and label == actual[expected[node]]
        for node, label in actual.items()
    )


@pytest.mark.parametrize("distinct", [False, True])
def test_finds_entries_with_duplicate_keys(spark, distinct):
    rng = random.Random(1)
    entries = [(rng.randrange(-900, 900), rng.randrange(2)) for _ in range(2000)] + [
        (5, n) for n in range(1000)
    ]
    entries_df = spark.createDataFrame(
        [(*entry, "") for entry in entries], "key bigint, value bigint, text string"
    )
    duplicates_df = find_duplicate_key_entries(
        entries_df,
        lambda batch: [batch["key"].to_numpy(), batch["value"].to_numpy()],
        ["key", "value"],
        3000,
        distinct,
    )
    collection_type = set if distinct else list
    counts = Counter(key for key, _ in collection_type(entries))
    expected = [
        (key, value) for key, value in collection_type(entries) if counts[key] > 1
    ]
    assert sorted(collection_type(map(tuple, duplicates_df.collect()))) == sorted(
        expected
    )


def test_hot_key_is_distributed_across_all_shards():
    partitions = _partition_entries(
        np.column_stack([np.full(1600, 7), np.arange(1600)]), 16, distinct=False
    )
    assert [len(payload) for payload in partitions["entries"].to_pylist()] == [
        100 * 16
    ] * 16


def test_unique_keys_are_partitioned_without_sorting(monkeypatch):
    keys = np.random.default_rng(1).integers(-(2**63), 2**63, size=10_000)
    entries = np.column_stack([np.append(keys, keys[:50]), np.arange(10_050)])
    sort_sizes, original_by_key = [], repeats._by_key
    monkeypatch.setattr(
        repeats,
        "_by_key",
        lambda *args: sort_sizes.append(len(args[0])) or original_by_key(*args),
    )
    partitioned_entries = [
        (value, key, partition["settled"])
        for partition in _partition_entries(entries, 200, distinct=True).to_pylist()
        for key, value in np.frombuffer(partition["entries"], "<i8")
        .reshape(-1, 2)
        .tolist()
    ]
    assert sorted(partitioned_entries) == [
        (value, key, value % 10_000 < 50) for key, value in entries.tolist()
    ]
    assert sum(sort_sizes) < 1000


def test_stored_writes_to_checkpoint_dir(spark):
    files = stored(spark.range(3)).inputFiles()
    assert files and all(
        get_checkpoint_dir(spark).removeprefix("file:") in file for file in files
    )
