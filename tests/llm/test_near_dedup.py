"""Tests for near-duplicate detection against brute force, and for SuperMinHash against a non-vectorized reference."""

import random

import numpy as np
import pytest

from meterlake.llm import jobs, jobs_sql
from meterlake.llm.near_dedup import (
    _draw,
    drop_near_duplicates,
    find_near_duplicates,
    super_minhash,
    word_similarity,
)
from meterlake.llm.support.ragged import RaggedArray
from tests.comparison import assert_same_rows
from tests.llm.builders import (
    assert_matches_corpus_sql,
    brute_force_components,
    documents,
    replace_random_words,
    generate_text,
    split_words,
)


def shingles(text):
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def expected_groups(rows, threshold_pct):
    rows = sorted(set(rows), key=lambda row: (row[0] is None, row[0]))
    shingle_sets = {row: shingles(row[1]) for row in rows}

    def is_similar(left, right):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        return overlap > 0 and 100 * overlap >= threshold_pct * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        )

    roots = brute_force_components(rows, is_similar)
    return [
        (row[0], len(shingle_sets[row]), roots[row][0], roots[row] == row)
        for row in rows
    ]


def expected_minhash_signature(elements, signature_size):
    signature = [2**64] * signature_size
    for element in elements:
        permutation = list(range(signature_size))
        for rank in range(signature_size):
            (swap_index,), (hash_value,) = _draw(
                np.array([element]), rank, signature_size
            )
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            signature[permutation[rank]] = min(
                signature[permutation[rank]], int(hash_value)
            )
    return signature


def test_early_stopping_matches_full_permutation_signatures():
    lengths = np.array([1, 2, 7, 300, 40])
    sets = RaggedArray.of_lengths(
        np.random.default_rng(1).integers(2**64, size=lengths.sum(), dtype=np.uint64),
        lengths,
    )
    assert super_minhash(sets, 24).tolist() == [
        expected_minhash_signature(sets[row], 24) for row in range(len(sets))
    ]


def test_estimates_are_unbiased_with_lower_variance_than_standard_minhash():
    num_pairs, signature_size = 2000, 128
    elements = np.random.default_rng(2).integers(
        2**64, size=(num_pairs, 60), dtype=np.uint64
    )
    left_signatures, right_signatures = (
        super_minhash(
            RaggedArray.of_lengths(subset.ravel(), np.full(num_pairs, 45)),
            signature_size,
        )
        for subset in (elements[:, :45], elements[:, 15:])
    )
    estimates = (left_signatures == right_signatures).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.6 * 0.25 / signature_size


def test_edge_cases_transitive_chains_and_threshold_pairs_match_brute_force(spark):
    base_words = generate_text(1, 24).split()
    long_text = generate_text(2, 60_000)
    chain = [generate_text(3, 200)]
    for step in range(12):
        chain.append(replace_random_words(chain[-1], step, 2))
    texts = [
        *(None, "", " \t\n", None, "one", "ONE", "one two"),
        *("Élan vital", "élan vital", "a b c d e", "A  b\tc\nd\x0be"),
        *(
            " ".join(base_words),
            " ".join(base_words[:21]),
            " ".join(base_words[4:]),
            "ha " * 3000,
            "ha " * 5,
            "ha ha",
        ),
        *(
            long_text,
            replace_random_words(long_text, 1, 100),
            long_text[:200_000] + generate_text(4, 30_000),
            *chain,
        ),
    ]
    rows = [
        *enumerate(reversed(texts), -3),
        (50, chain[0]),
        (50, chain[0]),
        (None, chain[3]),
        (None, generate_text(5, 9)),
    ]
    result_df = find_near_duplicates(
        documents(spark, rows), word_similarity(0.85)
    ).drop("document")
    assert_same_rows(result_df, expected_groups(rows, 85))


def test_splitting_large_buckets_preserves_all_matches(spark):
    """Near duplicates, borderline variants and texts that only share a passage all hash to the same buckets."""
    base_text = generate_text(1, 120)
    passage = generate_text(2, 100)
    rng = random.Random(3)
    variants = [
        replace_random_words(base_text, seed, rng.choice([1, 1, 2, 3, 4]))
        for seed in range(150)
    ]
    overlapping_texts = [
        f"{passage} {generate_text(seed, rng.randrange(5, 30))}"
        for seed in range(100, 200)
    ]
    edited_texts = [
        replace_random_words(text, 1000 + seed, 1)
        for seed, text in enumerate(variants[:40] + overlapping_texts[:20])
    ]
    rows = list(
        enumerate(variants + overlapping_texts + edited_texts + [variants[0]] * 150)
    )
    result_df = find_near_duplicates(
        documents(spark, rows), word_similarity(0.85), block_bytes=6000
    ).drop("document")
    assert_same_rows(result_df, expected_groups(rows, 85))


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    text = generate_text(1, 100)
    docs_df = documents(
        spark,
        [
            (2, text),
            (1, replace_random_words(text, 1, 1)),
            (3, None),
            (4, None),
            (5, "x"),
            (5, "x"),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [1, 3, 4, 5]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, small_dir):
    assert_matches_corpus_sql(
        jobs.near_duplicates(spark, small_dir), jobs_sql.NEAR_DUPLICATES, small_dir
    )
