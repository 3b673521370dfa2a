"""Tests for fuzzy line deduplication against a brute-force reference."""

import random
import string

import numpy as np
import pyarrow as pa
import pytest

from meterlake.llm import jobs
from meterlake.llm.line_dedup import character_similarity, minhash, remove_similar_lines
from meterlake.llm.support.documents import WHITESPACE
from meterlake.llm.support.ragged import RaggedArray
from tests.comparison import assert_same_rows
from tests.llm.builders import (
    brute_force_components,
    documents,
    replace_random_words,
    generate_text,
)


def shingles(line):
    line = line.strip(WHITESPACE).lower()
    return {line[start : start + 7] for start in range(max(len(line) - 6, bool(line)))}


def expected_texts(rows):
    sorted_rows = sorted(set(rows), key=lambda row: (row[0] is None, row[0]))
    lines = {row: row[1].split("\n") if row[1] else [] for row in sorted_rows}
    shingle_sets = {
        (row, line_no): shingles(line)
        for row in sorted_rows
        for line_no, line in enumerate(lines[row])
    }

    def is_similar(left, right):
        small, large = sorted([shingle_sets[left], shingle_sets[right]], key=len)
        return 5 * len(small) >= 4 * len(large) > 0 and 9 * len(small & large) >= 4 * (
            len(small) + len(large)
        )

    roots = brute_force_components(list(shingle_sets), is_similar)
    for row in rows:
        removed_line_nos = [
            line_no
            for line_no in range(len(lines[row]))
            if roots[row, line_no] != (row, line_no)
        ]
        retained_lines = [
            line
            for line_no, line in enumerate(lines[row])
            if line_no not in removed_line_nos
        ]
        yield row[0], "\n".join(retained_lines), len(lines[row]), len(
            removed_line_nos
        ), removed_line_nos


@pytest.mark.parametrize("union", [5, 50, 1000])
def test_minhash_collision_rate_matches_jaccard_similarity(union):
    num_pairs, exclusive_size = 1000, union // 5
    elements = np.random.default_rng(1).integers(
        2**64, size=(num_pairs, union), dtype=np.uint64
    )
    left_signatures, right_signatures = (
        minhash(
            RaggedArray.of_lengths(
                subset.ravel(), np.full(num_pairs, 4 * exclusive_size)
            ),
            80,
        )
        for subset in (elements[:, exclusive_size:], elements[:, :-exclusive_size])
    )
    assert (left_signatures == right_signatures).mean() == pytest.approx(0.6, abs=0.01)


@pytest.mark.parametrize("union", [20, 100, 500])
def test_lsh_banding_finds_pairs_at_similarity_threshold(union):
    rng = random.Random(1)
    similarity = character_similarity()
    lines = [
        "".join(rng.choices(string.ascii_lowercase, k=union + 6)) for _ in range(3000)
    ]
    shortened_lines = [line[union // 5 :] for line in lines]
    band_matches = similarity.band_keys(pa.array(lines)) == similarity.band_keys(
        pa.array(shortened_lines)
    )
    assert band_matches.any(axis=1).mean() > 0.99


@pytest.mark.parametrize("letters", [2, 200, 400, 5000])
def test_shingle_encoding_preserves_overlap_for_any_alphabet_size(letters):
    # Synthetic data: a random string and overlapping substrings of it.
    rng = random.Random(letters)
    text = "".join(chr(0x4E00 + rng.randrange(letters)) for _ in range(4000))
    lines = [
        text,
        "",
        text[:3],
        text[:7] * 9,
        *(text[rng.randrange(900) :][: rng.randrange(400)] for _ in range(40)),
    ]
    shingle_ids = character_similarity().shingling.sets(pa.array(lines))
    actual = [set(shingle_ids[row].tolist()) for row in range(len(lines))]
    expected = list(map(shingles, lines))
    assert shingle_ids.lengths.tolist() == list(map(len, expected))
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_edge_case_rows_match_brute_force(spark):
    line = generate_text(1, 40)
    long_line = generate_text(2, 40_000)
    rows = [
        (5, f"{line}\n\n{replace_random_words(line, 1, 1)}\n \n\nok\n"),
        (3, f"{generate_text(3, 9)}\r\n  {line.upper()}\r\nOK"),
        (4, None),
        (6, ""),
        (7, "\n"),
        (
            8,
            f"{long_line}\nÉté 😀\n{replace_random_words(long_line, 2, 50)}\nété 😀\nok.",
        ),
        (9, f"{generate_text(4, 20)}\nok"),
        (9, f"{generate_text(4, 20)}\nok"),
        (None, f"{generate_text(3, 9)}\n{generate_text(5, 9)}"),
        (10, "\n".join(["again and again"] * 200)),
    ]
    assert_same_rows(remove_similar_lines(documents(spark, rows)), expected_texts(rows))


def test_frequent_line_variants_match_brute_force(spark):
    base_line = generate_text(1, 30)
    rows = [
        (
            seed,
            f"{generate_text(seed + 10, 12)}\n{replace_random_words(base_line, seed, seed % 4)}",
        )
        for seed in range(200)
    ]
    similarity = character_similarity(miss=1e-6)
    assert_same_rows(
        remove_similar_lines(documents(spark, rows), similarity, block_bytes=8000),
        expected_texts(rows),
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_similar_lines(documents(spark, [])).collect() == []


def test_job_matches_brute_force(spark, small_dir):
    rows = [
        (row.doc_id, row.text)
        for row in jobs.read_corpus_table(spark, small_dir, "documents").collect()
    ]
    assert_same_rows(jobs.fuzzy_lines(spark, small_dir), expected_texts(rows))
