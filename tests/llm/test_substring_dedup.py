"""Test substring deduplication against a brute-force count of every sliding window."""

import random
from collections import Counter
from itertools import groupby

import pytest

from meterlake.llm import jobs, jobs_sql
from meterlake.llm.substring_dedup import DIFFERENCE_COVERS, remove_repeated_passages
from tests.comparison import assert_same_rows
from tests.llm.builders import (
    assert_matches_corpus_sql,
    documents,
    generate_text,
    split_words,
)


def expected_results(rows, window):
    def get_ngrams(text):
        words = split_words(text)
        return [
            " ".join(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    counts = Counter(ngram for _, text in rows for ngram in get_ngrams(text))
    for doc_id, text in rows:
        starts = [
            start for start, ngram in enumerate(get_ngrams(text)) if counts[ngram] > 1
        ]
        words, removed_indices = split_words(text), {
            start + offset for start in starts for offset in range(window)
        }
        runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(words)), removed_indices.__contains__
            )
            if is_removed
        ]
        deduped_text = " ".join(
            word for index, word in enumerate(words) if index not in removed_indices
        )
        yield doc_id, deduped_text, len(words), len(removed_indices), [
            (run[0], run[-1] + 1) for run in runs
        ]


def assert_matches_brute_force(spark, rows, window):
    result = remove_repeated_passages(documents(spark, rows), window).collect()
    actual = [(*row[:4], [tuple(span) for span in row.removed]) for row in result]
    assert_same_rows(actual, expected_results(rows, window))


@pytest.mark.parametrize(("period", "cover"), DIFFERENCE_COVERS.items())
def test_difference_cover_generates_all_residues(period, cover):
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_detects_window_length_passages_at_every_alignment_and_ignores_shorter_ones(
    spark,
):
    texts = []
    for i in range(2 * 21 * 21):
        passage = generate_text(i, 34 + i % 2)
        for prefix_length in divmod(i // 2, 21):
            texts.append(
                f"{generate_text(-len(texts) - 10_000, prefix_length)} {passage} {generate_text(len(texts) + 20_000, i % 3)}"
            )
    assert_matches_brute_force(spark, list(enumerate(texts)), 35)


@pytest.mark.parametrize("window", [1, 12, 17, 50])
def test_handles_many_partial_matches(spark, window):
    rng = random.Random(window)
    phrases = [generate_text(seed, rng.randint(1, window)) for seed in range(6)]
    rows = [
        (
            n,
            " ".join(
                rng.choices([*phrases, generate_text(n + 10, 2)], k=rng.randrange(12))
            ),
        )
        for n in range(40)
    ]
    assert_matches_brute_force(spark, rows, window)


def test_handles_edge_case_rows(spark):
    passage = generate_text(1, 40)
    rows = [
        *enumerate(
            [
                None,
                "",
                " \t",
                "ha " * 35,
                "ho " * 36,
                passage.upper(),
                passage.replace(" ", " "),
            ]
        ),
        (10, f"{generate_text(2, 150_000)} {passage}\n"),
        (11, "\r\né " + passage.replace(" ", " \x0c")),
        *[(12, generate_text(3, 50))] * 2,
        (12, generate_text(4, 50)),
        (None, f"{generate_text(5, 50)} {passage}"),
        *[
            (100 + n, f"{generate_text(n + 100, n % 30)} {generate_text(6, 60)}")
            for n in range(300)
        ],
    ]
    assert_matches_brute_force(spark, rows, 35)
    assert_matches_brute_force(spark, [], 35)


def test_job_matches_reference_sql(spark, small_dir):
    assert_matches_corpus_sql(
        jobs.repeated_passages(spark, small_dir), jobs_sql.REPEATED_PASSAGES, small_dir
    )
