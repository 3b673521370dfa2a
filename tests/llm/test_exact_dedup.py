"""Tests for block-based exact deduplication, using full-text comparison as the reference."""

from collections import defaultdict
from itertools import product

import pytest

from meterlake.llm import jobs, jobs_sql
from meterlake.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.comparison import assert_same_rows
from tests.llm.builders import (
    assert_matches_corpus_sql,
    documents,
    generate_text,
    split_words,
)


def expected_groups(rows):
    groups = defaultdict(list)
    for row in rows:
        groups["".join(split_words(row[1]))].append(row)
    for members in groups.values():
        canonical_row = min(
            members, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0])
        )
        yield from (
            (row[0], canonical_row[0], len(members), row == canonical_row)
            for row in set(members)
        )


@pytest.mark.parametrize("crowd", [40, 1000])
def test_short_texts_have_no_block_id_collisions_at_any_level(spark, crowd):
    texts = [
        "".join(letters)
        for length in range(8)
        for letters in product("ab", repeat=length)
    ]
    rows = list(
        enumerate(texts + [" ".join(text) for text in texts[::3]] + ["abbab"] * 150)
    )
    result_df = find_exact_duplicates(
        documents(spark, rows), block_bytes=2, crowd=crowd
    ).drop("document")
    assert_same_rows(result_df, expected_groups(rows))


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 60_000)
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "é a",
        "éa ",
        "É a",
        "é a",
        "😀😀",
        long_text,
        f"{long_text}\n",
        f"{long_text}.",
    ]
    rows = [
        *enumerate(texts),
        (20, "twice"),
        (20, "twice"),
        (20, "other"),
        (None, "oth er"),
        (None, "😀😀"),
    ]
    docs_df = documents(spark, rows)
    assert_same_rows(
        find_exact_duplicates(docs_df).drop("document"), expected_groups(rows)
    )


def test_drop_exact_duplicates_keeps_one_full_row_per_group(spark):
    docs_df = documents(
        spark, [(1, "a b"), (2, "a  b"), (3, None), (4, ""), (5, "x"), (5, "x")]
    )
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(deduplicated_df, docs_df.where("doc_id IN (2, 3, 5)").distinct())


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, small_dir):
    assert_matches_corpus_sql(
        jobs.exact_duplicates(spark, small_dir), jobs_sql.EXACT_DUPLICATES, small_dir
    )
