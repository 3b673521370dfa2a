"""Test that packing round-trips token IDs and that the subset-sum solver matches brute force."""

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from meterlake.llm import jobs
from meterlake.llm.packing import (
    assemble_sequences,
    pack_sequences,
    solve_subset_sum,
    pack_documents,
)
from meterlake.llm.tokenizing import TextEncoder
from tests.llm.builders import documents, generate_text

EDGE_CASE_TEXTS = [
    "",
    " \n",
    "It's  ΟΔΟΣ\tİ e ́ a b\x1cc 😀\x0b12,5",
    "x <|endoftext|>y<| endoftext|>",
    "'s 't\r\n",
]


def encode_with_eos(text):
    return [
        *Tokenizer.from_file(jobs.default_tokenizer_path())
        .encode(text or "", add_special_tokens=False)
        .ids,
        2,
    ]


def group_rows(rows, key_col, offset_col):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[offset_col]):
        groups[row[key_col]].append(row)
    for group in groups.values():
        assert [row[offset_col] for row in group] == [
            0,
            *accumulate(row.length for row in group[:-1]),
        ]
    return groups


@pytest.mark.parametrize("seed", range(25))
def test_subset_sum_matches_brute_force(seed):
    rng = random.Random(seed)
    length_counts = {
        length: rng.randint(1, 3) for length in rng.sample(range(5, 60), 4)
    }
    capacity = rng.randrange(150)
    candidates = product(
        *(
            range(0, length * count + 1, length)
            for length, count in length_counts.items()
        )
    )
    selected = solve_subset_sum(length_counts.items(), capacity)
    assert selected <= Counter(length_counts)
    assert sum(selected.elements()) == max(
        total for total in map(sum, candidates) if total <= capacity
    )


def test_finds_optimal_packing_missed_by_first_fit_decreasing():
    sequences = pack_sequences([5, 4, 3, 3, 3, 2], capacity=10, max_slack=10)
    assert [
        sorted(segment.length for segment in sequence) for sequence in sequences
    ] == [[2, 3, 5], [3, 3, 4]]


def test_splits_segments_only_when_max_slack_is_exceeded():
    assert [
        len(sequence)
        for sequence in pack_sequences([60] * 10, capacity=100, max_slack=100)
    ] == [1] * 10
    assert len(list(pack_sequences([60] * 10, capacity=100, max_slack=0))) == 6


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_reference_tokenizer(name, by_word):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    encoder = TextEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    assert encoder.by_word == by_word
    for texts in (EDGE_CASE_TEXTS, [generate_text(1, 300, 50), *EDGE_CASE_TEXTS], [""]):
        ids = encoder.encode(pa.array(texts)).to_lists().to_pylist()
        assert ids == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]


def test_packing_round_trips_token_ids_for_edge_case_rows(spark):
    texts = [
        None,
        *EDGE_CASE_TEXTS,
        generate_text(1, 30_000),
        *(generate_text(seed, 5 + seed % 40) for seed in range(20)),
    ]
    rows = [*enumerate(texts), (8, texts[8]), (None, "no id")]
    segments_df = pack_documents(
        documents(spark, rows),
        jobs.default_tokenizer_path(),
        2,
        256,
        max_slack=4,
        pool_bytes=50_000,
    )
    segments = segments_df.collect()
    reconstructed = [
        (group[0].doc_id, b"".join(row.ids for row in group))
        for group in group_rows(segments, "row_id", "start").values()
    ]
    assert Counter(reconstructed) == Counter(
        (doc_id, np.array(encode_with_eos(text), "<u4").tobytes())
        for doc_id, text in rows
    )
    sequences = group_rows(segments, "sequence_id", "offset")
    assert (
        max(group[-1].offset + group[-1].length for group in sequences.values()) == 256
    )
    assembled = {
        row.sequence_id: row.ids for row in assemble_sequences(segments_df).collect()
    }
    assert assembled == {
        sequence_id: b"".join(row.ids for row in group)
        for sequence_id, group in sequences.items()
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_documents(documents(spark, []), jobs.default_tokenizer_path(), 2).collect()
        == []
    )


def test_job_checksums_each_segment_and_limits_padding(spark, small_dir):
    segments = jobs.packed_sequences(spark, small_dir).collect()
    tokenizer = Tokenizer.from_file(jobs.default_tokenizer_path())
    segments_by_doc = group_rows(segments, "doc_id", "start")
    for document in jobs.read_corpus_table(spark, small_dir, "documents").collect():
        ids = np.array(
            [*tokenizer.encode(document.text, add_special_tokens=False).ids, 2], "<u4"
        )
        assert sum(row.length for row in segments_by_doc[document.doc_id]) == len(ids)
        for row in segments_by_doc[document.doc_id]:
            assert (row.doc_tokens, row.ids_crc32) == (
                len(ids),
                zlib.crc32(ids[row.start : row.start + row.length]),
            )
    assert (
        len(group_rows(segments, "sequence_id", "offset"))
        < sum(row.length for row in segments) / 4096 + 1.5
    )
