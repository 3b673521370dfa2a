"""Test each pipeline stage on sample documents plus injected and edge-case rows. The toxic text is synthetic."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from meterlake.llm import jobs
from meterlake.llm.support.scratch import stored
from tests.llm.builders import (
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
ORIGINAL_TEXT = generate_text(1, 300)
INJECTED_DOCUMENTS = [
    (
        -1,
        f"{generate_text(2, 30)} you stupid idiot, {generate_text(3, 30)} worthless moron",
        "src1",
    ),
    (-2, ORIGINAL_TEXT, "src1"),
    (-3, ORIGINAL_TEXT.replace(" ", "  "), None),
    (-4, replace_random_words(ORIGINAL_TEXT, 1, 3), "src2"),
    *[(-5, generate_text(4, 20), None)] * 2,
    (-6, None, "src1"),
    (-7, "", "src1"),
    (-8, generate_text(5, 40_000), "long"),
    (None, generate_text(6, 20), "src3"),
]


@pytest.fixture(scope="module")
def data_dir(small_dir):
    return str(Path(small_dir).with_name("sf0.01"))


def test_chained_stages_retain_expected_documents(spark, data_dir):
    sample_df = jobs.read_corpus_table(spark, data_dir, "documents")
    docs_df = with_conflicting_columns(
        sample_df.unionByName(
            spark.createDataFrame(INJECTED_DOCUMENTS, DOCUMENT_SCHEMA),
            allowMissingColumns=True,
        )
    )
    input_dtypes = docs_df.dtypes
    id_counts = {"input": Counter(row.doc_id for row in docs_df.collect())}
    for stage_name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stored(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_dtypes
        id_counts[stage_name] = Counter(row.doc_id for row in docs_df.collect())

    def get_injected_ids(stage_name):
        return sorted(
            doc_id or 0
            for doc_id in id_counts[stage_name].elements()
            if doc_id is None or doc_id < 0
        )

    assert get_injected_ids("toxicity") == [-8, -7, -6, -5, -5, -4, -3, -2, 0]
    assert id_counts["toxicity"].total() > 0.85 * id_counts["input"].total()
    assert get_injected_ids("exact_dedup") == [-8, -7, -5, -4, -3, 0]
    assert get_injected_ids("near_dedup") == [-8, -7, -5, -4, 0]
    assert id_counts["mixing"].keys() <= id_counts["near_dedup"].keys() - {-7}
    assert set(id_counts["mixing"].values()) == {1, 2}
    segments_df = corpus_pipeline.pack(spark, docs_df, data_dir)
    assert (
        Counter(
            row.doc_id
            for row in segments_df.where("start = 0").select("doc_id").collect()
        )
        == id_counts["mixing"]
    )


def test_all_stages_handle_empty_input(spark, small_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert (
            stage(spark, documents(spark, [], DOCUMENT_SCHEMA), small_dir).collect()
            == []
        )


def test_all_stages_handle_invalid_utf8(spark, small_dir):
    docs_df = documents(
        spark,
        [(1, ORIGINAL_TEXT, "a"), (2, replace_random_words(ORIGINAL_TEXT, 1, 1), "a")],
        DOCUMENT_SCHEMA,
    )
    # Deliberately append invalid UTF-8 bytes.
    docs_df = docs_df.withColumn(
        "text", F.concat("text", F.lit(b" \xff\xc3 end").cast("string"))
    )
    assert [
        stage(spark, docs_df, small_dir).count() for _, stage in corpus_pipeline.STAGES
    ] == [2, 2, 1, 3, 2]


def test_end_to_end_run_produces_full_sequences(spark, small_dir):
    sequence_lengths = (
        corpus_pipeline.run(spark, small_dir)
        .groupBy("sequence_id")
        .sum("length")
        .collect()
    )
    assert (
        len(sequence_lengths) > 10
        and sum(not 4096 - 64 <= length <= 4096 for _, length in sequence_lengths) <= 1
    )
