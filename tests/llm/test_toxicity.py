"""Test the linear-chain CRF against brute force and the classifier on held-out data. The insults are synthetic."""

import random
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from meterlake.llm import jobs
from meterlake.llm.support.ragged import RaggedArray
from meterlake.llm.toxicity.crf import forward_backward
from meterlake.llm.toxicity.scoring import drop_toxic, fit_toxicity, score_toxicity
from meterlake.llm.toxicity.tagger import fit_tagger
from meterlake.llm.toxicity.tokens import (
    SPANS_TYPE,
    Tokens,
    word_features,
    word_features_column,
)
from tests.llm.builders import documents, generate_text

INSULTS = ["grobnar", "zilthy", "quorpish", "snérk"]
LABEL_SCHEMA = "doc_id bigint, toxic int"


def generate_toxic_text(seed):
    rng = random.Random(seed)
    words = generate_text(seed, 40, 300).split()
    for index in rng.sample(range(40), 3):
        words[index] = rng.choice(INSULTS)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_toxic_text(n) if n % 5 == 0 else generate_text(n, 40, 300))
        for n in range(300)
    ]
    rows += [(300 + n, f"{generate_toxic_text(0)} bystander") for n in range(40)] + [
        (400, None),
        (None, "x"),
        rows[5],
    ]
    labels = [(n, int(n % 5 == 0 or n >= 300)) for n in range(340)] + [
        (400, 0),
        (401, 1),
        (None, 1),
        (1, None),
        (5, 0),
    ]
    return fit_toxicity(
        documents(spark, rows), spark.createDataFrame(labels, LABEL_SCHEMA)
    )


@pytest.mark.parametrize("coupling", [-2.0, 0.0, 3.0])
def test_forward_backward_matches_brute_force(coupling):
    lengths = np.array([5, 0, 1, 8, 2, 0])
    emissions = RaggedArray.of_lengths(
        np.random.default_rng(1).normal(0, 3, lengths.sum()), lengths
    )
    marginals, pair_marginals, log_normalizers = (
        emissions.holding(values) for values in forward_backward(emissions, coupling)
    )
    for row in np.flatnonzero(lengths):
        tag_sequences = np.array(list(product([0, 1], repeat=lengths[row])))
        adjacent_pairs = tag_sequences[:, 1:] * tag_sequences[:, :-1]
        weights = np.exp(
            tag_sequences @ emissions[row] + coupling * adjacent_pairs.sum(axis=1)
        )
        assert marginals[row] == pytest.approx(weights @ tag_sequences / weights.sum())
        assert pair_marginals[row] == pytest.approx(
            [0, *(weights @ adjacent_pairs / weights.sum())]
        )
        assert log_normalizers[row].sum() == pytest.approx(np.log(weights.sum()))


def test_forward_backward_is_stable_on_long_sequence_with_extreme_emissions():
    emissions = np.repeat(np.random.default_rng(1).choice([-500.0, 500.0], 300), 1000)
    posterior = forward_backward(
        RaggedArray.of_lengths(emissions, np.array([len(emissions)])), 8.0
    )
    tags = emissions > 0
    assert np.allclose(posterior.marginals, tags)
    assert posterior.log_normalizers.sum() == pytest.approx(
        500 * tags.sum() + 8 * np.sum(tags[1:] & tags[:-1])
    )


def test_spark_and_arrow_word_features_match(spark):
    words = ["a", "été", "snérk", "extraordinary"]
    spark_features = (
        spark.range(1)
        .select(*(word_features_column(F.lit(word)) for word in words))
        .first()
    )
    arrow_features = zip(
        *(template.to_pylist() for template in word_features(pa.array(words))),
        strict=True,
    )
    assert list(spark_features) == [
        list(filter(None, features)) for features in arrow_features
    ]


def test_tagger_learns_context_dependent_toxicity_from_labeled_spans(spark):
    rows = [(f"grobnar head {generate_text(n, 5, 50)}", [(0, 12)]) for n in range(50)]
    rows += [
        (f"{generate_text(n, 3, 50)} head {generate_text(n + 1, 3, 50)}", None)
        for n in range(200)
    ] + [(None, [(3, 99)])]
    tagger = fit_tagger(spark.createDataFrame(rows, f"text string, spans {SPANS_TYPE}"))
    marginals = tagger.marginals(
        Tokens.of(pa.array(["w1 grobnar head w2", "w1 head w2"]))
    )
    assert (marginals.values > 0.5).tolist() == [
        False,
        True,
        True,
        False,
        False,
        False,
        False,
    ]


def test_classifies_unseen_texts_and_locates_toxic_spans(spark, model):
    rows = [
        (n, generate_toxic_text(n) if n % 2 else generate_text(n, 40, 300))
        for n in range(1000, 1100)
    ]
    for row in score_toxicity(documents(spark, rows), model).collect():
        text = dict(rows)[row.doc_id]
        assert row.predicted == row.doc_id % 2 == (row.score >= 0.5)
        flagged_words = [
            word for span in row.spans for word in text[span.start : span.end].split()
        ]
        assert flagged_words == [word for word in text.split() if word in INSULTS]


def test_handles_edge_case_rows(spark, model):
    long_text = generate_text(1, 200_000, 300)
    clean_rows = [
        (1, None),
        (2, ""),
        (3, " ?! "),
        (4, long_text),
        (5, "bystander bystander"),
        (None, "w1"),
        (None, "w1"),
    ]
    toxic_rows = [
        (6, f"{long_text} zilthy grobnar, w1 quorpish"),
        (7, "😀 SNÉRK,Zilthy! w1 grobnar"),
    ]
    docs_df = documents(spark, clean_rows + toxic_rows)
    scores = score_toxicity(docs_df, model).collect()
    assert len(scores) == 9 and all(0 <= row.score <= 1 for row in scores)
    assert sorted(row.doc_id for row in scores if row.predicted) == [6, 7]
    assert [tuple(span) for row in scores if row.doc_id == 7 for span in row.spans] == [
        (2, 14),
        (19, 26),
    ]
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes and filtered_df.count() == len(
        clean_rows
    )
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)]])
def test_drops_no_rows_when_trained_without_toxic_labels(spark, labels):
    docs_df = documents(
        spark, [(1, generate_toxic_text(1)), (2, None), (3, generate_text(1, 50_000))]
    )
    assert (
        drop_toxic(
            docs_df, fit_toxicity(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA))
        ).count()
        == 3
    )


def test_job_meets_precision_and_recall_thresholds_on_holdout(spark, small_dir):
    data_dir = str(Path(small_dir).with_name("sf0.1"))
    scores_df = jobs.toxicity_scores(spark, data_dir).where("held_out")
    rows = scores_df.join(
        jobs.read_corpus_table(spark, data_dir, "labels"), "doc_id"
    ).collect()
    true_positives = sum(row.predicted and row.toxic for row in rows)
    # About 1 in 15 sample documents labeled toxic contains no offensive word, which limits recall.
    assert true_positives >= 0.9 * sum(row.toxic for row in rows)
    assert true_positives >= 0.95 * sum(row.predicted for row in rows)
