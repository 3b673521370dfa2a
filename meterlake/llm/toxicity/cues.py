"""Derive weak token-level labels from document labels, for corpora without toxic span annotations."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.llm.support.scratch import stored
from meterlake.llm.support.texts import rebatch_by_bytes, string_hashes, window_hashes
from meterlake.llm.toxicity.tokens import (
    SPANS_TYPE,
    Tokens,
    lookup_feature_indices,
    word_features_column,
)

MAX_CUES = 50_000


def _extract_token_contexts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one row per token, with a hash of the trigram centered on it and the hash of its text."""
    for batch in rebatch_by_bytes(batches):
        tokens = Tokens.of(batch["text"])
        word_indices = tokens.words.values
        row_indices = tokens.words.owners()
        padded_hashes = np.zeros(len(word_indices) + len(batch) + 1, np.uint64)
        window_starts = np.arange(len(word_indices)) + row_indices
        padded_hashes[window_starts + 1] = string_hashes(tokens.vocabulary)[0][
            word_indices
        ]
        context_hashes = window_hashes(padded_hashes, window_starts, 3).view(np.int64)
        text_ids = batch["id"].take(row_indices)
        yield pa.record_batch(
            {
                "word": tokens.vocabulary.take(word_indices),
                "context": context_hashes,
                "id": text_ids,
            }
        )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches):
        tokens = Tokens.of(batch["text"])
        counts = np.bincount(tokens.words.values, minlength=len(tokens.vocabulary))
        yield pa.record_batch({"word": tokens.vocabulary, "clean": counts})


def _log_likelihood_term(count: Column, total: Column, expected_share: float) -> Column:
    return F.when(count > 0, count * F.log(count / total / expected_share)).otherwise(
        0.0
    )


def find_cues(
    labelled: DataFrame, min_lift: float = 8.0, min_llr: float = 5.0
) -> pa.Array:
    """Return cues: words and stems more than ``min_lift`` times as frequent in ``toxic`` texts as in clean ones.

    The log-likelihood ratio against a lift of exactly ``min_lift`` must reach ``min_llr``, and a cue must occur in
    at least two distinct toxic texts. Toxic occurrences are deduplicated by context, so a heavily duplicated toxic
    text does not inflate the counts of its other words. At most the ``MAX_CUES`` most significant cues are returned.
    """
    toxic_texts = labelled.where("toxic").select("text", F.xxhash64("text").alias("id"))
    toxic_counts = toxic_texts.mapInArrow(
        _extract_token_contexts, "word string, context bigint, id bigint"
    ).groupBy("word")
    toxic_counts = toxic_counts.agg(
        F.count_distinct("context").alias("toxic"),
        F.min("id").alias("low"),
        F.max("id").alias("high"),
    )
    clean_counts = (
        labelled.where("NOT toxic")
        .select("text")
        .mapInArrow(_count_words, "word string, clean bigint")
    )
    word_counts = stored(
        toxic_counts.join(
            clean_counts.groupBy("word").agg(F.sum("clean").alias("clean")),
            "word",
            "full",
        )
    )
    sum_exprs = [
        F.coalesce(F.sum(label), F.lit(0)).alias(label) for label in ("toxic", "clean")
    ]
    total_toxic, total_clean = word_counts.agg(*sum_exprs).first()
    if not total_toxic or not total_clean:
        return pa.array([], pa.string())

    expected_share = min_lift * total_toxic / (min_lift * total_toxic + total_clean)
    total = F.col("toxic") + F.col("clean")
    llr = _log_likelihood_term(
        F.col("toxic"), total, expected_share
    ) + _log_likelihood_term(F.col("clean"), total, 1 - expected_share)
    features = word_counts.withColumn(
        "feature", F.explode(word_features_column(F.col("word")))
    ).groupBy("feature")
    features = features.agg(*sum_exprs, (F.min("low") != F.max("high")).alias("recurs"))
    cues = features.where(
        F.col("recurs") & (F.col("toxic") > expected_share * total) & (llr >= min_llr)
    )
    top_cues = cues.orderBy(llr.desc(), "feature").limit(MAX_CUES).select("feature")
    return pa.array([row.feature for row in top_cues.collect()], pa.string())


def mark_cues(labelled: DataFrame, cues: pa.Array) -> DataFrame:
    """Annotate each toxic ``text`` with the ``spans`` of words matching a cue. Clean texts get no spans."""

    def add_cue_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            tokens = Tokens.of(batch["text"])
            is_cue = (lookup_feature_indices(tokens.vocabulary, cues) >= 0).any(axis=0)
            yield batch.append_column(
                "spans", tokens.spans(is_cue[tokens.words.values])
            )

    # Materialize here, since two Python UDF steps in one task would double the Python workers per executor.
    annotated = stored(
        labelled.where("toxic")
        .select("text")
        .mapInArrow(add_cue_spans, f"text string, spans {SPANS_TYPE}")
    )
    return annotated.unionByName(
        labelled.where("NOT toxic").select(
            "text", F.array().cast(SPANS_TYPE).alias("spans")
        )
    )
