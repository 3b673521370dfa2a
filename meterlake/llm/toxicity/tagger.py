"""Train the span tagger on texts annotated with toxic spans."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.support.documents import text_or_empty, word_count
from meterlake.llm.support.ragged import RaggedArray
from meterlake.llm.support.texts import splitmix64_finalize, rebatch_by_bytes
from meterlake.llm.toxicity.crf import ChainModel, fit_chain
from meterlake.llm.toxicity.tokens import (
    SPANS_TYPE,
    Tokens,
    lookup_feature_indices,
    word_features,
)

MAX_EXCERPTS = 100_000

_EXCERPT_TOKENS = 8
_L2_PENALTY = 0.1


@dataclass(frozen=True)
class SpanTagger:
    """A trained linear-chain CRF and its feature names."""

    features: pa.Array
    chain: ChainModel

    def marginals(self, tokens: Tokens) -> RaggedArray:
        """Return the probability that each token is toxic, one row per text."""
        posterior = self.chain.posterior(
            tokens.words, lookup_feature_indices(tokens.vocabulary, self.features)
        )
        return tokens.words.holding(posterior.marginals)


def _sample_excerpts(annotated: DataFrame, max_excerpts: int) -> pa.Table:
    """Draw a stratified sample of short excerpts, about ``max_excerpts / 4`` each with and without a tagged token."""
    total_spans, total_words = annotated.agg(
        F.sum(F.array_size("spans")), F.sum(word_count(F.col("text")))
    ).first()
    stratum_rates = (
        max_excerpts
        / 4
        / np.maximum(
            [(total_words or 0) / _EXCERPT_TOKENS, total_spans or 0], max_excerpts / 4
        )
    )

    def sample_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            tokens = Tokens.of(batch["text"])
            positions = tokens.words.places()
            starts = np.flatnonzero(positions % _EXCERPT_TOKENS == 0)
            tags = RaggedArray(
                tokens.touched_by(batch["spans"]), np.append(starts, len(positions))
            )
            seeds = (
                batch["seed"].to_numpy()[tokens.words.owners()[starts]]
                + positions[starts]
            )
            sampling_rates = stratum_rates[np.sign(tags.sums())]
            sampling_keys = (
                splitmix64_finalize(seeds.view(np.uint64)) / 2.0**64 / sampling_rates
            )
            sampled_indices = np.flatnonzero(sampling_keys < 1)
            sampled_words = tags.holding(tokens.words.values).take(sampled_indices)
            yield pa.record_batch(
                {
                    "lot": sampling_keys[sampled_indices],
                    "importance": 1 / sampling_rates[sampled_indices],
                    "words": sampled_words.to_lists(
                        tokens.vocabulary.take(sampled_words.values)
                    ),
                    "tags": tags.take(sampled_indices).to_lists(),
                }
            )

    schema = "lot double, importance double, words array<string>, tags array<boolean>"
    excerpts = annotated.withColumn("seed", F.xxhash64("text")).mapInArrow(
        sample_batches, schema
    )
    return excerpts.orderBy("lot").limit(max_excerpts).toArrow()


def fit_tagger(annotated: DataFrame, max_excerpts: int = MAX_EXCERPTS) -> SpanTagger:
    """Train a tagger on rows of ``text`` and toxic ``spans`` (half-open code point ranges; null means no spans).

    Training uses at most ``max_excerpts`` eight-token excerpts, importance-weighted to represent the full input.
    """
    annotated = annotated.select(
        text_or_empty().alias("text"), F.col("spans").cast(SPANS_TYPE)
    )
    excerpts = _sample_excerpts(annotated, max_excerpts)
    tags = RaggedArray.of_lists(excerpts["tags"].combine_chunks())
    words = excerpts["words"].combine_chunks().flatten().cast(pa.string())
    features = (
        pa.concat_arrays(word_features(words.filter(tags.values).unique()))
        .drop_null()
        .unique()
    )
    encoded = words.dictionary_encode()
    tokens = tags.holding(encoded.indices.to_numpy())
    feature_indices = lookup_feature_indices(encoded.dictionary, features)
    crf = fit_chain(
        tokens,
        tags.values,
        excerpts["importance"].to_numpy(),
        feature_indices,
        len(features),
        _L2_PENALTY,
    )
    return SpanTagger(features, crf)
