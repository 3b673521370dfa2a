"""Fit a toxicity model on document labels and score a corpus in a single pass without a shuffle."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.llm.support.batches import limit_arrow_batch_size
from meterlake.llm.support.documents import text_or_empty
from meterlake.llm.support.fitting import fit_logistic, sigmoid
from meterlake.llm.support.ragged import RaggedArray
from meterlake.llm.support.scratch import stored
from meterlake.llm.support.texts import rebatch_by_bytes
from meterlake.llm.toxicity.cues import find_cues, mark_cues
from meterlake.llm.toxicity.tagger import MAX_EXCERPTS, SpanTagger, fit_tagger
from meterlake.llm.toxicity.tokens import SPANS_TYPE, Tokens

MAX_LABELLED = 30_000
THRESHOLD = 0.5


def _summarize_marginals(marginals: RaggedArray) -> np.ndarray:
    """Return per-text features: an intercept, and the soft presence and log count of confidently toxic tokens.

    The features are not normalized by text length, so adding benign text does not dilute a toxic span.
    """
    # Square the marginals so that low probabilities on many benign words do not accumulate in a long text.
    soft_counts = marginals.holding(marginals.values**2).sums()
    return np.column_stack(
        [np.ones(len(marginals)), np.tanh(soft_counts), np.log1p(soft_counts)]
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A span tagger and the logistic regression weights that map its summarized marginals to a document score."""

    tagger: SpanTagger
    weights: np.ndarray

    def assess(self, texts: pa.Array) -> pa.StructArray:
        """Return the ``score`` and toxic ``spans`` of each text."""
        tokens = Tokens.of(texts)
        marginals = self.tagger.marginals(tokens)
        fields = [
            sigmoid(_summarize_marginals(marginals) @ self.weights),
            tokens.spans(marginals.values >= THRESHOLD),
        ]
        return pa.StructArray.from_arrays(fields, ["score", "spans"])

    def assessment(self, text: Column) -> Column:
        """Apply :meth:`assess` to a text column as an Arrow UDF."""

        @F.arrow_udf(f"struct<score: double, spans: {SPANS_TYPE}>")
        def assess(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    self.assess(batch["text"])
                    for batch in rebatch_by_bytes([pa.record_batch({"text": texts})])
                ]
            )

        return assess(text)


def _calibrate_tagger(tagger: SpanTagger, labelled: DataFrame) -> ToxicityModel:
    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            summaries = _summarize_marginals(tagger.marginals(Tokens.of(batch["text"])))
            yield pa.record_batch({"summary": list(summaries), "toxic": batch["toxic"]})

    rows = sorted(
        labelled.mapInArrow(summarize, "summary array<double>, toxic boolean").collect()
    )
    # Add an empty text as a negative example, so that a model trained without labels flags nothing as toxic.
    features = np.vstack(
        [
            _summarize_marginals(tagger.marginals(Tokens.of(pa.array([""])))),
            *(row.summary for row in rows),
        ]
    )
    return ToxicityModel(
        tagger,
        fit_logistic(
            features, np.array([False, *(row.toxic for row in rows)]), penalty=0.1
        ),
    )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_labelled: int = MAX_LABELLED,
    max_excerpts: int = MAX_EXCERPTS,
) -> ToxicityModel:
    """Fit a toxicity model on document-level ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Words associated with toxic documents provide the token labels used to train the tagger, whose marginals are
    then calibrated against the document labels. All steps use a deterministic sample of at most ``max_labelled``
    documents. Null labels and labels for unknown documents are ignored, and conflicting labels resolve to 1.
    Unless both classes are present, no word is tagged and all texts get the same score, which is low if there are
    no labels at all.
    """
    limit_arrow_batch_size(documents.sparkSession)
    valid_labels = labels.where(F.col("toxic").isNotNull()).join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(
        (F.max(F.col("toxic").cast("int")) > 0).alias("toxic")
    )
    sampled_labels = stored(
        valid_labels.orderBy(F.xxhash64("doc_id")).limit(max_labelled)
    )
    texts = documents.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    labelled = stored(
        texts.groupBy("doc_id", "toxic").agg(F.max("text").alias("text")).drop("doc_id")
    )
    return _calibrate_tagger(
        fit_tagger(mark_cues(labelled, find_cues(labelled)), max_excerpts), labelled
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1), ``predicted`` (1 if score >= 0.5) and toxic ``spans`` for each row.

    The score depends only on the full text, so duplicate rows and rows without an id are scored like any other.
    Spans are half-open code point ranges. A null or empty text gets the score of a text without toxic words.
    Empty input returns no rows.
    """
    limit_arrow_batch_size(documents.sparkSession)
    scored = documents.select(
        "doc_id", model.assessment(text_or_empty()).alias("found")
    )
    predicted = (F.col("found.score") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", "found.score", predicted, "found.spans")


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out the documents that :func:`score_toxicity` predicts to be toxic, preserving all columns."""
    limit_arrow_batch_size(documents.sparkSession)
    return documents.where(model.assessment(text_or_empty())["score"] < THRESHOLD)
