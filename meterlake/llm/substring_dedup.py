"""Substring deduplication using difference-cover anchors.

A difference cover modulo a period is a set of residues such that any two positions can be shifted onto it by a
common offset of less than one period. Two copies of a window therefore contain, at the same offset, a shorter
*anchor* that starts on the cover, regardless of their alignment in their documents. Only anchors are hashed
across the corpus: about a quarter of all positions.

Each duplicate anchor is then extended to the full windows around it, and only those windows are counted, using
128-bit fingerprints. Counting replaces pairwise comparison, so a passage that appears in most documents costs
no more per occurrence than any other.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.support.batches import limit_arrow_batch_size
from meterlake.llm.support.documents import (
    document_key,
    count_text_bytes,
    text_or_empty,
)
from meterlake.llm.support.ragged import RaggedArray, coverage_mask
from meterlake.llm.support.repeats import find_duplicate_key_entries
from meterlake.llm.support.scratch import stored
from meterlake.llm.support.texts import (
    rebatch_by_bytes,
    split_words,
    string_hashes,
    window_hashes,
)

# Perfect difference sets by period: every residue is the difference of two members.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
    91: (0, 1, 3, 9, 27, 49, 56, 61, 77, 81),
}

# Shorter n-grams repeat by chance, and each false positive would be extended unnecessarily.
_MIN_ANCHOR_LENGTH = 10
_RESULT_SCHEMA = "doc_id bigint, text string, n_words bigint, n_removed bigint, removed array<struct<start: bigint, end: bigint>>"


@dataclass(frozen=True)
class AnchorLayout:
    """Anchor positions and length for windows of ``window`` words."""

    window: int

    @property
    def period(self) -> int:
        """The longest period that satisfies the minimum anchor length, or 1 if none does."""
        return max(
            period
            for period in DIFFERENCE_COVERS
            if period <= max(self.window - _MIN_ANCHOR_LENGTH + 1, 1)
        )

    @property
    def width(self) -> int:
        """The anchor length in words: the longest that fits in a window at every offset below the period."""
        return self.window - self.period + 1

    def anchors(
        self, batch: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hash, ``owner`` (document hash) and word position of each anchor in the batch."""
        vocabulary, words = split_words(batch["text"])
        positions = words.places()
        row_indices = words.owners()
        on_cover = np.isin(positions % self.period, DIFFERENCE_COVERS[self.period])
        starts = np.flatnonzero(
            on_cover & (positions + self.width <= words.lengths[row_indices])
        )
        hashes = window_hashes(
            string_hashes(vocabulary)[0][words.values], starts, self.width
        )
        return hashes, batch["owner"].to_numpy()[row_indices[starts]], positions[starts]

    def extensions(self, words: RaggedArray, anchors: RaggedArray) -> np.ndarray:
        """Return a mask of the words that start a full window containing one of their text's ``anchors``."""
        row_indices = anchors.owners()
        first = np.maximum(anchors.values - self.period + 1, 0)
        last = np.minimum(anchors.values, words.lengths[row_indices] - self.window)
        is_valid = first <= last
        row_offsets = words.starts[row_indices]
        return coverage_mask(
            len(words.values),
            (row_offsets + first)[is_valid],
            (row_offsets + last + 1)[is_valid],
        )


def _extend_anchors_to_windows(
    batch: pa.RecordBatch, layout: AnchorLayout
) -> pa.RecordBatch:
    vocabulary, words = split_words(batch["text"])
    starts = np.flatnonzero(
        layout.extensions(words, RaggedArray.of_lists(batch["anchors"]))
    )
    high, low = (
        window_hashes(hashes[words.values], starts, layout.window)
        for hashes in string_hashes(vocabulary)
    )
    doc_ids, variants = batch["document"].take(words.owners()[starts]).flatten()
    columns = [
        high.view(np.int64),
        low.view(np.int64),
        doc_ids,
        variants,
        words.places()[starts].astype(np.int32),
    ]
    return pa.record_batch(columns, ["high", "low", "doc_id", "variant", "position"])


def _remove_repeated_windows(
    batch: pa.RecordBatch, layout: AnchorLayout
) -> pa.RecordBatch:
    vocabulary, words = split_words(batch["text"])
    is_duplicate = layout.extensions(words, RaggedArray.of_lists(batch["anchors"]))
    unique_starts = RaggedArray.of_lists(batch["lone"])
    is_duplicate[words.starts[unique_starts.owners()] + unique_starts.values] = False
    starts = np.flatnonzero(is_duplicate)
    removal_mask = words.holding(
        coverage_mask(len(words.values), starts, starts + layout.window)
    )
    retained, (span_first, span_last) = (
        words.where(~removal_mask.values),
        removal_mask.runs(),
    )
    offsets = words.starts[span_first.owners()]
    spans = pa.StructArray.from_arrays(
        [span_first.values - offsets, span_last.values - offsets + 1], ["start", "end"]
    )
    return pa.record_batch(
        {
            "doc_id": batch["document"].field("doc_id"),
            "text": pc.binary_join(
                retained.to_lists(vocabulary.cast(pa.string()).take(retained.values)),
                " ",
            ),
            "n_words": words.lengths,
            "n_removed": removal_mask.sums(),
            "removed": span_first.to_lists(spans),
        }
    )


def remove_repeated_passages(documents: DataFrame, window: int = 35) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once in the input.

    Words are split on ASCII whitespace and compared without normalisation. All occurrences are removed, including
    those within a single document. Returns one row per input row: ``doc_id``, the remaining words joined by single
    spaces as ``text``, ``n_words``, ``n_removed``, and the ``removed`` half-open ranges of word positions.

    Null text has no words, and no words are removed from a text shorter than the window. Duplicate rows count as
    repeated text regardless of their ids, and null ids are preserved. Empty input returns no rows.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    limit_arrow_batch_size(documents.sparkSession)
    layout = AnchorLayout(window)
    # On a hash collision, two documents share their anchors, which only adds candidate windows to count.
    doc_hash = F.xxhash64("document").alias("owner")
    texts = documents.select(
        document_key().alias("document"), text_or_empty().alias("text")
    ).select("*", doc_hash)

    max_words = count_text_bytes(documents) / 2
    max_anchors = math.ceil(
        max_words * len(DIFFERENCE_COVERS[layout.period]) / layout.period
    )
    duplicates = find_duplicate_key_entries(
        texts.select("owner", "text"),
        layout.anchors,
        ["anchor", "owner", "position"],
        max_anchors,
    )
    anchors = stored(
        duplicates.groupBy("owner").agg(
            F.collect_set(F.col("position").cast("int")).alias("anchors")
        )
    )

    windows = texts.join(anchors, "owner").mapInArrow(
        lambda batches: (
            _extend_anchors_to_windows(batch, layout)
            for batch in rebatch_by_bytes(batches)
        ),
        "high bigint, low bigint, doc_id bigint, variant bigint, position int",
    )
    # Most candidate windows are duplicates, so join only the few unique ones back to their documents.
    location_aggs = [
        F.first(name).alias(name) for name in ("doc_id", "variant", "position")
    ]
    unique_windows = (
        windows.groupBy("high", "low")
        .agg(F.count("*").alias("count"), *location_aggs)
        .where("count = 1")
    )
    unique_windows = unique_windows.groupBy(
        F.struct("doc_id", "variant").alias("document")
    ).agg(F.collect_list("position").alias("lone"))
    unique_by_document = F.map_from_entries(
        F.collect_list(F.struct("document", "lone"))
    ).alias("lone")
    anchor_lookup = stored(
        anchors.join(
            unique_windows.groupBy(doc_hash).agg(unique_by_document), "owner", "left"
        )
    )

    return (
        texts.join(anchor_lookup, "owner", "left")
        .withColumn("lone", F.try_element_at("lone", "document"))
        .mapInArrow(
            lambda batches: (
                _remove_repeated_windows(batch, layout)
                for batch in rebatch_by_bytes(batches)
            ),
            _RESULT_SCHEMA,
        )
    )
