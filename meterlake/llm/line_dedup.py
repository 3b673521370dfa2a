"""Fuzzy line deduplication using MinHash on character shingles, exact verification and union-find."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.support.documents import (
    digest,
    document_key,
    has_words,
    id_order,
    text_or_empty,
)
from meterlake.llm.support.ragged import RaggedArray
from meterlake.llm.support.scratch import stored
from meterlake.llm.support.shingles import Shingling, Similarity
from meterlake.llm.support.similar_texts import BLOCK_BYTES, cluster_similar_texts
from meterlake.llm.support.texts import CHUNK_VALUES, code_points, splitmix64_finalize

_UNSET = np.iinfo(np.uint64).max


def minhash(sets: RaggedArray, size: int) -> np.ndarray:
    """Compute a MinHash signature of length ``size`` for each row of 64-bit hashes, in a single pass.

    The hash range is split into one bin per slot, and each slot stores the minimum hash in its bin (one-permutation
    hashing). An empty slot copies the first non-empty slot in its own random probe order (optimal densification),
    so the probability that two sets match in a slot still equals their Jaccard similarity.
    """
    min_hashes = np.full(len(sets) * size, _UNSET, np.uint64)
    row_offsets = np.repeat(np.arange(len(sets)) * size, sets.lengths)
    for start in range(0, len(row_offsets), CHUNK_VALUES):
        hashes = sets.values[start : start + CHUNK_VALUES]
        bins = ((hashes >> 32) * size >> 32).view(np.int64)
        np.minimum.at(
            min_hashes, row_offsets[start : start + CHUNK_VALUES] + bins, hashes
        )
    signatures = min_hashes.copy()
    empty_indices = np.flatnonzero(min_hashes == _UNSET)
    slots = empty_indices % size
    probe_keys = splitmix64_finalize(
        np.arange(1, size * size + 1, dtype=np.uint64)
    ).reshape(size, size)
    for probe_offsets in (np.argsort(probe_keys) - np.arange(size)[:, None]).T:
        if not len(empty_indices):
            break
        signatures[empty_indices] = probed_hashes = min_hashes[
            empty_indices + probe_offsets[slots]
        ]
        still_empty = np.flatnonzero(probed_hashes == _UNSET)
        empty_indices = empty_indices[still_empty]
        slots = slots[still_empty]
    return signatures.reshape(len(sets), size)


def _lowercase_code_points(texts: pa.Array) -> RaggedArray:
    characters = code_points(pc.utf8_lower(pc.ascii_trim_whitespace(texts)))
    return characters.holding(characters.values + 1)


def _compute_signatures(shingling: Shingling, texts: pa.Array, size: int) -> np.ndarray:
    return minhash(shingling.hashes(texts), size)


def character_similarity(
    threshold: float = 0.8,
    shingle_size: int = 7,
    band_rows: int = 5,
    miss: float = 0.002,
) -> Similarity:
    """Configure Jaccard similarity over lowercased character shingles."""
    return Similarity(
        Shingling(_lowercase_code_points, shingle_size),
        _compute_signatures,
        threshold,
        band_rows,
        miss,
    )


def _find_duplicate_lines(
    lines: DataFrame, similarity: Similarity, block_bytes: int
) -> DataFrame:
    """Return the line numbers to remove per ``document``: all but the first line of each cluster."""
    nodes = stored(lines.select("document", "number", digest("text").alias("node")))
    clusters = cluster_similar_texts(
        lines.select("text"), similarity, block_bytes, nodes.count()
    )
    # Most lines have no exact or near duplicate, so exclude them from ranking.
    exact_duplicates = nodes.groupBy("node").count().where("count > 1")
    component = F.coalesce("component", "node").alias("component")
    duplicate_nodes = stored(
        exact_duplicates.join(clusters, "node", "full").select("node", component)
    )
    members = stored(nodes.join(duplicate_nodes, "node").drop("node"))
    sort_key = F.struct(*id_order(), "number")
    first_lines = stored(
        members.groupBy("component").agg(F.min(sort_key).alias("first"))
    )
    duplicates = members.join(first_lines, "component").where(
        sort_key != F.col("first")
    )
    return duplicates.groupBy("document").agg(
        F.sort_array(F.collect_set("number")).alias("removed")
    )


def remove_similar_lines(
    documents: DataFrame,
    similarity: Similarity | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove near-duplicate lines, keeping the first line in each connected component of similar lines.

    Lines are split on line feeds and ordered by document id (nulls last), then position. They are compared with
    surrounding ASCII whitespace trimmed, using :func:`character_similarity` by default. Returns one row per input
    row: ``doc_id``, the unmodified ``text`` of the kept lines, ``n_lines``, ``n_removed``, and the zero-based
    ``removed`` line numbers.

    Blank lines are always kept. Null or empty text has no lines and yields an empty string. Rows with the same id
    and text are treated as one document and get the same result. Empty input returns no rows.
    """
    split_lines = F.when(F.col("text") == "", F.array()).otherwise(
        F.split("text", "\n")
    )
    texts = documents.select(
        document_key().alias("document"), text_or_empty().alias("text")
    )
    lines = texts.select(
        "document", F.posexplode(split_lines).alias("number", "text")
    ).where(has_words(F.col("text")))
    duplicates = stored(
        _find_duplicate_lines(lines, similarity or character_similarity(), block_bytes)
    )

    removed = F.coalesce("removed", F.array())
    annotated = texts.join(duplicates, "document", "left").withColumns(
        {"lines": split_lines, "removed": removed}
    )
    kept_slices = F.zip_with(
        F.array_prepend("removed", -1),
        F.array_append("removed", F.size("lines")),
        lambda prev_removed, next_removed: F.slice(
            "lines", prev_removed + 2, next_removed - prev_removed - 1
        ),
    )
    return annotated.select(
        "document.doc_id",
        F.array_join(F.flatten(kept_slices), "\n").alias("text"),
        F.size("lines").cast("bigint").alias("n_lines"),
        F.size("removed").cast("bigint").alias("n_removed"),
        "removed",
    )
