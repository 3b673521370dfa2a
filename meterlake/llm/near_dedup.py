"""Near-duplicate document detection using SuperMinHash (Ertl), LSH banding, exact verification and union-find."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from meterlake.llm.support.documents import (
    digest,
    document_key,
    has_words,
    id_order,
    select_documents_by_key,
    text_or_empty,
)
from meterlake.llm.support.ragged import RaggedArray
from meterlake.llm.support.scratch import stored
from meterlake.llm.support.shingles import Shingling, Similarity
from meterlake.llm.support.similar_texts import BLOCK_BYTES, cluster_similar_texts
from meterlake.llm.support.texts import (
    splitmix64_finalize,
    rebatch_by_bytes,
    split_words,
    string_hashes,
)

_UNSET = np.iinfo(np.uint64).max
_STREAM_STEP = 0x9E3779B97F4A7C15
_FRACTION_BITS = 40


def _draw(elements: np.ndarray, rank: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Draw a swap index in ``[rank, size)`` and a hash value ``rank + fraction``, seeded by each element."""
    bits = splitmix64_finalize(elements + (rank + 1) * _STREAM_STEP % 2**64)
    swap_indices = rank + (
        (bits >> _FRACTION_BITS) * (size - rank) >> (64 - _FRACTION_BITS)
    )
    return (
        swap_indices.view(np.int64),
        bits & (2**_FRACTION_BITS - 1) | rank << _FRACTION_BITS,
    )


def super_minhash(sets: RaggedArray, size: int) -> np.ndarray:
    """Compute a SuperMinHash signature of length ``size`` for each row of distinct 64-bit elements.

    Each element generates its own permutation of the slots, one Fisher-Yates step at a time, and assigns ``j`` plus
    a random fraction to the slot at rank ``j``; each slot stores its minimum value. Because an element ranks only
    one slot first, slots are distributed over the elements more evenly than with independent min-hashes, which
    lowers the variance. A set stops early once all its slots are filled, as later ranks cannot lower any value.
    """
    signatures = np.full((len(sets), size), _UNSET, np.uint64)
    slots = signatures.reshape(-1)
    elements = sets.values
    set_ids = sets.owners()
    first_slots, hashes = _draw(elements, 0, size)
    np.minimum.at(slots, set_ids * size + first_slots, hashes)

    # Large sets are already complete, so allocate permutations only for the elements of small sets.
    has_empty_slots = (signatures == _UNSET).any(axis=1)
    active = np.flatnonzero(has_empty_slots[set_ids])
    elements = elements[active]
    set_ids = set_ids[active]
    offsets = np.arange(len(active)) * size
    permutations = np.tile(np.arange(size, dtype=np.min_scalar_type(size)), len(active))
    permutations[offsets + first_slots[active]] = 0
    for rank in range(1, size):
        if not len(elements):
            break
        swap_indices, hashes = _draw(elements, rank, size)
        np.minimum.at(
            slots, set_ids * size + permutations[offsets + swap_indices], hashes
        )
        permutations[offsets + swap_indices] = permutations[offsets + rank]
        has_empty_slots[has_empty_slots] = (signatures[has_empty_slots] == _UNSET).any(
            axis=1
        )
        active = has_empty_slots[set_ids]
        elements = elements[active]
        set_ids = set_ids[active]
        offsets = offsets[active]
    return signatures


def _hash_lowercase_words(texts: pa.Array) -> RaggedArray:
    vocabulary, words = split_words(pc.ascii_lower(texts))
    return words.holding(string_hashes(vocabulary)[0][words.values])


def _compute_signatures(shingling: Shingling, texts: pa.Array, size: int) -> np.ndarray:
    return super_minhash(shingling.distinct_hashes(texts), size)


def word_similarity(
    threshold: float = 0.8,
    shingle_size: int = 5,
    band_rows: int = 6,
    miss: float = 1e-6,
) -> Similarity:
    """Configure Jaccard similarity over word shingles, lowercasing A-Z and splitting on ASCII whitespace."""
    return Similarity(
        Shingling(_hash_lowercase_words, shingle_size),
        _compute_signatures,
        threshold,
        band_rows,
        miss,
    )


def find_near_duplicates(
    documents: DataFrame,
    similarity: Similarity | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Cluster similar documents into connected components, using :func:`word_similarity` by default.

    Returns one row per document: ``document``, ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in
    the cluster, nulls last) and ``kept`` (true for the document with that id). Every match is verified against the
    full shingle sets. Text that is null or has no words has no shingles and never matches. Rows with the same id
    and text produce one output row. Empty input returns no rows.
    """
    similarity = similarity or word_similarity()

    @F.arrow_udf(LongType())
    def count_shingles(texts: pa.Array) -> pa.Array:
        batches = rebatch_by_bytes([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate(
                [
                    similarity.shingling.distinct_hashes(batch["text"]).lengths
                    for batch in batches
                ]
            )
        )

    counts = documents.select(
        document_key().alias("document"),
        count_shingles(text_or_empty()).alias("n_shingles"),
    )
    clusters = _cluster_documents(documents, similarity, block_bytes).join(
        counts.dropDuplicates(["document"]), "document"
    )
    return clusters.select(
        "document", "document.doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity | None = None
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` marks as kept, one per cluster, with all their columns."""
    clusters = _cluster_documents(
        documents, similarity or word_similarity(), BLOCK_BYTES
    )
    return select_documents_by_key(documents, clusters.where("kept").select("document"))


def _cluster_documents(
    documents: DataFrame, similarity: Similarity, block_bytes: int
) -> DataFrame:
    texts = documents.select(
        document_key().alias("document"), text_or_empty().alias("text")
    )
    is_non_blank = has_words(F.col("text"))
    clusters = cluster_similar_texts(
        texts.where(is_non_blank).select("text"), similarity, block_bytes
    )
    nodes = texts.select(
        "document", F.when(is_non_blank, digest("text")).alias("node")
    ).distinct()
    component = F.coalesce("component", "node").alias("component")
    members = stored(nodes.join(clusters, "node", "left").select("document", component))
    canonical_docs = stored(
        members.groupBy("component").agg(
            F.min(F.struct(*id_order()))["document"].alias("first")
        )
    )
    canonical_key = F.coalesce("first", "document")
    return members.join(canonical_docs, "component", "left").select(
        "document",
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == F.col("document")).alias("kept"),
    )
