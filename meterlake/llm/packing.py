"""Packing documents into training sequences using minimum bin slack (Gupta and Ho; Fleszar and Hindi).

Documents are shuffled into pools of a few megabytes. Each pool is tokenized and packed in the same task, so token
ids are never shuffled. Each sequence starts with the longest pending piece. A bitset subset-sum over the remaining
piece lengths then finds the multiset that comes closest to filling it.
"""

import bisect
import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.support.batches import limit_arrow_batch_size
from meterlake.llm.support.documents import count_text_bytes, text_or_empty
from meterlake.llm.support.ragged import RaggedArray
from meterlake.llm.support.texts import rebatch_by_bytes
from meterlake.llm.tokenizing import TextEncoder

POOL_BYTES = 8 * 2**20

_POOLS_PER_TASK = 6
_PIECE_SCHEMA = (
    "doc_id bigint, row_id bigint, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)


class Piece(NamedTuple):
    """A slice of ``length`` tokens from the item at index ``item``, beginning at token offset ``start``."""

    item: int
    start: int
    length: int


def solve_subset_sum(
    length_counts: Iterable[tuple[int, int]], capacity: int
) -> Counter[int]:
    """Choose how many pieces of each length to use to maximize their total without exceeding ``capacity``.

    ``length_counts`` holds the available (length, count) pairs. Bit ``n`` of ``reachable`` is set if some multiset
    of the lengths seen so far sums to ``n``. The search stops at the first exact fit, so passing lengths in
    descending order saves short pieces for later sequences.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length, count in length_counts:
        steps.append((length, reachable))
        for _ in range(min(count, capacity // length)):
            reachable |= (reachable << length) & capacity_mask
        if reachable >> capacity:
            break
    total = reachable.bit_length() - 1
    selected = Counter()
    for length, prev_reachable in reversed(steps):
        while not prev_reachable >> total & 1:
            total -= length
            selected[length] += 1
    return selected


class _PendingPieces:
    """Pieces that have not been packed yet, indexed by length."""

    def __init__(self) -> None:
        self.lengths: list[int] = []
        self._pieces: dict[int, list[Piece]] = {}

    def add(self, piece: Piece) -> None:
        if piece.length not in self._pieces:
            bisect.insort(self.lengths, piece.length)
        self._pieces.setdefault(piece.length, []).append(piece)

    def take(self, length: int) -> Piece:
        piece = self._pieces[length].pop()
        if not self._pieces[length]:
            del (
                self._pieces[length],
                self.lengths[bisect.bisect_left(self.lengths, length)],
            )
        return piece

    def fitting(self, max_length: int) -> Iterator[tuple[int, int]]:
        for index in reversed(range(bisect.bisect_right(self.lengths, max_length))):
            yield self.lengths[index], len(self._pieces[self.lengths[index]])


def pack_sequences(
    lengths: Sequence[int], capacity: int, max_slack: int
) -> Iterator[list[Piece]]:
    """Pack items of the given lengths into sequences of at most ``capacity`` tokens.

    Items are split at every multiple of ``capacity``. They are split further only to fill a sequence that no
    multiset of whole pieces fills to within ``max_slack``.
    """
    pending = _PendingPieces()
    for item, length in enumerate(lengths):
        for start in range(0, length, capacity):
            pending.add(Piece(item, start, min(capacity, length - start)))
    while pending.lengths:
        sequence = [pending.take(pending.lengths[-1])]
        slack = capacity - sequence[0].length
        for length in solve_subset_sum(pending.fitting(slack), slack).elements():
            sequence.append(pending.take(length))
            slack -= length
        if slack > max_slack and pending.lengths:
            item, start, length = pending.take(pending.lengths[-1])
            sequence.append(Piece(item, start, slack))
            pending.add(Piece(item, start + slack, length - slack))
        yield sequence


def _get_worker_encoder(tokenizer: dict) -> TextEncoder:
    """Get or create the encoder in the broadcast value, so its word cache is reused across a worker's tasks."""
    if "encoder" not in tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer["encoder"] = TextEncoder(tokenizer["definition"])
    return tokenizer["encoder"]


def _tokenize_pool(
    encoder: TextEncoder, pool: pa.RecordBatch, eos_id: int
) -> RaggedArray:
    ids = encoder.encode(pool["text"])
    return RaggedArray.of_lengths(
        np.insert(ids.values, ids.offsets[1:], eos_id).astype("<u4", copy=False),
        ids.lengths + 1,
    )


def _pieces(
    pool: pa.RecordBatch,
    ids: RaggedArray,
    sequences: list[list[Piece]],
    first_sequence_id: int,
) -> pa.RecordBatch:
    pieces = [piece for sequence in sequences for piece in sequence]
    items, starts, lengths = np.array(pieces, np.int64).T
    offsets = RaggedArray.of_lengths(
        np.cumsum(lengths) - lengths,
        np.array([len(sequence) for sequence in sequences]),
    )
    token_bytes = [
        ids[item][start : start + length].tobytes() for item, start, length in pieces
    ]
    return pa.record_batch(
        {
            "doc_id": pool["doc_id"].take(items),
            "row_id": pool["row_id"].take(items),
            "start": starts,
            "length": lengths,
            "doc_tokens": ids.lengths[items],
            "sequence_id": first_sequence_id + offsets.owners(),
            "offset": offsets.values - offsets.values[offsets.starts][offsets.owners()],
            "ids": pa.array(token_bytes, pa.binary()),
        }
    )


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = 4096,
    max_slack: int = 64,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenize each row, append ``eos_id``, and pack the rows into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``row_id``, ``start`` and ``length`` within the document,
    ``doc_tokens``, ``sequence_id``, ``offset`` within the sequence, and the token ``ids`` as little-endian unsigned
    32-bit integers. Every token belongs to exactly one piece. Each sequence except the last in its pool has at most
    ``max_slack`` unused positions; set it to ``capacity`` to split only documents longer than a sequence. Sequence
    ids are unique but not consecutive.

    Null or empty text encodes to just ``eos_id``. Duplicate rows are all packed; ``row_id`` distinguishes them, as
    well as rows with a null id. Empty input returns no rows. ``tokenizer_path`` only needs to exist on the driver.
    """
    if capacity < 1 or max_slack < 0:
        raise ValueError("capacity must be positive and max_slack must not be negative")
    limit_arrow_batch_size(documents.sparkSession)
    sc = documents.sparkSession.sparkContext
    tokenizer = sc.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _get_worker_encoder(tokenizer.value)
        next_sequence_id = None
        for pool in rebatch_by_bytes(batches, pool_bytes):
            ids = _tokenize_pool(encoder, pool, eos_id)
            sequences = list(pack_sequences(ids.lengths.tolist(), capacity, max_slack))
            # Each task's row ids start at a different multiple of 2 ** 33; starting there keeps sequence ids unique.
            next_sequence_id = (
                pool["row_id"][0].as_py()
                if next_sequence_id is None
                else next_sequence_id
            )
            yield _pieces(pool, ids, sequences, next_sequence_id)
            next_sequence_id += len(sequences)

    num_pools = count_text_bytes(documents) / pool_bytes
    num_partitions = max(
        math.ceil(num_pools / _POOLS_PER_TASK),
        min(math.ceil(num_pools), sc.defaultParallelism),
        1,
    )
    return (
        documents.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
        .repartition(num_partitions)
        # Sort deterministically so that a retried task produces the same sequences.
        .sortWithinPartitions(F.xxhash64("doc_id", "text"), "doc_id")
        .withColumn("row_id", F.monotonically_increasing_id())
        .mapInArrow(pack_partition, _PIECE_SCHEMA)
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its unpadded token ``ids`` and the start ``offsets`` of its pieces."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id", ids.alias("ids"), F.col("pieces.offset").alias("offsets")
    )
