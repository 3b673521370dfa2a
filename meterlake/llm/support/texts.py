"""Utilities for rebatching, splitting and hashing Arrow batches of text within a Spark task."""

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from meterlake.llm.support.ragged import RaggedArray

BATCH_BYTES = 2**20
# Number of 64-bit values per chunk in multi-step arithmetic, sized to fit in the CPU cache.
CHUNK_VALUES = 2**14

_ROW_OVERHEAD_BYTES = 32
_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 2**64)


def _replace_invalid_utf8(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Replace invalid UTF-8 sequences in string columns, since Spark strings can hold arbitrary bytes."""

    def sanitize_column(column: pa.Array) -> pa.Array:
        if column.type not in (pa.string(), pa.large_string()):
            return column
        values = column.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [
                None if value is None else value.decode(errors="replace")
                for value in values
            ],
            column.type,
        )

    try:
        batch.validate(full=True)
    except pa.ArrowInvalid:
        return pa.record_batch(
            [sanitize_column(column) for column in batch.columns], batch.schema
        )
    return batch


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BATCH_BYTES, by: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about ``target_bytes`` to bound a task's memory usage.

    Column ``by`` holds each row's text or its size in bytes. Rows are never split, and their order is preserved.
    """
    pending, bytes_seen = [], 0
    for batch in map(_replace_invalid_utf8, batches):
        row_sizes = (
            batch[by]
            if pa.types.is_integer(batch[by].type)
            else pc.binary_length(batch[by])
        )
        cumulative_bytes = np.cumsum(
            np.append(bytes_seen, row_sizes.to_numpy() + _ROW_OVERHEAD_BYTES),
            dtype=np.int64,
        )
        boundaries = [
            0,
            *(np.flatnonzero(np.diff(cumulative_bytes // target_bytes)) + 1),
        ]
        for start, end in pairwise(boundaries):
            yield pa.concat_batches([*pending, batch[start:end]])
            pending = []
        if boundaries[-1] < len(batch):
            pending.append(batch[boundaries[-1] :])
        bytes_seen = cumulative_bytes[-1]
    if pending:
        yield pa.concat_batches(pending)


def split_words(texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
    """Split on ASCII whitespace, returning the vocabulary and each text as indices into it."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    words = RaggedArray.of_lengths(
        encoded.indices.to_numpy(), word_lists.value_lengths().to_numpy()
    )
    is_word = pc.binary_length(encoded.dictionary).to_numpy() > 0
    return encoded.dictionary, (
        words if is_word.all() else words.where(is_word[words.values])
    )


def code_points(texts: pa.Array) -> RaggedArray:
    """Return the Unicode code points of each text."""
    utf32_bytes = "".join(texts.to_numpy(zero_copy_only=False)).encode("utf-32-le")
    return RaggedArray.of_lengths(
        np.frombuffer(utf32_bytes, "<u4"), pc.utf8_length(texts).to_numpy()
    )


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Return a 128-bit hash of each string, as two rows of 64-bit halves."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return (
        np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, encoded)), "<u8")
        .reshape(-1, 2)
        .T
    )


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to each 64-bit value."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def _powers(base: int, count: int) -> np.ndarray:
    """Compute ``base ** 1`` to ``base ** count`` modulo ``2 ** 64`` as the outer product of two small tables."""
    low_powers = np.cumprod(np.full(math.isqrt(count) + 1, base, np.uint64))
    step_factors = np.full(len(low_powers), low_powers[-1])
    step_factors[0] = 1
    return np.outer(np.cumprod(step_factors), low_powers).ravel()[:count]


def window_hashes(values: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit rolling hash of ``values[start:start + width]`` per start, at a cost independent of ``width``."""
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(_HASH_BASE, len(values)), out=prefix_sums[1:])
    hashes = prefix_sums[width:] - prefix_sums[:-width]
    hashes *= _powers(_INVERSE_HASH_BASE, len(hashes))
    return splitmix64_finalize(hashes[starts])


def all_window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute :func:`window_hashes` for every full sliding window, one chunk at a time."""
    hashes = np.empty(max(len(values) - width + 1, 0), np.uint64)
    powers = _powers(_HASH_BASE, CHUNK_VALUES + width)
    inverse_powers = _powers(_INVERSE_HASH_BASE, CHUNK_VALUES)
    prefix_sums = np.zeros(CHUNK_VALUES + width, np.uint64)
    for start in range(0, len(hashes), CHUNK_VALUES):
        chunk = values[start : start + CHUNK_VALUES + width - 1]
        count = len(chunk) - width + 1
        np.cumsum(chunk * powers[: len(chunk)], out=prefix_sums[1 : len(chunk) + 1])
        hashes[start : start + count] = splitmix64_finalize(
            (prefix_sums[width : width + count] - prefix_sums[:count])
            * inverse_powers[:count]
        )
    return hashes
