"""Duplicate key detection for large datasets in which most keys are unique.

Each line of text produces tens of band keys and anchors, nearly all of them unique. Shuffling them as individual
rows would cost more than shuffling the text. Tasks therefore pack them into binary payloads, one row per shard of
the key space, and only entries with duplicate keys are expanded into rows.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from meterlake.llm.support.texts import rebatch_by_bytes

_ENTRIES_PER_SHARD = 2**20
_ENTRIES_PER_DEAL = 2**19
_SPREAD = 0x9E3779B97F4A7C15


def _flag_possible_duplicates(keys: np.ndarray) -> np.ndarray:
    """Flag all duplicate keys, with a few false positives. This is much faster than sorting full entries."""
    sorted_keys = np.sort(keys)
    duplicate_keys = sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]]
    bits = min(len(duplicate_keys).bit_length() + 5, 24)

    def hash_to_buckets(values: np.ndarray) -> np.ndarray:
        return (values.view(np.uint64) * _SPREAD >> (64 - bits)).view(np.int64)

    bitmap = np.zeros(2**bits, bool)
    bitmap[hash_to_buckets(duplicate_keys)] = True
    return bitmap.take(hash_to_buckets(keys))


def _by_key(
    entries: np.ndarray, distinct: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return indices sorting ``entries`` by key, and masks in that order: equals previous key, has a duplicate key."""
    order = np.argsort(entries[:, 0])
    if distinct:
        sorted_entries = entries.take(order, axis=0)
        order = np.append(
            order[:1],
            order[1:][(sorted_entries[1:] != sorted_entries[:-1]).any(axis=1)],
        )
    keys = entries[order, 0]
    equals_previous = np.zeros(len(order), bool)
    equals_previous[1:] = keys[1:] == keys[:-1]
    return order, equals_previous, equals_previous | np.roll(equals_previous, -1)


def _coalesce_arrays(parts: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, count = [], 0
    for part in parts:
        buffer.append(part)
        count += len(part)
        if count >= _ENTRIES_PER_DEAL:
            yield np.concatenate(buffer)
            buffer, count = [], 0
    if count:
        yield np.concatenate(buffer)


def _partition_entries(
    entries: np.ndarray, num_shards: int, distinct: bool
) -> pa.RecordBatch:
    """Partition entries into shards, marking locally duplicated keys as ``settled`` (confirmed duplicates).

    Only one entry for such a key goes to the key's own shard, to match entries from other tasks. The rest are
    distributed across all shards, so a hot key does not cause skew.
    """
    candidates = np.flatnonzero(_flag_possible_duplicates(entries[:, 0]))
    order, equals_previous, is_duplicate = _by_key(
        entries.take(candidates, axis=0), distinct
    )
    retained = candidates[order]
    key_shards = entries[:, 0] % num_shards
    drop_label = 2 * num_shards
    labels = 2 * key_shards.astype(np.min_scalar_type(drop_label))
    labels[candidates] = drop_label
    labels[retained] = (
        2
        * (
            (key_shards[retained] + equals_previous * np.arange(len(retained)))
            % num_shards
        )
        + is_duplicate
    )
    sizes = np.bincount(labels)[:drop_label]
    used_labels = np.flatnonzero(sizes)
    sorted_entries = entries.take(np.argsort(labels, kind="stable"), axis=0)
    payloads = [
        chunk.tobytes()
        for chunk in np.split(sorted_entries, np.cumsum(sizes[used_labels]))[:-1]
    ]
    return pa.record_batch(
        {
            "shard": used_labels // 2,
            "settled": used_labels % 2 == 1,
            "entries": payloads,
        }
    )


def find_duplicate_key_entries(
    texts: DataFrame,
    extract_entries: Callable[[pa.RecordBatch], Sequence[np.ndarray]],
    columns: Sequence[str],
    max_entries: int,
    distinct: bool = False,
) -> DataFrame:
    """Return the entries whose key occurs more than once across ``texts``.

    ``extract_entries`` maps a batch to one array of 64-bit integers per name in ``columns``; the first holds the
    keys, which must be evenly distributed. ``max_entries`` is an upper bound on the entry count, used to size the
    shards so that each fits in a task. With ``distinct``, identical entries count only once, although the result
    may still repeat them.
    """
    shuffle_partitions = int(
        texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_shards = max(math.ceil(max_entries / _ENTRIES_PER_SHARD), shuffle_partitions)

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        parts = (
            np.stack(extract_entries(batch), axis=1, dtype="<i8", casting="unsafe")
            for batch in rebatch_by_bytes(batches)
        )
        return (
            _partition_entries(entries, num_shards, distinct)
            for entries in _coalesce_arrays(parts)
        )

    def find_duplicates(shard: pa.Table) -> pa.Table:
        def unpack_entries(mask: np.ndarray) -> np.ndarray:
            return np.frombuffer(
                b"".join(shard["entries"].filter(mask).to_numpy()), "<i8"
            ).reshape(-1, len(columns))

        is_confirmed = shard["settled"].to_numpy()
        duplicates = unpack_entries(is_confirmed)
        candidates = unpack_entries(~is_confirmed)
        maybe_duplicate = _flag_possible_duplicates(
            np.concatenate([candidates[:, 0], duplicates[:, 0]])
        )[: len(candidates)]
        if len(candidates := candidates.compress(maybe_duplicate, axis=0)):
            order, _, is_duplicate = _by_key(candidates, distinct)
            is_duplicate |= np.isin(candidates[order, 0], duplicates[:, 0])
            duplicates = np.concatenate([duplicates, candidates[order[is_duplicate]]])
        return pa.table(list(duplicates.T), list(columns))

    payloads = texts.mapInArrow(
        partition_batches, "shard bigint, settled boolean, entries binary"
    )
    return payloads.groupBy("shard").applyInArrow(
        find_duplicates, ", ".join(f"{name} bigint" for name in columns)
    )
