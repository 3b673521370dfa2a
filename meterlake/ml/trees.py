"""Regression trees over binned features, applied to a batch of rows at a time."""

import sys
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Bin 0 is reserved for missing values; the other bins are value ranges.
BINS = 256


def rebatch_by_rows(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Lazily regroup rows into batches of ``batch_size``. The last batch may be smaller."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += len(batch)
        if buffered_rows >= batch_size:
            combined, buffered_rows = (
                pa.concat_batches(buffer),
                buffered_rows % batch_size,
            )
            yield from (
                combined.slice(start, batch_size)
                for start in range(0, len(combined) - buffered_rows, batch_size)
            )
            buffer = [combined.slice(len(combined) - buffered_rows)]
    if buffered_rows:
        yield pa.concat_batches(buffer)


def bin_count(cuts: Sequence[float]) -> int:
    """Return the number of bins for a feature with these cut points, including the missing-value bin."""
    return len(cuts) + 2


def to_bins(
    features: Iterable[pa.Array], edges: Sequence[Sequence[float]]
) -> np.ndarray:
    """Map feature values to bin indices, stored as one byte per feature and row."""
    columns = (feature.to_numpy(zero_copy_only=False) for feature in features)
    binned = [
        np.where(np.isnan(values), 0, np.searchsorted(cuts, values) + 1)
        for values, cuts in zip(columns, edges)
    ]
    return np.array(binned, dtype=np.uint8)


class SplitColumns:
    """Evaluates split conditions on binned rows. Results are cached because trees share many conditions."""

    def __init__(self, bins: np.ndarray) -> None:
        self.rows = bins.shape[1]
        self._bins = bins
        self._answers: dict[tuple[int, int], np.ndarray] = {}

    def above(self, column: int, threshold: int) -> np.ndarray:
        """Return a packed bitmask of the rows whose ``column`` exceeds ``threshold``."""
        if (mask := self._answers.get((column, threshold))) is None:
            missing_right, feature = divmod(column, len(self._bins))
            if missing_right:
                mask = self.above(feature, threshold + 1) | ~self.above(feature, 0)
            else:
                mask = np.packbits(self._bins[feature] > threshold, bitorder="little")
            self._answers[column, threshold] = mask
        return mask


def build_split_columns(bins: np.ndarray) -> SplitColumns:
    """Expose each feature as two columns: one with missing values sorted first and one with them sorted last.

    A split's choice of column determines which side receives the missing values.
    """
    return SplitColumns(np.ascontiguousarray(bins))


class Tree(NamedTuple):
    """A regression tree, stored as ``(leaf, column, threshold)`` splits in creation order and a value per leaf.

    All rows start in leaf 0. Split ``n`` (1-based) moves the rows of its leaf whose column exceeds the
    threshold to the new leaf ``n``.
    """

    splits: Sequence[tuple[int, int, int]]
    values: np.ndarray

    def leaves(self, columns: SplitColumns) -> np.ndarray:
        """Return each row's leaf index. Uses a bitset per leaf, as splitting bitsets is faster than per-row lookups."""
        num_bits = len(self.splits).bit_length()
        masks = np.empty((2**num_bits, (columns.rows + 7) // 8), np.uint8)
        masks[0], masks[len(self.splits) + 1 :] = 255, 0
        mask_by_leaf = list(masks)
        for right_mask, (leaf, column, threshold) in zip(mask_by_leaf[1:], self.splits):
            mask_by_leaf[leaf] ^= np.bitwise_and(
                mask_by_leaf[leaf], columns.above(column, threshold), right_mask
            )

        # Rows in the upper half of the leaves have the top index bit set; OR the halves together to get the next bit.
        leaf_indices = np.zeros(columns.rows, np.min_scalar_type(len(self.splits)))
        for bit in reversed(range(num_bits)):
            masks, upper_masks = masks[: 2**bit], masks[2**bit :]
            masks |= upper_masks
            leaf_indices += leaf_indices
            leaf_indices += np.unpackbits(
                np.bitwise_or.reduce(upper_masks), count=columns.rows, bitorder="little"
            )
        return leaf_indices


def sum_tree_predictions(trees: Iterable[Tree], columns: SplitColumns) -> np.ndarray:
    """Sum the predictions of all trees for each row."""
    total = np.zeros(columns.rows)
    for tree in trees:
        total += tree.values.take(tree.leaves(columns))
    return total
