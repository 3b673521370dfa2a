"""Variable-length sequences stored in a flat NumPy array, for vectorised processing within a task."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(
        ends[-1] if len(ends) else 0
    )


def coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by at least one half-open interval."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> Self:
        """Split ``values`` into consecutive rows of the given lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_lists(cls, list_array: pa.Array) -> Self:
        """Build a ragged array from an Arrow list array. Null lists become empty rows."""
        lengths = list_array.value_lengths().fill_null(0).to_numpy()
        return cls.of_lengths(
            list_array.flatten().to_numpy(zero_copy_only=False), lengths
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def starts(self) -> np.ndarray:
        """The start offset of each row in ``values``."""
        return self.offsets[:-1]

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def places(self) -> np.ndarray:
        """Return the position of each value within its row."""
        return concat_ranges(np.zeros(len(self), np.int64), self.lengths)

    def holding(self, values: np.ndarray) -> Self:
        """Return a ragged array with the same offsets and the given values."""
        return type(self)(values, self.offsets)

    def take(self, row_indices: np.ndarray) -> Self:
        """Select rows by index, in the given order."""
        starts = self.offsets[row_indices]
        lengths = self.offsets[row_indices + 1] - starts
        return self.of_lengths(self.values[concat_ranges(starts, lengths)], lengths)

    def where(self, mask: np.ndarray) -> Self:
        """Filter the values by ``mask``, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return type(self)(self.values[indices], np.searchsorted(indices, self.offsets))

    def sums(self) -> np.ndarray:
        """Return the sum of each row."""
        totals = np.zeros(len(self), np.result_type(self.values, np.int64))
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            self.values, self.starts[non_empty], dtype=totals.dtype
        )
        return totals

    def runs(self) -> tuple[Self, Self]:
        """For boolean rows, return the first and last index in ``values`` of each run of true values."""
        continues_run = np.zeros(len(self.values) + 1, bool)
        continues_run[1:-1] = self.values[:-1] & self.values[1:]
        continues_run[self.offsets] = False
        indices = self.holding(np.arange(len(self.values)))
        return indices.where(self.values & ~continues_run[:-1]), indices.where(
            self.values & ~continues_run[1:]
        )

    def to_lists(self, values: pa.Array | None = None) -> pa.Array:
        """Convert to an Arrow list array, optionally substituting ``values`` with the same offsets."""
        return pa.ListArray.from_arrays(
            self.offsets.astype(np.int32), self.values if values is None else values
        )
