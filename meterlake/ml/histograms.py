"""Executor-side logic for a boosting pass: aggregate each partition's residuals into histograms."""

import math
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle

from meterlake.ml.trees import (
    BINS,
    SplitColumns,
    Tree,
    rebatch_by_rows,
    build_split_columns,
    sum_tree_predictions,
    to_bins,
)

# Pickle this module by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOTALS = "sapling bigint, task bigint, errors array<double>, totals binary"

# Trees are evaluated on bitmaps (one bit per row), so it takes this many rows to amortize per-split call overhead.
_BLOCK_ROWS = 262_144
# Number of blocks (about 30 MB in total) held in memory and aggregated together.
_SPAN_BLOCKS = 4
# Aggregation uses at least eight bytes per row; chunks of this many rows fit in the CPU cache.
_PIECE_ROWS = 32_768
# Enough for the five newest growing trees. Histograms for more would not fit in the CPU cache.
_MOST_COMBINATIONS = 1024


class GrowingTree(NamedTuple):
    """A partially built tree with its feature subset, row-sampling salt (an odd number) and splittable leaves."""

    tree: Tree
    features: np.ndarray
    salt: np.uint32
    row_fraction: float
    open_leaves: list[int]
    depth: int

    @property
    def cells(self) -> int:
        """The length of this tree's totals array."""
        return len(self.tree.values) + len(self.features) * len(self.open_leaves) * BINS

    @property
    def states(self) -> int:
        """The number of possible row states, where a state encodes the row's leaf and whether it is sampled."""
        return len(self.tree.values) * (1 if self.row_fraction == 1 else 2)

    def divide(self, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split ``totals`` into per-leaf totals and a histogram indexed by feature, open leaf and bin.

        Each total is a complex number: the real part is the row count and the imaginary part is the residual sum.
        """
        leaf_totals, histogram = np.split(totals, [len(self.tree.values)])
        return leaf_totals, histogram.reshape(
            len(self.features), len(self.open_leaves), BINS
        )


def split_totals_by_tree(
    totals: np.ndarray, saplings: Sequence[GrowingTree]
) -> list[np.ndarray]:
    """Split the totals of a pass into one view per growing tree."""
    return np.split(
        totals, np.cumsum([growing_tree.cells for growing_tree in saplings])[:-1]
    )


class Block(NamedTuple):
    """The bins, residuals, random keys and holdout flags for up to ``_BLOCK_ROWS`` rows.

    A block is stored as a single Spark row to avoid per-row conversion to Python on every pass. Holdout rows
    are sorted last.
    """

    bins: np.ndarray
    residuals: np.ndarray
    keys: np.ndarray
    held: np.ndarray


def _serialize_block(block: Block) -> pa.RecordBatch:
    """Serialize to one row of binary columns, uncompressed: blocks compress poorly and this allows zero-copy reads."""
    return pa.record_batch(
        {name: [values.tobytes()] for name, values in block._asdict().items()}
    )


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    dtypes = np.uint8, np.float64, np.uint32, np.bool_
    for row in (row for batch in batches for row in zip(*batch.columns)):
        bins, residuals, keys, is_holdout = (
            np.frombuffer(value.as_buffer(), dtype) for value, dtype in zip(row, dtypes)
        )
        yield Block(bins.reshape(-1, len(residuals)), residuals, keys, is_holdout)


def pack_blocks(
    batches: Iterable[pa.RecordBatch], edges: Sequence[Sequence[float]]
) -> Iterator[pa.RecordBatch]:
    """Pack a partition of ``(residual, key, held, features...)`` rows into blocks, one in memory at a time."""
    for rows in rebatch_by_rows(batches, _BLOCK_ROWS):
        rows = rows.take(
            np.argsort(rows["held"].to_numpy(zero_copy_only=False), stable=True)
        )
        residuals, keys, is_holdout = (
            column.to_numpy(zero_copy_only=False) for column in rows.columns[:3]
        )
        yield _serialize_block(
            Block(
                to_bins(rows.columns[3:], edges),
                residuals,
                keys.astype(np.uint32),
                is_holdout,
            )
        )


def subtract_trees(
    batches: Iterable[pa.RecordBatch], trees: Sequence[Tree]
) -> Iterator[pa.RecordBatch]:
    """Subtract the predictions of ``trees`` from each block's residuals."""
    for block in _blocks(batches):
        residuals = block.residuals - sum_tree_predictions(
            trees, build_split_columns(block.bins)
        )
        yield _serialize_block(block._replace(residuals=residuals))


def _bundle_features(features: Iterable[int], widths: Sequence[int]) -> list[list[int]]:
    """Group low-cardinality features into bundles whose joint bin index fits in one byte."""
    bundles: list[list[int]] = []
    for feature in sorted(features, key=lambda feature: (-widths[feature], feature)):
        for bundle in bundles:
            if math.prod(widths[member] for member in bundle) * widths[feature] <= BINS:
                bundle.append(feature)
                break
        else:
            bundles.append([feature])
    return bundles


class _TreeGroup:
    """Consecutive growing trees that share a single aggregation over the rows.

    Rows are grouped by the *combination* of their states across all the trees. Within a combination, the residuals
    for any two trees differ by a constant, so each tree's totals can be derived from those of the first.
    """

    def __init__(self, saplings: Sequence[GrowingTree], widths: Sequence[int]) -> None:
        self._saplings, self._widths = saplings, widths
        # These arrays have one row per tree and one column per combination.
        states = np.indices([growing_tree.states for growing_tree in saplings]).reshape(
            len(saplings), -1
        )
        leaf_counts = np.array(
            [[len(growing_tree.tree.values)] for growing_tree in saplings]
        )
        leaf_values = [
            growing_tree.tree.values[leaves]
            for growing_tree, leaves in zip(saplings, states % leaf_counts)
        ]
        *self._explained_before, self.explained = np.cumsum(
            [np.zeros(states.shape[1]), *leaf_values], axis=0
        )
        self._states = states
        self._is_open = np.any(
            [
                np.isin(tree_states, growing_tree.open_leaves)
                for growing_tree, tree_states in zip(saplings, states)
            ],
            axis=0,
        )

    def combinations(self, columns: SplitColumns, keys: np.ndarray) -> np.ndarray:
        """Return each row's combination ID. A state is the leaf index, offset by the leaf count if not sampled."""
        combinations = np.zeros(columns.rows, np.min_scalar_type(len(self.explained)))
        for growing_tree in self._saplings:
            combinations *= growing_tree.states
            combinations += growing_tree.tree.leaves(columns)
            if growing_tree.row_fraction < 1:
                is_out_of_bag = keys * growing_tree.salt >= math.ceil(
                    growing_tree.row_fraction * 2**32
                )
                combinations += is_out_of_bag * combinations.dtype.type(
                    len(growing_tree.tree.values)
                )
        return combinations

    def totals(
        self, blocks: Sequence[Block], combinations: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Compute totals for every tree in the group from training blocks holding the first tree's residuals."""
        accumulator = _ResidualAccumulator(blocks, combinations, self._is_open)
        totals = np.zeros(
            sum(growing_tree.cells for growing_tree in self._saplings), np.complex128
        )
        outputs_by_feature: dict[int, list[tuple[np.ndarray, slice]]] = {}
        members, shifts = [], []
        totals_by_tree = split_totals_by_tree(totals, self._saplings)
        for growing_tree, states, prior_predictions, tree_totals in zip(
            self._saplings, self._states, self._explained_before, totals_by_tree
        ):
            leaf_totals, histogram = growing_tree.divide(tree_totals)
            leaf_mask = (
                states[accumulator.occurring] == np.arange(len(leaf_totals))[:, None]
            )
            leaf_shifts = leaf_mask * prior_predictions[accumulator.occurring]
            leaf_totals[:] = _aggregate_leaf_totals(
                leaf_mask, leaf_shifts, *accumulator.overall
            )
            for feature, feature_histogram in zip(
                growing_tree.features.tolist() if growing_tree.open_leaves else (),
                histogram,
            ):
                outputs_by_feature.setdefault(feature, []).append(
                    (
                        feature_histogram,
                        slice(len(members), len(members) + len(feature_histogram)),
                    )
                )
            members.extend(leaf_mask[growing_tree.open_leaves][:, accumulator.binned])
            shifts.extend(leaf_shifts[growing_tree.open_leaves][:, accumulator.binned])

        aggregate_by_leaf = self._gathering(np.array(members, float), np.array(shifts))
        for bundle in _bundle_features(outputs_by_feature, self._widths):
            shape = [self._widths[feature] for feature in bundle]
            joint_histogram = aggregate_by_leaf(
                *accumulator.by_bins(bundle, shape)
            ).reshape(-1, *shape)
            for feature in bundle:
                marginal_histogram = joint_histogram.sum(
                    tuple(
                        axis for axis, other in enumerate(bundle, 1) if other != feature
                    )
                )
                for feature_histogram, leaf_slice in outputs_by_feature[feature]:
                    feature_histogram[:, : self._widths[feature]] = marginal_histogram[
                        leaf_slice
                    ]
        return totals

    def _gathering(
        self, members: np.ndarray, shifts: np.ndarray
    ) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Return a function that aggregates combination totals by leaf. A single tree only needs them reordered."""
        if len(self._saplings) == 1 and members.shape == (len(members), len(members)):
            order = members.argmax(axis=1)
            return lambda rows, sums: (rows + 1j * sums)[order]
        return partial(_aggregate_leaf_totals, members, shifts)


def _aggregate_leaf_totals(
    members: np.ndarray, shifts: np.ndarray, rows: np.ndarray, sums: np.ndarray
) -> np.ndarray:
    """Aggregate per-combination row counts and residual sums by leaf, subtracting ``shifts`` from each residual."""
    return members @ rows + 1j * (members @ sums - shifts @ rows)


class _ResidualAccumulator:
    """Accumulates the row count and residual sum for each combination present in the data.

    Each row is bit-packed into one integer: a count of 1 in the high bits and its fixed-point residual in the low
    bits, which are wide enough for the sum of all residuals. A single sum per cell therefore yields both values.

    Only combinations with an open leaf (``binned``) get their own histogram. The rest share a trailing dummy one.
    """

    def __init__(
        self,
        blocks: Sequence[Block],
        combinations: Sequence[np.ndarray],
        is_open: np.ndarray,
    ) -> None:
        self._blocks = blocks
        self._lower_bits = 62 - sum(map(len, combinations)).bit_length()
        abs_residual_sum = sum(np.abs(block.residuals).sum() for block in blocks)
        self._step = 2.0 ** (math.frexp(4 * abs_residual_sum + 1)[1] - self._lower_bits)
        count_increment = 1 << self._lower_bits
        scale = 1 / self._step
        self._amounts = [
            np.rint(block.residuals * scale).astype(np.int64) + count_increment
            for block in blocks
        ]

        packed_totals = np.zeros(len(is_open), np.int64)
        for combination_ids, packed_values in zip(combinations, self._amounts):
            np.add.at(packed_totals, combination_ids.astype(np.intp), packed_values)
        self.occurring = np.flatnonzero(packed_totals)
        self.overall = self._rows_and_sums(packed_totals[self.occurring])
        self.binned = is_open[self.occurring]
        self._spare = np.count_nonzero(self.binned) * BINS
        offsets = np.full(len(is_open), self._spare, np.min_scalar_type(self._spare))
        offsets[self.occurring[self.binned]] = np.arange(0, self._spare, BINS)
        self._first_cells = [
            offsets.take(combination_ids) for combination_ids in combinations
        ]

    def by_bins(
        self, features: Sequence[int], widths: Sequence[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return row counts and residual sums per combination and joint bin of a feature bundle."""
        packed_totals = np.zeros(self._spare + BINS, np.int64)
        for block, offsets, packed_values in zip(
            self._blocks, self._first_cells, self._amounts
        ):
            bins = block.bins[features[0]]
            for feature, width in zip(features[1:], widths[1:]):
                bins = bins * width + block.bins[feature]
            np.add.at(packed_totals, (offsets + bins).astype(np.intp), packed_values)
        return self._rows_and_sums(
            packed_totals.reshape(-1, BINS)[:-1, : math.prod(widths)]
        )

    def _rows_and_sums(
        self, packed_totals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        counts = (packed_totals + (1 << (self._lower_bits - 1))) >> self._lower_bits
        return (
            counts.astype(float),
            (packed_totals - (counts << self._lower_bits)) * self._step,
        )


def _group_trees(
    saplings: Sequence[GrowingTree], widths: Sequence[int]
) -> list[_TreeGroup]:
    """Group consecutive growing trees, starting from the newest, while capping the combinations per group."""
    groups: list[list[GrowingTree]] = []
    for growing_tree in reversed(saplings):
        if (
            not groups
            or math.prod(member.states for member in groups[0]) * growing_tree.states
            > _MOST_COMBINATIONS
        ):
            groups.insert(0, [])
        groups[0].insert(0, growing_tree)
    return [_TreeGroup(group, widths) for group in groups]


def aggregate_blocks(
    blocks: Iterable[Block],
    finished: Sequence[Tree],
    saplings: Sequence[GrowingTree],
    widths: Sequence[int],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the error sums after applying the ``finished`` trees, and the totals for all growing trees.

    Absolute and squared errors are summed separately for training and holdout rows. The totals for each tree in
    ``saplings`` use the residuals left by the preceding growing trees at their current depth.
    ``widths`` is the number of bins per feature.
    """
    tree_groups = _group_trees(saplings, widths)
    errors = np.zeros((2, 2))
    totals = np.zeros(
        sum(growing_tree.cells for growing_tree in saplings), np.complex128
    )
    for block_batch in batched(blocks, _SPAN_BLOCKS):
        train_chunks, combinations = [], []
        for block in block_batch:
            columns, train_count = build_split_columns(block.bins), np.count_nonzero(
                ~block.held
            )
            residuals = block.residuals - sum_tree_predictions(finished, columns)
            errors += [
                (loss[:train_count].sum(), loss[train_count:].sum())
                for loss in (np.abs(residuals), np.square(residuals))
            ]
            combinations_by_group = [
                group.combinations(columns, block.keys) for group in tree_groups
            ]
            for start in range(0, max(train_count, 1), _PIECE_ROWS):
                chunk_slice = slice(start, min(start + _PIECE_ROWS, train_count))
                train_chunks.append(
                    Block(
                        *(
                            values[..., chunk_slice]
                            for values in block._replace(residuals=residuals)
                        )
                    )
                )
                combinations.append(
                    [
                        combination_ids[chunk_slice]
                        for combination_ids in combinations_by_group
                    ]
                )
        group_totals = []
        for group, combinations_by_chunk in zip(tree_groups, zip(*combinations)):
            group_totals.append(group.totals(train_chunks, combinations_by_chunk))
            for block, combination_ids in zip(train_chunks, combinations_by_chunk):
                np.subtract(
                    block.residuals,
                    group.explained.take(combination_ids),
                    block.residuals,
                )
        totals += np.concatenate(group_totals)
    return errors, totals


def _serialize_totals(
    sapling: int, task: int, errors: np.ndarray, totals: np.ndarray
) -> pa.RecordBatch:
    """Serialize one ``TOTALS`` row. Histograms are sparse and compress to about a fifth of their size."""
    compressed = pa.compress(totals.astype(np.complex64), "lz4", asbytes=True)
    return pa.record_batch(
        {
            "sapling": [sapling],
            "task": [task],
            "errors": [errors.ravel()],
            "totals": [compressed],
        }
    )


def total_blocks(
    batches: Iterable[pa.RecordBatch],
    finished: Sequence[Tree],
    saplings: Sequence[GrowingTree],
    widths: Sequence[int],
) -> Iterator[pa.RecordBatch]:
    """Reduce a partition to one ``TOTALS`` row per growing tree using :func:`aggregate_blocks`."""
    errors, totals = aggregate_blocks(_blocks(batches), finished, saplings, widths)
    for tree_index, tree_totals in enumerate(split_totals_by_tree(totals, saplings)):
        yield _serialize_totals(
            tree_index, TaskContext.get().partitionId(), errors, tree_totals
        )


def add_totals(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Sum ``TOTALS`` rows per growing tree, yielding the tree index, first task ID, errors and totals.

    The input must be sorted by tree and task. The fixed order makes the floating-point sums deterministic.
    """
    rows = (
        row
        for batch in batches
        for i in range(len(batch))
        for row in batch.slice(i, 1).to_pylist()
    )
    for tree_index, tree_rows in groupby(rows, itemgetter("sapling")):
        task_ids = []
        errors = np.float64(0)
        totals = np.complex128(0)
        for row in tree_rows:
            task_ids.append(row["task"])
            errors += np.array(row["errors"])
            decompressed = pa.input_stream(
                pa.py_buffer(row["totals"]), compression="lz4"
            ).read()
            totals += np.frombuffer(decompressed, np.complex64)
        yield tree_index, task_ids[0], errors, totals


def merge_totals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce a sorted partition of ``TOTALS`` to one row per growing tree."""
    return (_serialize_totals(*sums) for sums in add_totals(batches))
