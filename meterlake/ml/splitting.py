"""Level-wise split finding from tree histograms, whose size depends on the settings rather than the data volume."""

import json
import sys
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from meterlake.ml.histograms import GrowingTree, add_totals
from meterlake.ml.settings import BoostingSettings
from meterlake.ml.trees import Tree
from meterlake.schemas import FEATURES

# Pickle this module by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

GROWTH_SCHEMA = "growth string"


def init_tree(settings: BoostingSettings, rng: np.random.Generator) -> GrowingTree:
    """Create a single-leaf tree with its own random subsample of features and rows."""
    num_features = max(1, round(settings.feature_fraction * len(FEATURES)))
    features = np.sort(rng.permutation(len(FEATURES))[:num_features])
    salt = rng.integers(2**32, dtype=np.uint32) | np.uint32(1)
    return GrowingTree(
        Tree([], np.zeros(1)),
        features,
        salt,
        settings.row_fraction,
        open_leaves=[0],
        depth=0,
    )


def _regularized_mean(
    counts_and_sums: np.ndarray, settings: BoostingSettings
) -> np.ndarray:
    """Return the mean residual, shrunk towards zero by the L2 penalty."""
    return counts_and_sums[1] / np.maximum(counts_and_sums[0] + settings.l2_penalty, 1)


def _leaf_gain(counts_and_sums: np.ndarray, settings: BoostingSettings) -> np.ndarray:
    """Return the reduction in regularized squared error for a leaf with these totals."""
    return counts_and_sums[1] * _regularized_mean(counts_and_sums, settings)


class _Split(NamedTuple):
    gain: float
    column: int
    threshold: int
    left_totals: np.ndarray


def _find_best_split(
    histogram: np.ndarray, features: np.ndarray, settings: BoostingSettings
) -> _Split:
    """Find the highest-gain split for a leaf, trying missing values on both sides.

    If a feature has no missing values in the leaf, missing values default to the child with more rows.
    """
    missing = histogram[:, :, :1]
    indices_with_missing = np.flatnonzero(missing[0])
    cumulative = histogram.cumsum(axis=2)
    parent = cumulative[:, :1, -1:]
    left = np.concatenate(
        [
            cumulative,
            cumulative[:, indices_with_missing] - missing[:, indices_with_missing],
        ],
        axis=1,
    )
    right = parent - left
    gains = (
        _leaf_gain(left, settings)
        + _leaf_gain(right, settings)
        - _leaf_gain(parent, settings)
    )
    gains[np.minimum(left[0], right[0]) < settings.min_leaf_rows] = 0
    row, last_bin = np.unravel_index(gains.argmax(), gains.shape)

    if row >= len(features):
        feature = features[indices_with_missing[row - len(features)]]
        missing_right = True
    else:
        feature = features[row]
        missing_right = (
            row not in indices_with_missing
            and right[0, row, last_bin] > left[0, row, last_bin]
        )
    # In a feature's second split column, missing values sort last, so all other bins shift down by one.
    column, threshold = (
        (feature + len(FEATURES), last_bin - 1)
        if missing_right
        else (feature, last_bin)
    )
    return _Split(
        gains[row, last_bin], int(column), int(threshold), left[:, row, last_bin]
    )


def grow_level(
    growing_tree: GrowingTree, totals: np.ndarray, settings: BoostingSettings
) -> GrowingTree:
    """Update the leaf values and add a level, splitting the highest-gain open leaves up to ``max_leaves``."""
    leaf_totals, histogram = (
        np.stack([part.real, part.imag]) for part in growing_tree.divide(totals)
    )
    best_splits = {
        leaf: _find_best_split(histogram[:, :, index], growing_tree.features, settings)
        for index, leaf in enumerate(growing_tree.open_leaves)
    }
    candidates = sorted(
        (leaf for leaf in best_splits if best_splits[leaf].gain > 0),
        key=lambda leaf: -best_splits[leaf].gain,
    )
    leaves, splits, children = list(leaf_totals.T), list(growing_tree.tree.splits), []
    for leaf in candidates[: settings.max_leaves - len(leaves)]:
        children += [leaf, len(leaves)]
        splits.append((leaf, best_splits[leaf].column, best_splits[leaf].threshold))
        leaves.append(leaves[leaf] - best_splits[leaf].left_totals)
        leaves[leaf] = best_splits[leaf].left_totals

    depth = growing_tree.depth + 1
    can_grow = len(leaves) < settings.max_leaves and depth != settings.max_depth
    splittable_leaves = [
        leaf
        for leaf in children
        if can_grow and leaves[leaf][0] >= 2 * settings.min_leaf_rows
    ]
    values = settings.learning_rate * _regularized_mean(np.array(leaves).T, settings)
    return growing_tree._replace(
        tree=Tree(splits, values), open_leaves=splittable_leaves, depth=depth
    )


def choose_splits(
    batches: Iterable[pa.RecordBatch],
    saplings: Sequence[GrowingTree],
    settings: BoostingSettings,
) -> Iterator[pa.RecordBatch]:
    """Reduce each tree's totals to one ``GROWTH_SCHEMA`` row holding its :func:`grow_level` update as JSON.

    ``batches`` may cover a subset of the trees, but must contain all totals for those trees.
    """
    for tree_index, _, errors, totals in add_totals(batches):
        updated = grow_level(saplings[tree_index], totals, settings)
        new_splits = updated.tree.splits[len(saplings[tree_index].tree.splits) :]
        payload = [
            tree_index,
            errors.tolist(),
            new_splits,
            updated.tree.values.tolist(),
            updated.open_leaves,
        ]
        yield pa.record_batch({"growth": [json.dumps(payload)]})


def apply_growth(
    batches: Iterable[pa.RecordBatch], saplings: Sequence[GrowingTree]
) -> tuple[np.ndarray, list[GrowingTree]]:
    """Apply the updates from :func:`choose_splits` and return the pass's error sums and the updated trees."""
    updates = sorted(
        json.loads(payload)
        for batch in batches
        for payload in batch["growth"].to_pylist()
    )
    updated_trees = []
    for growing_tree, (_, errors, new_splits, values, open_leaves) in zip(
        saplings, updates, strict=True
    ):
        tree = Tree(
            [*growing_tree.tree.splits, *map(tuple, new_splits)], np.array(values)
        )
        updated_trees.append(
            growing_tree._replace(
                tree=tree, open_leaves=open_leaves, depth=growing_tree.depth + 1
            )
        )
    return np.reshape(errors, (2, 2)), updated_trees
