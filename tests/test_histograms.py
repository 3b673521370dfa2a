"""Test per-task histogram aggregation for gradient boosting against a row-by-row reference."""

import numpy as np
import pyarrow as pa
import pytest

from meterlake.ml import histograms
from meterlake.ml.histograms import Block, GrowingTree
from meterlake.ml.trees import BINS, Tree, build_split_columns

WIDTHS = [256, 2, 9, 256, 4, 26, 100, 3]


def _make_random_tree(rng: np.random.Generator, num_leaves: int) -> Tree:
    columns = rng.integers(2 * len(WIDTHS), size=num_leaves - 1).tolist()
    splits = [
        (
            int(rng.integers(new_leaf)),
            column,
            int(rng.integers(-1, WIDTHS[column % len(WIDTHS)] - 1)),
        )
        for new_leaf, column in enumerate(columns, 1)
    ]
    return Tree(splits, rng.normal(size=num_leaves))


def _make_random_block(
    rng: np.random.Generator, num_train: int, num_holdout: int
) -> Block:
    num_rows = num_train + num_holdout
    bins = np.uint8([rng.integers(width, size=num_rows) for width in WIDTHS])
    keys = rng.integers(2**32, size=num_rows, dtype=np.uint32)
    return Block(
        bins, rng.normal(size=num_rows), keys, np.arange(num_rows) >= num_train
    )


def _make_random_partial_tree(
    rng: np.random.Generator, num_leaves: int, row_fraction: float = 1.0
) -> GrowingTree:
    features = np.sort(rng.permutation(len(WIDTHS))[:6])
    salt = rng.integers(2**32, dtype=np.uint32)
    open_leaves = rng.permutation(num_leaves)[: num_leaves - num_leaves // 3].tolist()
    return GrowingTree(
        _make_random_tree(rng, num_leaves),
        features,
        salt,
        row_fraction,
        open_leaves,
        depth=0,
    )


def _traverse_tree(tree: Tree, bins: np.ndarray) -> np.ndarray:
    columns = np.concatenate([bins, bins - np.uint8(1)])
    leaf_ids = np.zeros(bins.shape[1], int)
    for new_leaf, (leaf, column, threshold) in enumerate(tree.splits, 1):
        leaf_ids[(leaf_ids == leaf) & (columns[column] > threshold)] = new_leaf
    return leaf_ids


@pytest.mark.parametrize("leaves", [1, 2, 63, 256, 300])
@pytest.mark.parametrize("rows", [0, 1, 1001])
def test_leaf_assignment_matches_reference_traversal(leaves, rows):
    rng = np.random.default_rng(leaves)
    tree = _make_random_tree(rng, leaves)
    bins = _make_random_block(rng, rows, 0).bins
    assert (
        tree.leaves(build_split_columns(bins)).tolist()
        == _traverse_tree(tree, bins).tolist()
    )


@pytest.mark.parametrize("row_fraction", [1.0, 0.6])
def test_combined_aggregation_matches_per_tree_histograms(monkeypatch, row_fraction):
    monkeypatch.setattr(histograms, "_SPAN_BLOCKS", 2)
    rng = np.random.default_rng(1)
    blocks = [
        _make_random_block(rng, 900, 99),
        _make_random_block(rng, 500, 0),
        _make_random_block(rng, 0, 7),
    ]
    finished_tree = _make_random_tree(rng, 9)
    growing_trees = [
        _make_random_partial_tree(rng, num_leaves, row_fraction)
        for num_leaves in (256, 40, 16, 7, 4, 2, 1)
    ]
    growing_trees[0], growing_trees[3] = (
        growing_trees[index]._replace(open_leaves=[]) for index in (0, 3)
    )
    errors, totals = histograms.aggregate_blocks(
        blocks, [finished_tree], growing_trees, WIDTHS
    )

    bins, residuals, keys, is_holdout = (
        np.concatenate(parts, axis=-1) for parts in zip(*blocks)
    )
    residuals -= finished_tree.values[_traverse_tree(finished_tree, bins)]
    np.testing.assert_allclose(
        errors,
        [np.bincount(is_holdout, loss(residuals)) for loss in (np.abs, np.square)],
    )
    for growing_tree, tree_totals in zip(
        growing_trees,
        histograms.split_totals_by_tree(totals, growing_trees),
        strict=True,
    ):
        leaf_ids = _traverse_tree(growing_tree.tree, bins)
        is_sampled = ~is_holdout & (keys * growing_tree.salt < row_fraction * 2**32)
        expected = np.zeros((len(WIDTHS), len(growing_tree.tree.values), BINS), complex)
        for feature_histogram, column in zip(expected, bins):
            np.add.at(
                feature_histogram,
                (leaf_ids[is_sampled], column[is_sampled]),
                1 + 1j * residuals[is_sampled],
            )
        leaf_totals, histogram = growing_tree.divide(tree_totals)
        np.testing.assert_allclose(leaf_totals, expected[0].sum(axis=1), atol=1e-8)
        np.testing.assert_allclose(
            histogram,
            expected[growing_tree.features][:, growing_tree.open_leaves],
            atol=1e-8,
        )
        residuals -= growing_tree.tree.values[leaf_ids]


def test_small_trees_and_low_cardinality_features_are_aggregated_together(monkeypatch):
    rng = np.random.default_rng(2)
    feature_groups = []
    by_bins = histograms._ResidualAccumulator.by_bins
    monkeypatch.setattr(
        histograms._ResidualAccumulator,
        "by_bins",
        lambda *args: feature_groups.append(args[1]) or by_bins(*args),
    )
    histograms.aggregate_blocks(
        [_make_random_block(rng, 100, 0)],
        [],
        [_make_random_partial_tree(rng, num_leaves) for num_leaves in (16, 8, 4, 2, 1)],
        WIDTHS,
    )
    assert feature_groups == [[0], [3], [6, 1], [5, 2], [4, 7]]


def test_pack_blocks_does_not_materialize_the_partition(monkeypatch):
    monkeypatch.setattr(histograms, "_BLOCK_ROWS", 25)
    row_ids = np.arange(110)
    table = pa.table(
        {
            "residual": row_ids / 2,
            "key": row_ids,
            "held": row_ids % 3 == 0,
            "fare": row_ids / 1,
        }
    )
    batches = iter(table.to_batches(10))
    next(histograms.pack_blocks(batches, [[50.5]]))
    assert len(list(batches)) == 8

    blocks = list(
        histograms._blocks(histograms.pack_blocks(table.to_batches(60), [[50.5]]))
    )
    assert [len(block.keys) for block in blocks] == [25, 25, 25, 25, 10]
    packed_rows = [
        row
        for block in blocks
        for row in zip(block.keys, block.residuals, block.held, block.bins[0])
    ]
    assert sorted(packed_rows) == [
        (row_id, row_id / 2, row_id % 3 == 0, 1 + (row_id > 50))
        for row_id in range(110)
    ]


def test_chunked_aggregation_matches_unchunked(monkeypatch):
    rng = np.random.default_rng(3)
    blocks = [_make_random_block(rng, 900, 99)]
    growing_trees = [
        _make_random_partial_tree(rng, num_leaves, 0.6) for num_leaves in (40, 7, 1)
    ]
    unchunked = histograms.aggregate_blocks(blocks, [], growing_trees, WIDTHS)
    monkeypatch.setattr(histograms, "_PIECE_ROWS", 128)
    np.testing.assert_equal(
        histograms.aggregate_blocks(blocks, [], growing_trees, WIDTHS), unchunked
    )


@pytest.mark.parametrize("row_fraction", [1.0, 0.6])
def test_histograms_cover_only_sampled_rows_in_open_leaves(monkeypatch, row_fraction):
    rng = np.random.default_rng(4)
    results = []
    by_bins = histograms._ResidualAccumulator.by_bins
    monkeypatch.setattr(
        histograms._ResidualAccumulator,
        "by_bins",
        lambda *args: results.append(by_bins(*args)) or results[-1],
    )
    balanced_tree = Tree([(0, 0, 127), (0, 3, 127), (1, 3, 127)], np.zeros(4))
    growing_tree = _make_random_partial_tree(rng, 4, row_fraction)._replace(
        tree=balanced_tree, open_leaves=[3, 1]
    )
    histograms.aggregate_blocks(
        [_make_random_block(rng, 500, 0)], [], [growing_tree], WIDTHS
    )
    assert {len(counts) for counts, _ in results} == {2}
