"""Executor-side permutation importance for boosted trees: permute each feature and sum the error increase."""

import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from meterlake.ml.trees import (
    Tree,
    rebatch_by_rows,
    build_split_columns,
    sum_tree_predictions,
    to_bins,
)

# Pickle this module by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ERROR_INCREASE_SCHEMA = "at bigint, first_repeats bigint, judged bigint, rise double"

_BATCH_ROWS = 65_536


def sum_rises(
    batches: Iterable[pa.RecordBatch],
    base: float,
    edges: Sequence[Sequence[float]],
    trees: Sequence[Tree],
) -> Iterator[pa.RecordBatch]:
    """Reduce ``(tip, repeat, own, donor)`` rows to one ``ERROR_INCREASE_SCHEMA`` row per batch and feature index ``at``.

    Each row is binned once and rescored only if the donor value falls in a different bin, since its prediction
    cannot change otherwise. Rows with a null tip are not scored or counted in ``judged``.
    """
    used_features = {
        column % len(edges) for tree in trees for _, column, _ in tree.splits
    }

    def compute_absolute_errors(tips: np.ndarray, bins: np.ndarray) -> np.ndarray:
        return np.abs(
            tips - (base + sum_tree_predictions(trees, build_split_columns(bins)))
        )

    for batch in rebatch_by_rows(batches, _BATCH_ROWS):
        labeled = batch.filter(batch["tip"].is_valid())
        counts = {
            "first_repeats": np.count_nonzero(batch["repeat"].to_numpy() == 0),
            "judged": len(labeled),
        }
        tips = labeled["tip"].to_numpy()
        original_bins, donor_bins = (
            to_bins(labeled[name].flatten(), edges) for name in ("own", "donor")
        )
        baseline_errors = compute_absolute_errors(tips, original_bins)
        error_increases = []
        for feature_index in range(len(edges)):
            permuted_errors = baseline_errors.copy()
            if feature_index in used_features:
                changed_rows = np.flatnonzero(
                    original_bins[feature_index] != donor_bins[feature_index]
                )
                permuted_bins = original_bins.take(changed_rows, axis=1)
                permuted_bins[feature_index] = donor_bins[feature_index, changed_rows]
                permuted_errors[changed_rows] = compute_absolute_errors(
                    tips[changed_rows], permuted_bins
                )
            error_increases.append(
                {
                    "at": feature_index,
                    **counts,
                    "rise": (permuted_errors - baseline_errors).sum(),
                }
            )
        yield pa.RecordBatch.from_pylist(error_increases)
