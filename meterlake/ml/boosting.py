"""Squared-error gradient boosting with early stopping, implemented as iterative Spark aggregations.

MLlib's ``GBTRegressor`` is not suitable here. It has no leaf limit, L2 penalty or missing-value support, and
it supports neither early-stopping patience nor warm starts, so adding patience would require refitting.

The rows stay distributed across the executors. In each pass, tasks aggregate their residuals into histograms,
Spark merges them, and the next splits are chosen from the result. Consecutive trees are pipelined one level
apart, so a single pass adds a level to all of them and finishes one. Their upper splits are chosen while earlier
trees still lack their deepest levels; their final splits and leaf values use the completed earlier trees.
"""

import math
import time
from collections.abc import Generator, Iterator, Sequence
from contextlib import ExitStack, closing, contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from meterlake.functions.numbers import nan_to_null
from meterlake.ml.histograms import (
    TOTALS,
    Block,
    GrowingTree,
    merge_totals,
    pack_blocks,
    subtract_trees,
    total_blocks,
)
from meterlake.ml.model import BoostedTrees, model_inputs
from meterlake.ml.settings import PRESETS, STOP_METRICS, BoostingSettings
from meterlake.ml.splitting import GROWTH_SCHEMA, apply_growth, choose_splits, init_tree
from meterlake.ml.trees import BINS, Tree, bin_count
from meterlake.operators.sampling import SAMPLE_KEY, with_sample_key
from meterlake.schemas import FEATURES, TARGET
from meterlake.session import session_settings, temporary_checkpoint

HOLDOUT_FRACTION = 0.1

# Each task produces a histogram of a few megabytes per pass, so avoid very small tasks.
_MIN_TASK_ROWS = 25_000
_MAX_TASK_ROWS = 2_000_000
_FEWEST_TASKS = 2
_TOTALS_PER_MERGE = 32
_OPEN_LEAVES_PER_TASK = 64

_MOST_SAPLINGS = 16
_TREES_PER_CHECKPOINT = 20
# Per task, a checkpoint costs about as much as applying this many splits to its rows plus this many extra rows.
_CHECKPOINT_SPLITS = 1_500
_CHECKPOINT_ROWS = 1_000_000

_BLOCKS = StructType([StructField(name, BinaryType()) for name in Block._fields])

# With Spark's default, a task would accumulate all its blocks in one growing buffer before sending any to Python.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BLOCK_BY_BLOCK = {_BATCH_SETTING: "4m"}


@dataclass(frozen=True)
class BoostedFit:
    """The model at the best round, with the training and holdout stop metric for every round that was run."""

    model: BoostedTrees
    settings: BoostingSettings
    train_curve: list[float]
    holdout_curve: list[float]
    train_rows: int
    holdout_rows: int
    seconds: float


def rounds_since_improvement(curve: Sequence[float]) -> list[int]:
    """Return, for each round, the number of rounds since the error last reached a new minimum."""
    stale_rounds: list[int] = []
    best_error = math.inf
    for error in curve:
        stale_rounds.append(
            0 if error < best_error or not stale_rounds else stale_rounds[-1] + 1
        )
        best_error = min(best_error, error)
    return stale_rounds


@dataclass(frozen=True)
class TrainingData:
    """Checkpointed blocks of binned rows, with residuals initialized to the tip minus the mean tip ``base``."""

    blocks: DataFrame
    tasks: int
    base: float
    edges: list[list[float]]
    train_rows: int
    fitted_rows: int
    held_rows: int
    seconds: float


@contextmanager
def prepared(
    train: DataFrame, seed: int, holdout: DataFrame | None = None
) -> Iterator[TrainingData]:
    """Bin the rows once for reuse by any number of fits inside the ``with`` block. Nulls are treated as missing.

    Rounds are evaluated on ``holdout`` if given, otherwise on a random 10% of ``train`` excluded from the fit.
    Rows are partitioned by a seeded sample key, so the model does not depend on the input's storage layout. Bin
    edges are quantiles of all rows used for fitting.
    """
    spark = train.sparkSession
    start_time = time.monotonic()
    train_rows = train.count()
    cores = spark.sparkContext.defaultParallelism
    tasks = max(
        _FEWEST_TASKS,
        min(cores, train_rows // _MIN_TASK_ROWS),
        math.ceil(train_rows / _MAX_TASK_ROWS),
    )

    def select_training_columns(df: DataFrame, is_holdout: bool) -> DataFrame:
        tip = F.when(F.abs(F.col(TARGET)) < math.inf, F.col(TARGET)).otherwise(
            F.raise_error("a row has no finite tip")
        )
        return df.select(
            tip.cast("double").alias(TARGET),
            F.lit(is_holdout).alias("held"),
            *model_inputs(),
        )

    if holdout is None:
        keyed_df = with_sample_key(
            select_training_columns(train, False), seed
        ).withColumn("held", F.col(SAMPLE_KEY) < HOLDOUT_FRACTION)
    else:
        keyed_df = with_sample_key(
            select_training_columns(train, False).union(
                select_training_columns(holdout, True)
            ),
            seed,
        )
    partitioned_df = (
        keyed_df.withColumn("key", F.xxhash64(SAMPLE_KEY))
        .drop(SAMPLE_KEY)
        .repartition(tasks, "key")
        .sortWithinPartitions("key")
    )
    is_train = ~F.col("held")
    probabilities = F.lit(np.arange(1, BINS - 1) / (BINS - 1))

    with ExitStack() as stack:
        with temporary_checkpoint(partitioned_df) as checkpointed_df:
            base, fitted_rows, holdout_rows, *quantiles = checkpointed_df.agg(
                F.avg(F.when(is_train, F.col(TARGET))),
                F.count_if(is_train),
                F.count_if("held"),
                *[
                    F.percentile_approx(
                        F.when(is_train, nan_to_null(name)), probabilities, 2000
                    )
                    for name in FEATURES
                ],
            ).first()
            if not fitted_rows or not holdout_rows:
                raise ValueError(
                    f"too few rows: {fitted_rows} to fit and {holdout_rows} held out to judge the rounds"
                )
            edges = [
                sorted(set(feature_quantiles or [])) for feature_quantiles in quantiles
            ]
            residuals_df = checkpointed_df.select(
                (F.col(TARGET) - base).alias("residual"), "key", "held", *FEATURES
            )
            packed_df = residuals_df.mapInArrow(
                partial(pack_blocks, edges=edges), _BLOCKS
            )
            blocks = stack.enter_context(temporary_checkpoint(packed_df)).persist()
        if spark.conf.get(_BATCH_SETTING, None) is None:
            stack.enter_context(session_settings(spark, _BLOCK_BY_BLOCK))
        yield TrainingData(
            blocks,
            tasks,
            base,
            edges,
            train_rows,
            fitted_rows,
            holdout_rows,
            time.monotonic() - start_time,
        )


def fit_prepared(data: TrainingData, settings: BoostingSettings) -> BoostedFit:
    """Train the tip model on prepared data. With early stopping, keep only the trees up to the best round."""
    start_time = time.monotonic()
    trees = []
    train_curve = []
    holdout_curve = []
    stale_rounds = 0
    with closing(_grow_trees(data, settings)) as tree_iter:
        for tree, errors in islice(tree_iter, settings.max_rounds):
            train_error_sum, holdout_error_sum = errors[
                STOP_METRICS.index(settings.stop_metric)
            ].tolist()
            trees.append(tree)
            train_curve.append(train_error_sum / data.fitted_rows)
            holdout_curve.append(holdout_error_sum / data.held_rows)
            if (
                settings.patience
                and (stale_rounds := rounds_since_improvement(holdout_curve)[-1])
                == settings.patience
            ):
                break
    model = BoostedTrees(data.base, data.edges, trees[: len(trees) - stale_rounds])
    seconds = data.seconds + time.monotonic() - start_time
    return BoostedFit(
        model,
        settings,
        train_curve,
        holdout_curve,
        data.train_rows,
        data.held_rows,
        seconds,
    )


def fit_boosted(
    train: DataFrame,
    settings: BoostingSettings = PRESETS["default"],
    holdout: DataFrame | None = None,
) -> BoostedFit:
    """Prepare the data with :func:`prepared` and train a single model with :func:`fit_prepared`."""
    with prepared(train, settings.seed, holdout) as data:
        return fit_prepared(data, settings)


def _grow_trees(
    data: TrainingData, settings: BoostingSettings
) -> Generator[tuple[Tree, np.ndarray]]:
    """Yield each finished tree with the error sums of the ensemble up to and including that tree.

    Every pass reapplies the trees finished since the residuals were last checkpointed. After a fixed number of
    trees, or once reapplying them has cost more than a checkpoint, a new checkpoint replaces the previous one.
    """
    rng = np.random.default_rng(settings.seed)
    blocks = data.blocks
    num_yielded = 0
    splits_applied = 0
    if settings.row_fraction == 1:
        # Keys are only used for row subsampling, so avoid transferring them on every pass.
        blocks = blocks.withColumn("keys", F.lit(b""))
    checkpoint_cost = _CHECKPOINT_SPLITS * (
        1 + _CHECKPOINT_ROWS * data.tasks / (data.fitted_rows + data.held_rows)
    )
    recent_trees: list[Tree] = []
    growing_trees: list[GrowingTree] = []
    with ExitStack() as stack:
        while True:
            if len(growing_trees) < _MOST_SAPLINGS:
                growing_trees.append(init_tree(settings, rng))
            errors, growing_trees = _deepened(
                blocks, data, recent_trees, growing_trees, settings
            )
            if len(recent_trees) > num_yielded:
                yield recent_trees[-1], errors
            splits_applied += sum(len(tree.splits) for tree in recent_trees)
            if (
                len(recent_trees) == _TREES_PER_CHECKPOINT
                or splits_applied > checkpoint_cost
            ):
                with stack.pop_all():
                    updated_df = blocks.mapInArrow(
                        partial(subtract_trees, trees=recent_trees), _BLOCKS
                    )
                    blocks, recent_trees, splits_applied = (
                        stack.enter_context(temporary_checkpoint(updated_df)).persist(),
                        [],
                        0,
                    )
            num_yielded = len(recent_trees)
            if not growing_trees[0].open_leaves:
                recent_trees.append(growing_trees.pop(0).tree)


def _repartition_totals(totals: DataFrame, tasks: int, task: Column) -> DataFrame:
    return totals.repartitionById(tasks, task.cast("int")).sortWithinPartitions(
        "sapling", "task"
    )


def _deepened(
    blocks: DataFrame,
    data: TrainingData,
    finished: Sequence[Tree],
    saplings: Sequence[GrowingTree],
    settings: BoostingSettings,
) -> tuple[np.ndarray, list[GrowingTree]]:
    """Run one pass; return the error sums after the ``finished`` trees, and the growing trees one level deeper.

    Totals are merged in stages to limit how many partial results a task receives per tree. The last stage chooses
    the splits, and only those are collected to the driver. The smallest fits skip that stage and collect the
    totals of their two tasks directly.
    """
    bin_counts = [bin_count(feature_edges) for feature_edges in data.edges]
    totals = blocks.mapInArrow(
        partial(total_blocks, finished=finished, saplings=saplings, widths=bin_counts),
        TOTALS,
    )
    split_fn = partial(choose_splits, saplings=saplings, settings=settings)
    if data.tasks == _FEWEST_TASKS:
        sorted_totals = totals.toArrow().sort_by(
            [("sapling", "ascending"), ("task", "ascending")]
        )
        return apply_growth(split_fn(sorted_totals.to_batches()), saplings)

    tasks_per_group = _TOTALS_PER_MERGE
    while data.tasks > tasks_per_group:
        totals = _repartition_totals(
            totals,
            math.ceil(data.tasks / tasks_per_group),
            F.col("task") / tasks_per_group,
        ).mapInArrow(merge_totals, TOTALS)
        tasks_per_group *= _TOTALS_PER_MERGE
    num_open_leaves = sum(len(growing_tree.open_leaves) for growing_tree in saplings)
    totals_by_tree = _repartition_totals(
        totals,
        min(len(saplings), 1 + num_open_leaves // _OPEN_LEAVES_PER_TASK),
        F.col("sapling"),
    )
    return apply_growth(
        totals_by_tree.mapInArrow(split_fn, GROWTH_SCHEMA).toArrow().to_batches(),
        saplings,
    )
