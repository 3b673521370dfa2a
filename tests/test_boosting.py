"""Test gradient boosting against brute-force split search, its invariants, and MLlib's holdout accuracy."""

import json
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from meterlake.ml import boosting, trees
from meterlake.ml.baselines import build_heuristic_baseline
from meterlake.ml.importance import compute_permutation_importance, with_donor_features
from meterlake.ml.model import BoostedTrees
from meterlake.ml.scoring import compare_models, predict
from meterlake.ml.settings import BoostingSettings
from meterlake.ml.splitting import grow_level, init_tree
from meterlake.schemas import CHANNEL_COLUMNS, FEATURES, TARGET
from meterlake.session import session_settings, get_checkpoint_dir
from tests.builders import get_file_mtimes, get_physical_plan

pytestmark = pytest.mark.training

SETTINGS = BoostingSettings(
    learning_rate=0.3, max_rounds=100, max_leaves=11, min_leaf_rows=30, patience=4
)


def _generate_trips(num_rows: int, seed: int) -> pa.Table:
    """Generate trips whose tips scale with the fare and are higher at night or for null or high passenger counts."""
    rng = np.random.default_rng(seed)
    columns = {name: rng.random(num_rows) for name in FEATURES}
    columns["fare_amount"] = rng.uniform(3, 60, num_rows)
    columns["pickup_hour"] = rng.integers(0, 24, num_rows).astype(float)
    columns["passenger_count"] = rng.choice([1, 2, 6, np.nan], num_rows)
    columns["zone_trips"] = np.full(num_rows, np.nan)
    rate = np.where(columns["pickup_hour"] > 20, 0.3, 0.15)
    bonus = np.where(columns["passenger_count"] < 3, 0, 3)
    columns[TARGET] = (
        rate * columns["fare_amount"] + bonus + rng.normal(0, 0.5, num_rows)
    )
    return pa.table(
        {name: pa.array(columns[name], from_pandas=True) for name in CHANNEL_COLUMNS}
    )


def _predict_leaves(model: BoostedTrees, table: pa.Table) -> list[np.ndarray]:
    features = [table[name].combine_chunks().cast(pa.float32()) for name in FEATURES]
    return [
        tree.leaves(trees.build_split_columns(trees.to_bins(features, model.edges)))
        for tree in model.trees
    ]


@pytest.fixture(scope="module")
def fit(spark) -> boosting.BoostedFit:
    return boosting.fit_boosted(
        spark.createDataFrame(_generate_trips(3000, seed=1)), SETTINGS
    )


@pytest.mark.parametrize("seed", range(12))
def test_selected_split_maximizes_gain(seed):
    rng = np.random.default_rng(seed)
    bins = rng.choice(np.uint8([0, 1, 2, 7, 255][seed % 2 :]), (len(FEATURES), 200))
    residuals = rng.normal(size=200)
    histogram = [
        np.bincount(row, None, trees.BINS)
        + 1j * np.bincount(row, residuals, trees.BINS)
        for row in bins
    ]

    def score_split(goes_right: np.ndarray) -> float:
        sides = residuals[goes_right], residuals[~goes_right]
        is_valid = min(map(len, sides)) >= SETTINGS.min_leaf_rows
        return (
            sum(side.sum() ** 2 / (len(side) + SETTINGS.l2_penalty) for side in sides)
            if is_valid
            else 0
        )

    candidate_splits = [
        np.where(row == 0, missing_right, row > threshold)
        for row in bins
        for threshold in set(row)
        for missing_right in (False, True)
    ]
    stump = grow_level(
        init_tree(SETTINGS, rng), np.append(histogram[0].sum(), histogram), SETTINGS
    ).tree
    leaf_ids = stump.leaves(trees.build_split_columns(bins))
    assert score_split(leaf_ids == 1) == pytest.approx(
        max(map(score_split, candidate_splits))
    )


def test_leaf_values_and_loss_curves_match_sequential_boosting(spark, monkeypatch):
    monkeypatch.setattr(boosting, "_TREES_PER_CHECKPOINT", 6)
    train = _generate_trips(2000, seed=2)
    holdout = _generate_trips(500, seed=3)
    settings = replace(
        SETTINGS, max_rounds=15, patience=0, stop_metric="mae", l2_penalty=5.0
    )
    fit = boosting.fit_boosted(
        spark.createDataFrame(train), settings, holdout=spark.createDataFrame(holdout)
    )
    assert (fit.train_rows, fit.holdout_rows, len(fit.model.trees)) == (2000, 500, 15)

    residuals = train[TARGET].to_numpy() - train[TARGET].to_numpy().mean()
    for tree, leaves, error in zip(
        fit.model.trees, _predict_leaves(fit.model, train), fit.train_curve, strict=True
    ):
        counts = np.bincount(leaves, minlength=len(tree.values))
        assert 1 < np.count_nonzero(counts) <= settings.max_leaves
        assert counts[counts > 0].min() >= settings.min_leaf_rows
        assert tree.values == pytest.approx(
            0.3 * np.bincount(leaves, residuals, len(counts)) / (counts + 5), abs=1e-5
        )
        residuals = residuals - tree.values[leaves]
        assert error == pytest.approx(np.abs(residuals).mean())
    metrics = compare_models(
        {"boosted": fit.model}, spark.createDataFrame(holdout)
    ).first()
    assert metrics.mae == pytest.approx(fit.holdout_curve[-1], abs=1e-4)


def test_early_stopping_keeps_trees_up_to_best_round(fit):
    assert 0.07 < fit.holdout_rows / fit.train_rows < 0.13
    assert len(fit.model.trees) == np.argmin(fit.holdout_curve) + 1
    assert len(fit.holdout_curve) == len(fit.model.trees) + SETTINGS.patience
    assert boosting.rounds_since_improvement([3, 2, 2, 4, 1, 1]) == [0, 0, 1, 2, 0, 1]


def test_rmse_is_no_worse_than_mllib_with_equal_rounds(spark, fit):
    train_df, test_df = (
        spark.createDataFrame(_generate_trips(3000, seed)) for seed in (1, 4)
    )
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    rounds = len(fit.model.trees)
    # MLlib's gradient is twice the residual, so this is the same learning rate.
    gbt = GBTRegressor(
        labelCol=TARGET,
        maxIter=rounds,
        maxDepth=4,
        stepSize=0.15,
        minInstancesPerNode=30,
        seed=1,
    )
    mllib_metrics_df = compare_models(
        {"mllib": Pipeline(stages=[assembler, gbt]).fit(train_df.fillna(-1))},
        test_df.fillna(-1),
    )
    boosted_metrics = compare_models({"boosted": fit.model}, test_df).first()
    assert boosted_metrics.rmse < 0.65
    assert boosted_metrics.rmse <= mllib_metrics_df.first().rmse


@pytest.mark.parametrize(("max_depth", "leaves"), [(None, 8), (2, 3)])
def test_unbalanced_tree_is_limited_only_by_settings(spark, max_depth, leaves):
    steps_df = spark.range(800).select(
        *(F.lit(0.0).alias(name) for name in FEATURES), (F.col("id") % 8).alias("step")
    )
    df = steps_df.withColumns(
        {"fare_amount": F.col("step"), TARGET: F.pow(F.lit(6.0), "step")}
    )
    settings = replace(
        SETTINGS, max_rounds=1, max_leaves=8, max_depth=max_depth, l2_penalty=0.0
    )
    (tree,) = boosting.fit_boosted(df, settings, holdout=df).model.trees
    assert len(tree.values) == leaves


def test_large_fit_bins_all_rows_and_cleans_up_checkpoints(spark, monkeypatch):
    monkeypatch.setattr(boosting, "_TREES_PER_CHECKPOINT", 1)
    df = spark.range(255_000).select(
        *(F.lit(0.0).alias(name) for name in FEATURES), F.col("id").alias(TARGET)
    )
    mtimes_before = get_file_mtimes(get_checkpoint_dir(spark))
    settings = replace(SETTINGS, max_rounds=3, max_leaves=2)
    fit = boosting.fit_boosted(
        df.withColumn("fare_amount", F.col(TARGET)), settings, holdout=df.limit(5)
    )
    edges = fit.model.edges[FEATURES.index("fare_amount")]
    assert edges == pytest.approx(range(1000, 255_000, 1000), abs=255_000 / 2000 + 1)
    assert get_file_mtimes(get_checkpoint_dir(spark)) == mtimes_before


def test_missing_values_follow_learned_direction_or_majority_branch(spark, fit):
    overrides = {"fare_amount": F.lit(40), "pickup_hour": F.lit(None)}
    df = spark.createDataFrame(_generate_trips(500, seed=5)).withColumns(overrides)
    mean_predictions_df = (
        predict(fit.model, df).groupBy("passenger_count").agg(F.avg("predicted"))
    )
    assert dict(mean_predictions_df.collect()) == pytest.approx(
        {1: 6, 2: 6, 6: 9, None: 9}, abs=0.4
    )


def test_model_is_independent_of_row_order_and_partitioning(spark):
    trips = pa.concat_tables(
        [_generate_trips(800, seed=6)] + [_generate_trips(1, seed=7)] * 400
    ).combine_chunks()
    settings = replace(SETTINGS, max_rounds=3, row_fraction=0.8, feature_fraction=0.5)
    original_fit = boosting.fit_boosted(spark.createDataFrame(trips), settings)
    reordered_fit = boosting.fit_boosted(
        spark.createDataFrame(trips[::-1]).repartition(5), settings
    )
    assert 0.07 < original_fit.holdout_rows / original_fit.train_rows < 0.13
    assert reordered_fit.model.to_document() == original_fit.model.to_document()


def test_multi_stage_aggregation_matches_single_stage(spark, monkeypatch):
    df = spark.createDataFrame(_generate_trips(1000, seed=8))
    settings = replace(SETTINGS, max_rounds=2, max_leaves=2)
    monkeypatch.setattr(boosting, "_MAX_TASK_ROWS", 200)
    single_stage_fit = boosting.fit_boosted(df, settings)
    monkeypatch.setattr(boosting, "_TOTALS_PER_MERGE", 2)
    assert boosting.fit_boosted(df, settings).holdout_curve == pytest.approx(
        single_stage_fit.holdout_curve
    )


def test_json_round_trip_preserves_predictions(spark, fit):
    df = spark.createDataFrame(_generate_trips(200, seed=9))
    reloaded = BoostedTrees.from_document(
        json.loads(json.dumps(fit.model.to_document()))
    )
    assert predict(reloaded, df).collect() == predict(fit.model, df).collect()


def test_rejects_too_few_rows_and_non_finite_targets(spark):
    single_row_df = spark.createDataFrame(_generate_trips(1, seed=10))
    fit = boosting.fit_boosted(
        single_row_df,
        replace(SETTINGS, max_leaves=2, patience=1),
        holdout=single_row_df,
    )
    assert (
        predict(fit.model, single_row_df).first().predicted
        == single_row_df.first().tip_amount
    )
    for df in (single_row_df, single_row_df.limit(0)):
        with pytest.raises(ValueError, match="too few rows"):
            boosting.fit_boosted(df)
    with pytest.raises(Exception, match="no finite tip"):
        boosting.fit_boosted(single_row_df.withColumn(TARGET, F.lit(float("nan"))))


@pytest.mark.parametrize(
    "change",
    [{"stop_metric": "r2"}, {"learning_rate": 0}, {"max_leaves": 1}, {"patience": -1}],
)
def test_rejects_invalid_settings(change):
    with pytest.raises(ValueError):
        replace(SETTINGS, **change)


def test_donor_features_are_a_permutation_of_input_rows(spark):
    trips = _generate_trips(5000, seed=11)
    paired_df = with_donor_features(spark.createDataFrame(trips), repeats=2, seed=1)
    repeat_ids, original_fares, donor_fares = np.array(
        paired_df.select("repeat", "fare_amount", "donor.fare_amount").collect()
    ).T
    for repeat_id in (0, 1):
        assert sorted(donor_fares[repeat_ids == repeat_id]) == sorted(
            trips["fare_amount"].to_pylist()
        )
    assert abs(np.corrcoef(original_fares, donor_fares)[0, 1]) < 0.05


def test_importance_equals_error_increase_and_is_zero_for_unused_features(spark):
    trips = _generate_trips(3000, seed=12)
    rate = trips["zone_tip_rate"].to_numpy()
    fare = trips["fare_amount"].to_numpy()
    noiseless_df = spark.createDataFrame(trips).withColumn(
        TARGET, F.col("zone_tip_rate") * F.col("fare_amount")
    )
    importances = {
        row.feature: row.importance
        for row in compute_permutation_importance(
            build_heuristic_baseline(), noiseless_df
        ).collect()
    }
    assert importances.pop("fare_amount") == pytest.approx(
        np.abs(rate * (fare - fare[:, None])).mean(), rel=0.05
    )
    assert importances.pop("zone_tip_rate") == pytest.approx(
        np.abs(fare * (rate - rate[:, None])).mean(), rel=0.05
    )
    assert list(importances.values()) == [0] * 14


def test_tree_importance_matches_generic_path_without_replicating_rows(spark, fit):
    nullable_target = F.when(F.col("pickup_hour") > 0, F.col(TARGET))
    df = spark.createDataFrame(_generate_trips(1500, seed=13)).withColumn(
        TARGET, nullable_target
    )
    importance_df = compute_permutation_importance(fit.model, df)
    assert "predicted_tip" not in get_physical_plan(importance_df)
    assert sorted(importance_df.collect()) == sorted(
        compute_permutation_importance(PipelineModel([fit.model]), df).collect()
    )


def test_distributed_fit_collects_only_splits_to_driver(spark, fit, monkeypatch):
    df = spark.createDataFrame(_generate_trips(3000, seed=1))
    collected = []
    to_arrow = type(df).toArrow
    monkeypatch.setattr(
        type(df),
        "toArrow",
        lambda frame: collected.append(to_arrow(frame)) or collected[-1],
    )
    with boosting.prepared(df, SETTINGS.seed) as data:
        distributed_fit = boosting.fit_prepared(
            replace(data, tasks=5), replace(SETTINGS, max_rounds=3)
        )
    assert max(table.nbytes for table in collected) < 5000
    assert (
        distributed_fit.model.to_document()["trees"]
        == fit.model.to_document()["trees"][:3]
    )
    assert distributed_fit.holdout_curve == fit.holdout_curve[:3]


@pytest.mark.parametrize(("row_fraction", "key_bytes"), [(1.0, 0), (0.8, 4 * 400)])
def test_blocks_include_row_keys_only_when_subsampling(
    spark, monkeypatch, row_fraction, key_bytes
):
    observed_key_bytes = set()
    original_deepened = boosting._deepened

    def record_key_bytes(blocks_df, *args):
        observed_key_bytes.add(blocks_df.agg(F.sum(F.length("keys"))).first()[0])
        return original_deepened(blocks_df, *args)

    monkeypatch.setattr(boosting, "_deepened", record_key_bytes)
    monkeypatch.setattr(boosting, "_TREES_PER_CHECKPOINT", 1)
    settings = replace(SETTINGS, max_rounds=2, max_leaves=2, row_fraction=row_fraction)
    boosting.fit_boosted(spark.createDataFrame(_generate_trips(400, seed=14)), settings)
    assert observed_key_bytes == {key_bytes}


@pytest.mark.parametrize(("chosen", "in_fit"), [(None, "4m"), ("9m", "9m")])
def test_fit_temporarily_limits_arrow_batch_size_unless_already_configured(
    spark, chosen, in_fit
):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    with session_settings(spark, {config_key: chosen or "1m"}):
        if not chosen:
            spark.conf.unset(config_key)
        with boosting.prepared(
            spark.createDataFrame(_generate_trips(400, seed=14)), SETTINGS.seed
        ):
            assert spark.conf.get(config_key) == in_fit
        assert spark.conf.get(config_key, None) == chosen


def test_predictions_stay_aligned_with_rows_after_rebatching(spark, fit, monkeypatch):
    monkeypatch.setattr("meterlake.ml.model._BATCH_ROWS", 64)
    trips = _generate_trips(300, seed=15)
    model = fit.model
    expected = model.base + sum(
        tree.values[leaves]
        for tree, leaves in zip(model.trees, _predict_leaves(model, trips))
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        scored_df = predict(model, spark.createDataFrame(trips).coalesce(1))
        result = predict(
            BoostedTrees(1.5, model.edges, []), scored_df, "constant"
        ).toArrow()
    assert result["predicted"].to_pylist() == expected.tolist()
    assert result["constant"].to_pylist() == [1.5] * 300
