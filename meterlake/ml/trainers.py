"""End-to-end training runs: read the data, fit, compare with the baselines, log, and save with a scorecard."""

import logging
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from meterlake.ml.artifacts import (
    Artifact,
    compare_reloaded,
    load_artifact,
    save_artifact,
    scorecard,
)
from meterlake.ml.baselines import fit_baselines
from meterlake.ml.boosting import fit_boosted, fit_prepared, prepared
from meterlake.ml.importance import compute_permutation_importance
from meterlake.ml.scoring import compare_models
from meterlake.ml.settings import PRESETS, SUBSAMPLED, BoostingSettings
from meterlake.operators.sampling import sample_exact
from meterlake.schemas import CHANNEL_COLUMNS
from meterlake.session import temporary_checkpoint
from meterlake.sources.channels import decode_missing, read_channel

log = logging.getLogger(__name__)


def _log_scores(card: dict) -> None:
    """Log one metric per line, in the format that ``operators.logs.extract_final_metrics`` parses."""
    for name, value in card["scores"]["boosted"].items():
        log.info("validation:%s=%s;", name, value)
    log.info("baseline:mae=%s;", card["scores"]["baseline_rule"]["mae"])


@contextmanager
def channel_trainer(
    spark: SparkSession,
    train_folder: str,
    validation_folder: str,
    seed: int,
    smoke_rows: int | None = None,
) -> Iterator[Callable[[str, BoostingSettings], Artifact]]:
    """Read and prepare the train channel once, and yield a training function that takes a model folder and settings.

    -1 is treated as missing. The validation channel is only used for scoring and never affects the fit. For a
    smoke test, set ``smoke_rows`` to sample that many rows from each channel.
    """
    train_df, valid_df = (
        decode_missing(read_channel(spark, folder))
        for folder in (train_folder, validation_folder)
    )
    if smoke_rows:
        train_df, valid_df = (
            sample_exact(df, smoke_rows, seed) for df in (train_df, valid_df)
        )
    with ExitStack() as stack:
        with temporary_checkpoint(train_df) as parsed_df:
            baselines = fit_baselines(parsed_df)
            data = stack.enter_context(prepared(parsed_df, seed))

        def train_and_save(model_folder: str, settings: BoostingSettings) -> Artifact:
            fit = fit_prepared(data, settings)
            artifact = Artifact(
                fit.model,
                scorecard(
                    fit, compare_models({"boosted": fit.model, **baselines}, valid_df)
                ),
            )
            _log_scores(artifact.card)
            save_artifact(spark, artifact, model_folder)
            return artifact

        yield train_and_save


def train_from_channels(
    spark: SparkSession,
    train_folder: str,
    validation_folder: str,
    model_folder: str,
    settings: BoostingSettings = PRESETS["default"],
    smoke_rows: int | None = None,
) -> Artifact:
    """Train, score and save one model with a :func:`channel_trainer`."""
    with channel_trainer(
        spark, train_folder, validation_folder, settings.seed, smoke_rows
    ) as train:
        return train(model_folder, settings)


def train_with_validation(
    spark: SparkSession,
    train_folder: str,
    validation_folder: str,
    model_folder: str,
    settings: BoostingSettings = SUBSAMPLED,
) -> Artifact:
    """Train on the full train channel with early stopping on the validation channel. -1 is not treated as missing."""
    train_df = read_channel(spark, train_folder)
    valid_df = read_channel(spark, validation_folder)
    with ExitStack() as stack:
        with temporary_checkpoint(train_df) as parsed_df:
            data = stack.enter_context(
                prepared(parsed_df, settings.seed, holdout=valid_df)
            )
        fit = fit_prepared(data, settings)
    for iteration, (train_error, valid_error) in enumerate(
        zip(fit.train_curve, fit.holdout_curve), start=1
    ):
        metric = settings.stop_metric
        log.info(
            "[%d]\ttrain-%s:%.5f\tvalidation-%s:%.5f",
            iteration,
            metric,
            train_error,
            metric,
            valid_error,
        )
    artifact = Artifact(
        fit.model, scorecard(fit, compare_models({"boosted": fit.model}, valid_df))
    )
    save_artifact(spark, artifact, model_folder)
    return artifact


def train_on_samples(
    train_df: DataFrame,
    valid_df: DataFrame,
    model_folder: str,
    train_rows: int,
    valid_rows: int,
    settings: BoostingSettings = PRESETS["default"],
) -> Artifact:
    """Train and evaluate on seeded samples, rank the features, and raise if the reloaded model predicts differently."""
    spark = train_df.sparkSession
    train_df = sample_exact(
        train_df.select(*CHANNEL_COLUMNS), train_rows, settings.seed
    )
    valid_df = sample_exact(
        valid_df.select(*CHANNEL_COLUMNS), valid_rows, settings.seed
    )
    fit = fit_boosted(train_df, settings)
    top_features = (
        compute_permutation_importance(fit.model, valid_df, seed=settings.seed)
        .where("is_top")
        .orderBy("place")
        .collect()
    )
    comparison = compare_models(
        {**fit_baselines(train_df), "boosted": fit.model}, valid_df
    )
    artifact = Artifact(
        fit.model,
        scorecard(fit, comparison, top_features=[row.feature for row in top_features]),
    )
    _log_scores(artifact.card)
    save_artifact(spark, artifact, model_folder)
    if (
        mismatches := compare_reloaded(
            fit.model, load_artifact(spark, model_folder).model, valid_df
        )
        .first()
        .mismatches
    ):
        raise RuntimeError(
            f"the model in {model_folder} predicts differently on {mismatches} rows once reloaded"
        )
    return artifact
