"""Save and load model artifacts. An artifact is a directory containing ``model.json`` and ``scorecard.json``."""

import json
from typing import Any, NamedTuple

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.numbers import rounded_mean
from meterlake.ml.boosting import BoostedFit
from meterlake.ml.model import BoostedTrees
from meterlake.ml.scoring import predict
from meterlake.schemas import FEATURES, TARGET
from meterlake.sources.storage import Storage, utc_now

MODEL_FILE = "model.json"
CARD_FILE = "scorecard.json"

ABSOLUTE_TOLERANCE = 1e-8
RELATIVE_TOLERANCE = 1e-5


class Artifact(NamedTuple):
    """A trained model and its scorecard."""

    model: BoostedTrees
    card: dict[str, Any]


def scorecard(
    fit: BoostedFit, comparison: DataFrame, **metadata: Any
) -> dict[str, Any]:
    """Build a scorecard from a training run and the metrics in ``comparison``, which has one row per model."""
    metric_rows = comparison.collect()
    return {
        "spark_version": comparison.sparkSession.version,
        "trained_at_utc": utc_now(),
        "target": TARGET,
        "features": list(FEATURES),
        "settings": vars(fit.settings),
        "train_rows": fit.train_rows,
        "holdout_rows": fit.holdout_rows,
        "valid_rows": metric_rows[0].valid_rows,
        "rounds": len(fit.model.trees),
        "train_seconds": round(fit.seconds, 1),
        "scores": {
            row.model: {"mae": row.mae, "rmse": row.rmse, "r2": row.r2}
            for row in metric_rows
        },
        "holdout_curve": fit.holdout_curve,
        "train_curve": fit.train_curve,
        **metadata,
    }


def save_artifact(spark: SparkSession, artifact: Artifact, model_dir: str) -> None:
    """Save a model and its scorecard. Raise ``FileExistsError`` if ``model_dir`` already contains a model."""
    storage = Storage(spark)
    if storage.exists(f"{model_dir}/{MODEL_FILE}"):
        raise FileExistsError(f"{model_dir} already holds a model")
    storage.write_text(
        f"{model_dir}/{MODEL_FILE}", json.dumps(artifact.model.to_document())
    )
    storage.write_json(f"{model_dir}/{CARD_FILE}", artifact.card)


def load_card(spark: SparkSession, model_dir: str) -> dict[str, Any]:
    """Load the scorecard of a saved model."""
    return Storage(spark).read_json(f"{model_dir}/{CARD_FILE}")


def load_artifact(spark: SparkSession, model_dir: str) -> Artifact:
    """Load a model and its scorecard. Raise ``ValueError`` if its features do not match ``FEATURES``."""
    card = load_card(spark, model_dir)
    if card["features"] != list(FEATURES):
        raise ValueError(
            f"the model in {model_dir} expects other features: {card['features']}"
        )
    return Artifact(
        BoostedTrees.from_document(
            Storage(spark).read_json(f"{model_dir}/{MODEL_FILE}")
        ),
        card,
    )


def compare_reloaded(
    original: Transformer, reloaded: Transformer, df: DataFrame
) -> DataFrame:
    """Score ``df`` with both models and return one row with the row count, mismatch count and reloaded model's MAE."""
    expected = F.col("original")
    actual = F.col("reloaded")
    is_close = F.abs(
        expected - actual
    ) <= ABSOLUTE_TOLERANCE + RELATIVE_TOLERANCE * F.abs(expected)
    return predict(reloaded, predict(original, df, "original"), "reloaded").agg(
        F.count("*").alias("rows_compared"),
        F.count_if(~is_close.eqNullSafe(True)).alias("mismatches"),
        rounded_mean(F.abs(F.col(TARGET) - actual), 4).alias("reloaded_mae"),
    )
