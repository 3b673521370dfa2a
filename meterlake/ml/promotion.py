"""Model promotion: test set evaluation, the quality gate, and publishing candidate and approved models."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.ml.artifacts import CARD_FILE, MODEL_FILE, load_artifact
from meterlake.ml.baselines import build_heuristic_baseline
from meterlake.ml.scoring import compare_predictions, predict, predict_tip
from meterlake.operators.metrics import apply_quality_gate
from meterlake.session import create_summary_df
from meterlake.sources.channels import decode_missing, read_channel
from meterlake.sources.lake import Lake
from meterlake.sources.storage import Storage, utc_now

APPROVED_FOLDER = "models/approved"
CANDIDATE_FOLDER = "models/candidate"
RUN_TABLE = "models/runs"
PROVENANCE_FILE = "provenance.json"
SCORING_RECORD = "_SCORED_WITH"


class ModelRejected(Exception):
    """Raised when a model's test error exceeds the quality gate threshold."""


def evaluate_saved_model(
    spark: SparkSession, model_folder: str, test_folder: str, report_path: str
) -> dict:
    """Evaluate a saved model (floored at zero) and the heuristic baseline on a test channel; write a JSON report."""
    test_df = decode_missing(read_channel(spark, test_folder))
    scored_df = predict_tip(
        load_artifact(spark, model_folder).model, test_df, "regression"
    )
    scored_df = predict(build_heuristic_baseline(), scored_df, "baseline_rule")
    metrics = compare_predictions(scored_df, ["regression", "baseline_rule"]).collect()
    report = {
        row.model: {"mae": row.mae, "rmse": row.rmse, "r2": row.r2} for row in metrics
    }
    report["test_rows"] = metrics[0].valid_rows
    Storage(spark).write_json(report_path, report)
    return report


def provenance(lake: Lake, model_folder: str) -> dict[str, str]:
    """Return a model's training run and source data, or an empty dict if it was trained outside a lake."""
    path = f"{model_folder}/{PROVENANCE_FILE}"
    return lake.storage.read_json(path) if lake.storage.exists(path) else {}


def find_promoted_model(lake: Lake, stage: str) -> str | None:
    """Return the ``candidate`` or ``approved`` model's folder, or None if it is absent or has only a model card."""
    folders = {"candidate": CANDIDATE_FOLDER, "approved": APPROVED_FOLDER}
    if stage not in folders:
        raise ValueError(f"a promoted model is one of: {', '.join(folders)}")
    folder = lake.dataset(folders[stage]).latest()
    return folder if folder and lake.storage.exists(f"{folder}/{MODEL_FILE}") else None


def require_promoted_model(lake: Lake, stage: str) -> str:
    """Like :func:`find_promoted_model`, but raise if none exists, for jobs that must not use a fallback model."""
    if not (folder := find_promoted_model(lake, stage)):
        raise FileNotFoundError(f"the lake {lake.root} has no {stage} model")
    return folder


def record_scoring(lake: Lake, output_folder: str, model_folder: str) -> None:
    """Write lineage metadata (the model and its training run) alongside a scoring job's output."""
    record = {
        "model": model_folder,
        "scored_at_utc": utc_now(),
        **provenance(lake, model_folder),
    }
    lake.storage.write_json(f"{output_folder}/{SCORING_RECORD}", record)


def _copy_artifact(lake: Lake, model_folder: str, target_folder: str) -> None:
    for filename in (MODEL_FILE, CARD_FILE):
        lake.storage.copy(f"{model_folder}/{filename}", f"{target_folder}/{filename}")
    lake.storage.write_json(
        f"{target_folder}/{PROVENANCE_FILE}", provenance(lake, model_folder)
    )


def gate_model(
    lake: Lake, execution_id: str, model_folder: str, report_path: str, max_mae: float
) -> dict:
    """Apply the quality gate to the saved report, publishing the model and its metadata only if approved."""
    test_mae = lake.storage.read_json(report_path)["regression"]["mae"]
    metrics_df = create_summary_df(
        lake.spark,
        [{"max_mae": max_mae, "test_mae": test_mae}],
        "max_mae double, test_mae double",
    )
    decision = apply_quality_gate(metrics_df).first().asDict()

    def write_approved(folder: str) -> None:
        _copy_artifact(lake, model_folder, folder)
        lake.storage.copy(report_path, f"{folder}/evaluation.json")
        record = {
            "execution_id": execution_id,
            "approved_at_utc": utc_now(),
            "test_mae": test_mae,
        }
        lake.storage.write_json(f"{folder}/approval.json", record)

    if decision["approved"]:
        lake.dataset(APPROVED_FOLDER).publish(write_approved, built_from=model_folder)
    return decision


def get_approved_execution(lake: Lake) -> str | None:
    """Return the execution ID of the currently approved model, if any."""
    folder = lake.dataset(APPROVED_FOLDER).latest()
    return folder and lake.storage.read_json(f"{folder}/approval.json")["execution_id"]


def record_runs(lake: Lake, runs_df: DataFrame) -> None:
    """Append runs to the run table, skipping any whose ``artifact`` is already recorded."""
    folder = lake.path(RUN_TABLE)
    if lake.storage.exists(folder):
        runs_df = runs_df.join(
            lake.spark.read.schema(runs_df.schema).parquet(folder),
            "artifact",
            "left_anti",
        )
    runs_df.hint("rebalance").write.parquet(folder, mode="append")


def read_runs(lake: Lake, artifacts: Sequence[str]) -> DataFrame:
    """Read the run table rows for the given model artifacts."""
    return lake.spark.read.parquet(lake.path(RUN_TABLE)).where(
        F.col("artifact").isin(*artifacts)
    )


def publish_candidate(
    lake: Lake, model_card: Mapping[str, Any], model_folder: str | None = None
) -> str:
    """Publish the run described by ``model_card`` as the candidate, copying its model if ``model_folder`` is set."""

    def write_candidate(folder: str) -> None:
        if model_folder:
            _copy_artifact(lake, model_folder, folder)
        lake.storage.write_json(f"{folder}/candidate.json", model_card)

    return lake.dataset(CANDIDATE_FOLDER).publish(
        write_candidate, built_from=model_card["job_name"]
    )
