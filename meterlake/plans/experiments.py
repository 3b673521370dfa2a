"""Jobs that compare past training runs using their status polls and logs."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.ml.promotion import publish_candidate
from meterlake.operators import logs, runs
from meterlake.sources.lake import Lake
from meterlake.sources.tables import read_table

# Training job families, each identified by a substring of the job name.
TUNED_FAMILY = "sk-tips-"
FAMILIES = (
    TUNED_FAMILY,
    "sk-tips-byo",
    "sk-tips-deep",
    "sk-tips-shallow",
    "sk-tips-slow",
    "xgb-tips-",
)


def run_leaderboard(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_root: str | None = None,
    family: str = TUNED_FAMILY,
    price_per_hour: float = runs.PRICE_PER_HOUR,
) -> DataFrame:
    """Publish a leaderboard of a family's completed runs with their hyperparameters, metrics and cost."""
    results = runs.extract_run_results(
        read_table(spark, data_dir, "training_runs"), family, price_per_hour
    )
    return Lake(spark, lake_root).publish_rows(
        "outputs/leaderboard", runs.build_leaderboard(results)
    )


def candidate_promote(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_root: str | None = None,
    family: str = TUNED_FAMILY,
    price_per_hour: float = runs.PRICE_PER_HOUR,
) -> DataFrame:
    """Publish the model card of a family's best completed run as the candidate and return an experiment summary."""
    results = runs.extract_run_results(
        read_table(spark, data_dir, "training_runs"), family, price_per_hour
    )
    summary = runs.summarize_experiments(results)
    summary_arrow = summary.toArrow()
    if summary_arrow.num_rows:
        publish_candidate(Lake(spark, lake_root), summary_arrow["winner"][0].as_py())
    winner_columns = [
        f"winner.{name}"
        for name in ("job_name", "valid_mae", "baseline_mae", "artifact")
    ]
    return spark.createDataFrame(summary_arrow, summary.schema).select(
        "runs", "total_cost_usd", "mae_spread", *winner_columns
    )


def latest_completed_run(
    spark: SparkSession, data_dir: str, *, families: tuple[str, ...] = FAMILIES
) -> DataFrame:
    """Return the latest completed run of each family, which identifies the artifact to deploy."""
    return runs.get_latest_run_per_family(
        read_table(spark, data_dir, "training_runs"), families
    )


def log_metrics_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each training job's final validation and baseline metrics from its log."""
    return logs.extract_final_metrics(read_table(spark, data_dir, "log_lines"))


def log_learning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each boosting job's logged learning curve: the best round and its train/validation gap."""
    return logs.summarize_learning_curves(read_table(spark, data_dir, "log_lines"))
