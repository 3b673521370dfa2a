"""Incremental daily scoring of new trips with the promoted model, and daily error monitoring."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.ml.artifacts import load_artifact
from meterlake.ml.baselines import build_heuristic_baseline
from meterlake.ml.promotion import (
    publish_candidate,
    record_scoring,
    require_promoted_model,
)
from meterlake.ml.scoring import predict, predict_tip
from meterlake.operators.features import build_features
from meterlake.periods import STUDY, StudyDates
from meterlake.plans.flow import TIP_MODEL, TripFlow
from meterlake.schemas import FEATURE_COLUMNS, PICKUP, TARGET, ZONE, to_ddl
from meterlake.sources.lake import Lake

DAILY_SCORES = "outputs/daily_scores"

_TRIP = {PICKUP: "timestamp_ntz", ZONE: "int"} | FEATURE_COLUMNS
_SCORED = _TRIP | {"actual": "double", "predicted": "double", "run_no": "int"}


def _list_scored_days(lake: Lake) -> dict[date, str]:
    """Map each scored day to its partition folder, ignoring partial output from incomplete runs."""
    run_folders = lake.dataset(DAILY_SCORES).finished()
    partitions = (
        (folder, name)
        for folder in run_folders
        for name in lake.storage.find(folder, "pickup_date=*")
    )
    return {
        date.fromisoformat(name.partition("=")[2]): f"{folder}/{name}"
        for folder, name in partitions
    }


def _summarize_daily_errors(lake: Lake) -> DataFrame:
    scored = lake.spark.read.schema(to_ddl(_SCORED)).parquet(
        *_list_scored_days(lake).values(), recursiveFileLookup=True
    )
    by_day = predict(build_heuristic_baseline(), scored, "by_rule").groupBy(
        F.to_date(PICKUP).alias("pickup_date"), "run_no"
    )
    return by_day.agg(
        F.count("*").alias("trips"),
        F.avg("actual").alias("mean_actual"),
        F.avg("predicted").alias("mean_predicted"),
        F.avg("zone_rolling_fare_20").alias("mean_rolling_fare"),
        F.avg(F.abs(F.col("actual") - F.col("predicted"))).alias("mae"),
        F.avg(F.abs(F.col("actual") - F.col("by_rule"))).alias("rule_mae"),
    )


def score_new_days(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_root: str | None = None,
    dates: StudyDates = STUDY,
    last_day: datetime = STUDY.end - timedelta(days=1),
    promoted: str = "candidate",
) -> DataFrame:
    """Score the raw trips of every unscored day from the end of the training period through ``last_day``.

    Uses the lake's ``candidate`` or ``approved`` model and fails if it is missing. All missing days are
    backfilled in one pass, and completed days are never rewritten. Returns the model's error alongside the
    heuristic baseline's for every scored day.
    """
    pipeline = TripFlow(spark, data_dir, lake_root, dates)
    model_folder = require_promoted_model(pipeline.lake, promoted)
    scores_dataset = pipeline.lake.dataset(DAILY_SCORES)
    first_day = dates.valid_from.date()
    scored_days = _list_scored_days(pipeline.lake)
    days = (
        first_day + timedelta(days=offset)
        for offset in range((last_day.date() - first_day).days + 1)
    )
    pending_days = [day for day in days if day not in scored_days]
    run_no = len(scores_dataset.finished()) + 1

    def write_scores(folder: str) -> None:
        if pending_days:
            pickup_date = F.to_date(PICKUP)
            since = max(datetime.combine(pending_days[0], time()), dates.valid_from)
            features = build_features(
                pipeline.cleaned.rows.where(pickup_date <= pending_days[-1]),
                dates.valid_from,
                since,
            )
            trips = features.where(pickup_date.isin(pending_days)).select(
                *_TRIP, F.col(TARGET).alias("actual")
            )
            scored = predict_tip(load_artifact(spark, model_folder).model, trips)
            scored = scored.withColumns(
                {"run_no": F.lit(run_no), "pickup_date": pickup_date}
            )
            scored.hint("rebalance", "pickup_date").write.partitionBy(
                "pickup_date"
            ).parquet(folder)
        record_scoring(pipeline.lake, folder, model_folder)

    scores_dataset.publish(write_scores, built_from=model_folder)
    return _summarize_daily_errors(pipeline.lake)


def daily_trips_score(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_root: str | None = None,
    dates: StudyDates = STUDY,
) -> DataFrame:
    """Promote the tip model, backfill scores through the second-to-last day, then score the last day.

    The final run is repeated to simulate a scheduler retry, which leaves the scores unchanged.
    """
    pipeline = TripFlow(spark, data_dir, lake_root, dates)
    model_folder = pipeline.model()
    publish_candidate(
        pipeline.lake, {"job_name": TIP_MODEL, "artifact": model_folder}, model_folder
    )
    for days_before_end in (2, 1, 1):
        last_day = dates.end - timedelta(days=days_before_end)
        daily_errors = score_new_days(
            spark,
            data_dir,
            lake_root=pipeline.lake.root,
            dates=dates,
            last_day=last_day,
        )
    return daily_errors
