"""Test daily scoring against the feature table, including interrupted runs and reruns."""

from pathlib import Path

import pytest

from meterlake.plans import daily_scoring, evaluation_sql
from meterlake.plans.flow import TripFlow
from meterlake.plans.shared_sql import FEATURE_TABLE_CTES
from meterlake.schemas import FEATURES, PICKUP, TARGET
from tests.builders import at, get_file_mtimes
from tests.comparison import assert_same_rows, run_sql

pytestmark = pytest.mark.training


@pytest.fixture(scope="module")
def lake_root(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("daily")


@pytest.fixture(scope="module")
def days(spark, awkward_dir, lake_root):
    partition_dir = lake_root / daily_scoring.DAILY_SCORES / "v1/pickup_date=2024-03-05"
    partition_dir.mkdir(parents=True)
    # Simulate a truncated file left by an interrupted write.
    (partition_dir / "part-0.parquet").write_bytes(b"PAR1")
    return daily_scoring.daily_trips_score(
        spark, awkward_dir, lake_root=str(lake_root)
    ).collect()


def test_each_day_is_scored_once_by_first_eligible_run(days, awkward_dir):
    query = f"""WITH {FEATURE_TABLE_CTES}
        SELECT {PICKUP}::DATE AS day, 1 + (day = DATE '2024-03-31')::INTEGER, count(*), avg({TARGET}),
               avg(zone_rolling_fare_20), avg(abs({TARGET} - coalesce(zone_tip_rate, 0.2) * fare_amount))
        FROM features WHERE split = 'valid' GROUP BY day"""
    actual = [(*row[:4], row.mean_rolling_fare, row.rule_mae) for row in days]
    assert_same_rows(actual, run_sql(query, awkward_dir).fetchall())
    baselines = {
        row[0]: row[2]
        for row in run_sql(evaluation_sql.BASELINE_SCORES, awkward_dir).fetchall()
    }
    assert (
        sum(day.trips * (day.mae - 0.85 * baselines["baseline_mean"]) for day in days)
        <= 0
    )


def test_zone_history_persists_across_runs(spark, days, awkward_dir, lake_root):
    scores_df = spark.read.parquet(
        *(
            str(path)
            for path in lake_root.glob(f"{daily_scoring.DAILY_SCORES}/v[23]/pickup*")
        )
    )
    validation_df = TripFlow(spark, awkward_dir, str(lake_root)).features.rows.where(
        "split = 'valid'"
    )
    assert_same_rows(
        scores_df.select(PICKUP, *FEATURES, "actual"),
        validation_df.select(PICKUP, *FEATURES, TARGET),
    )


def test_rerun_is_idempotent_and_missing_model_raises(
    spark, days, awkward_dir, lake_root
):
    mtimes_before = get_file_mtimes(lake_root)
    run_kwargs = {"lake_root": str(lake_root), "last_day": at("2024-03-20")}
    assert_same_rows(
        daily_scoring.score_new_days(spark, awkward_dir, **run_kwargs), days
    )
    assert mtimes_before.items() <= get_file_mtimes(lake_root).items()
    with pytest.raises(FileNotFoundError, match="no approved model"):
        daily_scoring.score_new_days(
            spark, awkward_dir, promoted="approved", **run_kwargs
        )
