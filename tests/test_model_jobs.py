"""Test the jobs that train or use a tip model. Tests share one lake, so each model is trained only once."""

import logging
from dataclasses import replace
from pathlib import Path
from statistics import fmean

import pytest
from meterlake.ml.settings import PRESETS
from meterlake.ml.trainers import train_from_channels
from meterlake.operators.logs import extract_final_metrics
from meterlake.plans import evaluation_sql, serving, serving_sql, streams
from meterlake.plans.flow import TripFlow
from meterlake.plans.shared_sql import MODEL_TRIPS_CTES
from meterlake.sources.lake import Lake
from tests.builders import at, create_dataframe
from tests.comparison import assert_same_rows, run_sql

pytestmark = pytest.mark.training

FAST_TRAINING_SETTINGS = replace(
    PRESETS["default"], learning_rate=0.5, max_rounds=4, max_leaves=4
)


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory) -> Lake:
    return Lake(spark, str(tmp_path_factory.mktemp("lake")))


@pytest.fixture(scope="module")
def run(spark, awkward_dir, lake):
    return lambda job, **options: job(
        spark, awkward_dir, lake_root=lake.root, **options
    ).collect()


@pytest.fixture(scope="module")
def tips(awkward_dir) -> dict[str, list[float]]:
    query = f"WITH {MODEL_TRIPS_CTES} SELECT split, list(tip_amount) FROM model_trips GROUP BY ALL"
    return dict(run_sql(query, awkward_dir).fetchall())


@pytest.fixture(scope="module")
def baselines(awkward_dir) -> dict[str, tuple]:
    """Return the row count, MAE, RMSE and R-squared of both baselines."""
    return {
        row[0]: row[1:]
        for row in run_sql(evaluation_sql.BASELINE_SCORES, awkward_dir).fetchall()
    }


@pytest.fixture(scope="module")
def useful_mae(baselines) -> float:
    """Return an MAE threshold well below that of always predicting the mean."""
    return 0.85 * baselines["baseline_mean"][1]


def test_validation_data_does_not_affect_fit_and_metrics_are_logged(
    spark, awkward_dir, lake, tmp_path, caplog
):
    root = TripFlow(spark, awkward_dir, lake.root).channels
    reference_run = train_from_channels(
        spark,
        f"{root}/train",
        f"{root}/train",
        str(tmp_path / "other"),
        FAST_TRAINING_SETTINGS,
    )
    with caplog.at_level(logging.INFO, "meterlake"):
        caplog.clear()
        model, model_card = train_from_channels(
            spark,
            f"{root}/train",
            f"{root}/validation",
            str(tmp_path / "model"),
            FAST_TRAINING_SETTINGS,
        )
    assert model.to_document() == reference_run.model.to_document()
    log_df = create_dataframe(
        spark,
        "log_lines",
        [(0, at("2024-04-01"), "log", "job", text) for text in caplog.messages],
    )
    expected_metrics = {
        f"validation:{name}": value
        for name, value in model_card["scores"]["boosted"].items()
    }
    expected_metrics["baseline:mae"] = model_card["scores"]["baseline_rule"]["mae"]
    assert {
        row.metric: row.value for row in extract_final_metrics(log_df).collect()
    } == expected_metrics


def test_batch_and_streaming_responses_match(run, awkward_dir):
    json_responses = run(serving.json_requests_score)
    csv_responses = run(serving.csv_requests_score)
    valid_trip_queries = (
        serving_sql.JSON_REQUESTS_RULE_SCORE,
        serving_sql.CSV_REQUESTS_RULE_SCORE,
    )
    for responses, query in zip(
        (json_responses, csv_responses), valid_trip_queries, strict=True
    ):
        trip_counts = run_sql(
            f"SELECT request_id, count(*) FROM ({query}) GROUP BY ALL", awkward_dir
        ).fetchall()
        assert_same_rows(
            [(row.request_id, row.n) for row in responses if not row.error], trip_counts
        )
    expected = [
        (row.request_id, "json", row.status == 200, row.n, row.predicted_tip)
        for row in json_responses
    ]
    for row in csv_responses:
        expected.append(
            (
                row.request_id,
                "csv",
                row.accepted,
                row.n,
                row.reply and list(map(float, row.reply.split())),
            )
        )
    assert_same_rows(run(streams.requests_score_stream), expected)
    assert all(
        len(tips) == n and min(tips) >= 0
        for _, _, accepted, n, tips in expected
        if accepted
    )
