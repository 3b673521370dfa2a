"""Tests for request, training run, log, billing and storage jobs against hand-computed results on synthetic data."""

from datetime import date
from decimal import Decimal

import pytest

from meterlake.plans import experiments, housekeeping, monitoring, serving
from tests.builders import at, append_input_file
from tests.comparison import assert_same_rows


def _make_entries(*pairs: tuple) -> list[dict]:
    return [{"name": name, "value": value} for name, value in pairs]


def _make_request_row(
    request_id: int, api: str, body: str, latency_ms: float | None
) -> dict:
    api_fields = {"api": api, "endpoint": api, "content_type": f"text/{api}"}
    return {
        "request_id": request_id,
        "ts": at("2024-04-01"),
        "body": body,
        "latency_ms": latency_ms,
        **api_fields,
    }


def _make_poll_row(job_name: str, day: int, status: str, **overrides: object) -> dict:
    timestamp = at(f"2024-04-{day:02}")
    return {
        "job_name": job_name,
        "observed_at": timestamp,
        "created_at": timestamp,
        "status": status,
        **overrides,
    }


def _version(
    key: str,
    version_id: str,
    size_bytes: int | None,
    modified_at: str,
    latest: bool = True,
) -> dict:
    metadata = {
        "is_latest": latest,
        "is_delete_marker": size_bytes is None,
        "modified_at": at(modified_at),
    }
    return {
        "object_key": key,
        "version_id": version_id,
        "size_bytes": size_bytes,
        **metadata,
    }


def _make_charge_row(day: str, resource: str | None, amount: str) -> tuple:
    return date.fromisoformat(day), "ml", resource, Decimal(amount)


ENDPOINT = "arn:cloud:ml:north-1:1:endpoint/a"
TWO_TRIPS = (
    '{"trips": [{"fare_amount": " 10 ", "zone_tip_rate": 0.25}, {"fare_amount": -1}]}'
)
LOG = [
    ("2024-03-31 23:59:59", "fn", None, "[ERROR] é"),
    ("2024-04-01 00:00:00", "fn", None, "[ERROR] [ERROR]"),
    ("2024-04-01 00:00:30", "fn", None, "[ERROR]"),
    ("2024-04-01 00:01:00", "fn", None, "[error]"),
    (
        "2024-03-02 12:00:01",
        "api",
        None,
        "REPORT Duration: 9 ms Init Duration: 900.5 ms",
    ),
    ("2024-03-02 12:01:00", "api", None, "REPORT Duration: 2 ms Billed Duration: 9 ms"),
    ("2024-03-02 12:04:59", "api", None, "REPORT Duration:3.5ms"),
    ("2024-03-02 12:05:00", "api", None, "REPORT Duration: soon"),
    (
        "2024-03-03 01:00:00",
        "api",
        "job",
        "validation:mae=2.5; validation:r2=-0.5; baseline:mae=-1;",
    ),
    (
        "2024-03-03 02:00:00",
        "api",
        "job",
        "validation:mae=1.5; validation:mae=1.25; validation:mae=1.4.2;",
    ),
    ("2024-03-03 03:00:00", "api", "job", "[0]\ttrain-mae:3\tvalidation-mae:4"),
    ("2024-03-03 03:00:01", "api", "job", "[1]\ttrain-mae:0\tvalidation-mae:0"),
    ("2024-03-03 03:00:02", "api", "job", "[1]\ttrain-mae:1.5\tvalidation-mae:2"),
    ("2024-03-03 03:00:03", "api", "job", "[2]\ttrain-mae:1\tvalidation-mae:2"),
]
TABLES = {
    "log_lines": [
        (index, at(timestamp), *rest) for index, (timestamp, *rest) in enumerate(LOG)
    ],
    "score_requests": [
        *[_make_request_row(1, "json", TWO_TRIPS, 1)] * 2,
        _make_request_row(2, "json", '{"fare_amount": "ten"}', 4),
        _make_request_row(3, "json", "", None),
        _make_request_row(4, "csv", "1,1,1,20,0,0,0,0,0,0,0,-1\r\n\n1,1,1,-1\n", 7),
    ],
    "training_runs": [
        _make_poll_row("sk-tips-deep-1", 1, "InProgress"),
        _make_poll_row(
            "sk-tips-deep-1",
            2,
            "Completed",
            params=_make_entries(
                ("max-iter", "100"), ("max-iter", "300"), ("learning-rate", '"0.1"')
            ),
            metrics=_make_entries(("validation:mae", 1.23456)),
            billable_s=1800,
            artifact="models/deep",
        ),
        _make_poll_row("my-sk-tips-2", 3, "Completed"),
        _make_poll_row("sk-tips-3", 4, "Completed"),
        _make_poll_row("sk-tips-3", 5, "Failed"),
    ],
    "cloud_resources": [
        (
            ENDPOINT,
            None,
            _make_entries(("project", "fare-study"), ("project", "other")),
        ),
        (
            "arn:cloud:fn:north-1:1:function:b",
            None,
            _make_entries(("project", "fare-study")),
        ),
        ("short:name", None, _make_entries(("project", "fare-study"))),
        (
            "arn:cloud:fn:north-1:1:function:c",
            None,
            _make_entries(("project", "Fare-Study")),
        ),
    ],
    "billing_lines": [
        *[_make_charge_row("2024-01-31", ENDPOINT, "1.25")] * 2,
        _make_charge_row("2024-01-01", None, "-0.5"),
        _make_charge_row("2024-05-01", ENDPOINT, "9"),
    ],
    "object_versions": [
        _version("outputs/old", "1", 0, "2024-03-31 23:59:59"),
        _version("outputs/old", "0", 2_000_000_000, "2024-01-01", latest=False),
        _version("outputs/new", "1", 5, "2024-04-01"),
        _version("outputs/gone", "1", None, "2024-01-01"),
        *(_version("images/app", version, 1, "2024-02-01") for version in "aBcd"),
    ],
}
EXPECTED = {
    serving.json_requests_rule_score: [
        (1, 1, 10.0, 0.25, 2.5),
        (1, 2, -1.0, None, 0.0),
        (3, 1, None, None, None),
    ],
    serving.csv_requests_rule_score: [
        (4, 1, 20.0, None, 4.0),
        (4, 2, None, None, None),
    ],
    serving.endpoint_latency_summary: [
        ("json", 2, 2.5, 4.0, 4.0),
        ("csv", 1, 7.0, 7.0, 7.0),
    ],
    experiments.run_leaderboard: [
        (
            "sk-tips-deep-1",
            1,
            None,
            300.0,
            *[None] * 4,
            1.2346,
            None,
            None,
            None,
            1800,
            0.067,
            "models/deep",
        ),
        ("my-sk-tips-2", 2, *[None] * 10, 0, 0.0, None),
    ],
    experiments.latest_completed_run: [
        ("sk-tips-", "my-sk-tips-2", at("2024-04-03"), None),
        ("sk-tips-deep", "sk-tips-deep-1", at("2024-04-02"), "models/deep"),
    ],
    experiments.log_metrics_extract: [
        ("job", "validation:mae", 1.25, at("2024-03-03 02:00"), 3),
        ("job", "validation:r2", -0.5, at("2024-03-03 01:00"), 1),
    ],
    experiments.log_learning_curves: [("job", 3, 4.0, 2.0, 1, 2.0, 0.5)],
    monitoring.cold_start_report: [("api", at("2024-03-02 12:00"), 1, 2, 900.5, 2.75)],
    monitoring.alarm_episodes: [
        ("fn", at("2024-03-31 23:59"), at("2024-04-01 00:01"), 2, 3, at(LOG[0][0]))
    ],
    monitoring.alarm_backtest: [
        ("fn", at("2024-04-01"), "ALARM", 2),
        ("fn", at("2024-04-01 00:01"), "OK", 0),
    ],
    monitoring.log_retention_apply: [
        ("fn", 4, 39, 1, 3, 29),
        ("api", 10, sum(len(line[-1]) for line in LOG[4:]), 10, 0, 0),
    ],
    housekeeping.cost_by_project_tag: [
        (date(2024, 1, 1), "other", 2, Decimal("2.500000")),
        (date(2024, 1, 1), None, 1, Decimal("-0.500000")),
    ],
    housekeeping.tagged_resource_counts: [
        ("ml endpoint", 1),
        ("fn function", 1),
        (None, 1),
    ],
    housekeeping.reclaimable_storage: [(2, 1, 2_000_000_000, 2.0, 0.05)],
    housekeeping.expired_outputs: [
        ("outputs/old", "1", 0, at("2024-03-31 23:59:59"), 30)
    ],
    housekeeping.surplus_images: [("images/app", "B", 1, at("2024-02-01"), 4)],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("records")
    for name, rows in TABLES.items():
        append_input_file(folder, name, rows)
    return str(folder)


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_returns_expected_rows(spark, data_dir, job):
    assert_same_rows(job(spark, data_dir), EXPECTED[job])


def test_minus_one_is_treated_as_missing_only_in_csv_requests(spark, data_dir):
    profile_df = serving.request_feature_profile(spark, data_dir)
    assert profile_df.count() == 2 * 16
    expected = [
        ("json", "fare_amount", 3, 1, -1.0, 4.5, 10.0),
        ("csv", "fare_amount", 2, 1, 20.0, 20.0, 20.0),
    ]
    assert_same_rows(profile_df.where("feature = 'fare_amount'"), expected)
