"""Tests for request parsing and responses, using Python's JSON and number parsers as the reference."""

import itertools
import json
import re

from pyspark.sql import functions as F

from meterlake.ml.baselines import build_heuristic_baseline
from meterlake.ml.scoring import format_csv_responses, json_replies, score_requests
from meterlake.operators.requests import (
    deduplicate_requests,
    parse_csv_requests,
    parse_json_requests,
)
from meterlake.plans import serving, serving_sql
from meterlake.schemas import FEATURES
from tests.builders import create_dataframe, get_physical_plan, read_stored_rows
from tests.comparison import assert_same_rows, run_sql

# Synthetic request bodies, many of them intentionally malformed.
_VALUES = [
    *[
        "1",
        "-1",
        "2.50",
        "1E2",
        "0.1234567890123456789",
        "123456789012345678901234567890",
        "true",
        "false",
        "null",
    ],
    *[
        '""',
        '" "',
        '" 3.5 "',
        '"+.5e1"',
        '"\\u0037"',
        '"true"',
        '"1d"',
        '"inf"',
        '"1\\n"',
        '"1 2"',
        '"null"',
    ],
    *["[]", "[1]", "{}", '{"a": 1, "a": 2}', "NaN", "01", "1.", "'1'", "tru", ""],
]
_TRIPS = [
    *[f'{{"fare_amount": {value}}}' for value in _VALUES],
    *[f'{{"é": {value}, "Z": 1, "avg_mph": 2}}' for value in _VALUES],
    *[
        '{"fare_amount": "x", "fare_amount": 4}',
        '{"fare_amount": 4, "fare_amount": null}',
        '{"trips": 1}',
    ],
    *[
        '{"fare_amount": 4, "fare_amount": []}',
        '{"a": 1, "a": 2}',
        "{}",
        "null",
        "7",
        '"{}"',
        "[{}]",
        "{a: 1}",
    ],
]
_BODY_TEMPLATES = [
    "@",
    " \n@\t",
    "@ x",
    "@}",
    "@,@",
    "@]",
    '{"trips": @}',
    '{"trips": [@]',
    '{"trips": [@,]}',
    '{"note": 1, "trips": [{"b": 1}, @]}',
    '{"trips": [[1, {"trips": []}]], "trips": [@]}',
    '{"trips": [{"avg_mph": 9}], "trips": [@]}',
    '{"trips": [{"avg_mph": 9}], "trips": @}',
]


def _reject_json_constant(name: str) -> None:
    raise ValueError(name)


def _parse_feature(value: object) -> float | None:
    if value is None or value == "":
        return None
    if isinstance(value, str) and not re.fullmatch(r" *[-+.0-9eE]+ *", value):
        raise ValueError(value)
    return float(value)


def _expected_parse_result(body: str) -> tuple:
    try:
        document = json.loads(body, parse_constant=_reject_json_constant)
        raw_trips = document["trips"] if "trips" in document.keys() else [document]
        if type(raw_trips) is not list or not raw_trips:
            return None, None
        trips = [
            [_parse_feature(item.get(name)) for name in FEATURES] for item in raw_trips
        ]
    except (ValueError, TypeError, AttributeError):
        return None, None
    return trips, sorted(set().union(*raw_trips).difference(FEATURES))


def _make_requests_df(
    spark, api: str, bodies: list[str], content_type: str = "text/csv"
):
    rows = [
        {"request_id": n, "api": api, "content_type": content_type, "body": body}
        for n, body in enumerate(bodies)
    ]
    return create_dataframe(spark, "score_requests", rows)


def test_json_parsing_matches_python_parser(spark):
    bodies = [
        template.replace("@", trip)
        for template, trip in itertools.product(_BODY_TEMPLATES, _TRIPS)
    ]
    parsed_rows = parse_json_requests(
        _make_requests_df(spark, "json", bodies).repartition(4)
    ).collect()
    assert [
        row.body
        for row in parsed_rows
        if (row.trips, row.ignored_keys) != _expected_parse_result(row.body)
    ] == []
    assert all((row.error is None) == (row.trips is not None) for row in parsed_rows)


def test_json_responses_preserve_trip_order_and_report_errors(spark):
    fares = list(range(300, -3, -1))
    bodies = [
        json.dumps({"trips": [{"fare_amount": fare, "note": 1} for fare in fares]}),
        '{"trips": []}',
    ]
    scored_df = score_requests(
        build_heuristic_baseline(0.125),
        parse_json_requests(_make_requests_df(spark, "json", bodies)),
    )
    model_card = {
        "scores": {"boosted": {"mae": 1.25}},
        "trained_at_utc": "2024-04-01T00:00:00Z",
    }
    success, failure = (
        json_replies(scored_df, model_card).orderBy("request_id").collect()
    )
    assert (success.status, success.n, success.ignored_keys, success.error) == (
        200,
        len(fares),
        ["note"],
        None,
    )
    assert success.predicted_tip == [
        round(max(fare, 0) / 8 + 1e-9, 2) for fare in fares
    ]
    assert (success.model, success.expected_features) == (
        (1.25, "2024-04-01T00:00:00Z"),
        None,
    )
    assert (
        failure.status,
        failure.n,
        failure.predicted_tip,
        failure.ignored_keys,
        failure.model,
    ) == (400, None, None, None, None)
    assert failure.error
    assert failure.expected_features == list(FEATURES)


def test_csv_responses_have_one_line_per_input_row(spark):
    parsed_df = parse_csv_requests(
        _make_requests_df(spark, "csv", [",,,10\r\n\r\n,,,-3\n,,,1e5", "1,x", ""])
    )
    assert_same_rows(
        format_csv_responses(
            score_requests(build_heuristic_baseline(), parsed_df)
        ).withColumn("error", F.length("error") > 0),
        [
            (0, True, 3, "2.0000\n0.0000\n20000.0000\n", None),
            (1, False, None, None, True),
            (2, False, None, None, True),
        ],
    )


def test_requests_are_shuffled_once_and_parsed_without_python_udfs(spark):
    parsed_df = parse_json_requests(
        deduplicate_requests(_make_requests_df(spark, "json", ["{}", "{}"]))
    )
    plan = get_physical_plan(score_requests(build_heuristic_baseline(), parsed_df))
    assert plan.count("Exchange") == 1
    assert "Python" not in plan


def test_outcomes_account_for_every_request(spark, awkward_dir):
    outcomes = serving.request_outcomes(spark, awkward_dir).collect()
    request_ids = {
        row["request_id"] for row in read_stored_rows(awkward_dir, "score_requests")
    }
    assert sum(row.requests for row in outcomes) == len(request_ids)
    scoring_queries = {
        "json": serving_sql.JSON_REQUESTS_RULE_SCORE,
        "csv": serving_sql.CSV_REQUESTS_RULE_SCORE,
    }
    for api, query in scoring_queries.items():
        accepted_ids = {row[0] for row in run_sql(query, awkward_dir).fetchall()}
        assert sum(
            row.requests for row in outcomes if row.api == api and row.error is None
        ) == len(accepted_ids)
