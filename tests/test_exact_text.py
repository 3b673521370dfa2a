"""Text that readers can easily corrupt, checked against hand-computed results. All test data is synthetic."""

import json

from meterlake.plans import csv_feed, landings, monitoring
from tests.builders import at, get_file_mtimes, append_input_file
from tests.comparison import assert_same_rows

LONG_NAME = "出租车" * 40 + "é/..%.csv"


def _write_prediction_lines(tmp_path, **lines_by_job: list[str]) -> str:
    rows = [
        (job, "f", line_no, line)
        for job, lines in lines_by_job.items()
        for line_no, line in enumerate(lines, 1)
    ]
    return append_input_file(tmp_path, "prediction_lines", rows)


def test_each_csv_line_is_read_as_one_unmodified_row(spark, tmp_path):
    flags = ["\r", "a\rb", "\x01", "\x00", "\x00x\x00", '"', "\\", " ", "#", "😀"]
    lines = [f"1,,,,,,{flag}{',' * 12}1.25" for flag in flags] + [
        " ",
        "\r",
        "\x00",
        "2" + "," * 30_000,
    ]
    rows = [
        (LONG_NAME, line_no, line)
        for line_no, line in enumerate(["header", "", *lines], 1)
    ]
    data_dir = append_input_file(
        tmp_path, "trip_csv_lines", [*rows, (LONG_NAME, 5_000_000, "3")]
    )
    trips_df = csv_feed.csv_table_read(
        spark, data_dir, lake_root=str(tmp_path / "lake")
    )
    expected = (
        [(1, flag, 1.25) for flag in flags]
        + [(None, None, None)] * 3
        + [(2, None, None), (3, None, None)]
    )
    assert_same_rows(
        [
            (row.vendorid, row.store_and_fwd_flag, row.airport_fee)
            for row in trips_df.collect()
        ],
        expected,
    )
    assert trips_df.count() == len(expected)
    stored = [
        path.read_bytes().decode()
        for path in get_file_mtimes(tmp_path / "lake")
        if path.suffix == ".txt"
    ]
    assert sorted(text.split("\n")[1:-1] for text in stored) == [lines, ["3"]]


def test_audit_trail_preserves_request_parameter_literals(spark, tmp_path):
    cases = {
        '{"requestParameters": {"a": 0.0001, "b": [12345678.5, {}]}}': (
            "?",
            "?",
            '{"a":0.0001,"b":[12345678.5,{}]}',
        ),
        r'{"requestParameters": "a, b: \"é😀\"\n}"}': ("?", "?", r'"a, b: \"é😀\"\n}"'),
        '{"x": {"requestParameters": 1}, "requestParameters": null}': ("?", "?", "{}"),
        json.dumps({"userIdentity": json.dumps({"arn": "a/b"})}): ("?", "?", "{}"),
        '{"userIdentity": {"arn": "a/b/kim"}, "sourceIPAddress": "192.0.2.7"}': (
            "kim",
            "192.0.x.x",
            "{}",
        ),
        '{"requestParameters": {"cut": 1}': ("?", "?", "{}"),
    }
    event_names = ["DeleteEndpoint", "CreateTrainingJob"]
    rows = [
        (event_id, at("2024-04-02"), event_names[event_id % 2], detail)
        for event_id, detail in enumerate(cases)
    ]
    audit_df = monitoring.audit_trail_latest(
        spark, append_input_file(tmp_path, "audit_events", rows)
    ).orderBy("event_id")
    assert audit_df.select("actor", "source_address", "target").collect() == list(
        cases.values()
    )


def test_landing_event_parser_skips_non_object_records(spark, tmp_path):
    record = {
        "s3": {
            "bucket": {"name": "b"},
            "object": {"key": "raw/a+b%3D1.parquet", "size": 2_500_000},
        }
    }
    body = json.dumps({"Records": [json.dumps(record), [record], record]})
    noon = at("2024-04-01 12:00")
    parsed_df = landings.landing_events_parse(
        spark, append_input_file(tmp_path, "landing_events", [(1, noon, body)])
    )
    assert parsed_df.collect() == [(1, 3, noon, "b", "raw/a b=1.parquet", 2.5)]
