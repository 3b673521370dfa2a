"""Test the landed-file jobs against results from reading each file directly with PyArrow."""

from collections import Counter, defaultdict
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from meterlake.plans import housekeeping, landings, landings_sql, streams
from meterlake.schemas import TRIP_COLUMNS
from tests.builders import (
    at,
    append_input_file,
    make_notification,
    make_parquet_bytes,
    read_stored_rows,
)
from tests.comparison import assert_same_rows, run_sql

_SPARK_TYPES = {
    "int32": "int",
    "int64": "bigint",
    "timestamp[us]": "timestamp_ntz",
    "timestamp[us, tz=UTC]": "timestamp",
    "struct<x: int64, y: int64>": "struct<x:bigint,y:bigint>",
}


@pytest.fixture(scope="module")
def contents(awkward_dir) -> dict[str, bytes]:
    return {
        row["object_key"]: row["content"]
        for row in read_stored_rows(awkward_dir, "landed_files")
    }


def _try_open_parquet(content: bytes) -> pq.ParquetFile | None:
    try:
        return pq.ParquetFile(pa.BufferReader(content))
    except (pa.ArrowException, OSError):
        return None


def _get_column_types(file: pq.ParquetFile) -> dict[str, str]:
    return {
        field.name.lower(): _SPARK_TYPES.get(str(field.type), str(field.type))
        for field in file.schema_arrow
    }


def _expected_validation_result(key: str, content: bytes) -> tuple:
    if not key.endswith(".parquet"):
        return "SKIP", None, None, None
    if file := _try_open_parquet(content):
        return (
            "LANDED",
            file.metadata.num_rows,
            file.metadata.num_columns,
            file.metadata.num_row_groups,
        )
    return "ERROR", None, None, None


def _try_read_trips(content: bytes) -> list[dict] | None:
    file = _try_open_parquet(content)
    if not file or any(
        TRIP_COLUMNS.get(name, data_type) != data_type
        for name, data_type in _get_column_types(file).items()
    ):
        return None
    try:
        return file.read().rename_columns(list(_get_column_types(file))).to_pylist()
    except OSError:
        return None


def _expected_landing_records(data_dir: str, contents: dict[str, bytes]) -> list[tuple]:
    records = run_sql(landings_sql.LANDING_EVENTS_PARSE, data_dir).fetchall()
    return [
        (
            event_time,
            event_id,
            record_no,
            key,
            size,
            *_expected_validation_result(key, contents.get(key, b"")),
        )
        for event_id, record_no, event_time, _, key, size in records
        if key.startswith("raw/")
    ]


def test_footer_audit(spark, awkward_dir, contents):
    audit_rows = landings.parquet_footer_audit(spark, awkward_dir).collect()
    expected = [
        (key, len(content) / 1e6, *_expected_validation_result(key, content))
        for key, content in contents.items()
    ]
    assert_same_rows([row[:-1] for row in audit_rows], expected)
    assert all(
        ("[ERROR]" in row.message) == (row.status == "ERROR") for row in audit_rows
    )


def test_schema_drift(spark, awkward_dir, contents):
    counts = Counter()
    for key, content in contents.items():
        if key.endswith(".parquet") and (file := _try_open_parquet(content)):
            counts.update(
                (
                    dict.fromkeys(TRIP_COLUMNS, "absent") | _get_column_types(file)
                ).items()
            )

    def classify_drift(name: str, actual_type: str) -> str:
        if name not in TRIP_COLUMNS:
            return "undeclared"
        return {"absent": "absent", TRIP_COLUMNS[name]: "match"}.get(
            actual_type, "type_differs"
        )

    expected = [
        (*column, TRIP_COLUMNS.get(column[0]), file_count, classify_drift(*column))
        for column, file_count in counts.items()
    ]
    assert_same_rows(landings.parquet_schema_drift(spark, awkward_dir), expected)


def test_each_file_is_fully_read_or_rejected(spark, awkward_dir, contents):
    rows_by_file = {
        key: _try_read_trips(content)
        for key, content in contents.items()
        if key.startswith("raw/yellow/")
        and key.endswith(".parquet")
        and key.split("/")[-1][0] not in "_."
    }
    expected = [
        (key, *map(row.get, TRIP_COLUMNS))
        for key, rows in rows_by_file.items()
        for row in rows or []
    ]
    assert_same_rows(landings.landed_files_read(spark, awkward_dir), expected)
    reasons = dict(landings.landed_files_rejected(spark, awkward_dir).collect())
    assert set(reasons) == {key for key, rows in rows_by_file.items() if rows is None}
    assert (
        reasons["raw/yellow/narrow.parquet"]
        == "fare_amount is stored as float, not double"
    )


def test_monitor_and_alarm(spark, awkward_dir, contents, tmp_path):
    records = _expected_landing_records(awkward_dir, contents)
    log_df = streams.landing_monitor_stream(spark, awkward_dir, lake_root=str(tmp_path))
    assert_same_rows(log_df, [record[1:] for record in records])

    failures = defaultdict(list)
    step = timedelta(minutes=1)
    for event_time, _, _, key, _, status, *_ in records:
        if status == "ERROR":
            failures[event_time.replace(second=0, microsecond=0)].append(key)
    alarm_starts = {
        minute: keys
        for minute, keys in failures.items()
        if minute - step not in failures
    }
    raised = [
        (minute, "ALARM", len(keys), min(keys)) for minute, keys in alarm_starts.items()
    ]
    cleared = [
        (minute + step, "OK", 0, None)
        for minute in failures
        if minute + step not in failures
    ]
    assert_same_rows(
        streams.bad_file_alarm_stream(spark, awkward_dir, lake_root=str(tmp_path)),
        raised + cleared,
    )


def test_footer_audit_and_inventory_read_from_bucket_root(spark, tmp_path):
    (tmp_path / "my bucket/day=1 100%").mkdir(parents=True)
    valid_parquet = make_parquet_bytes(2, x=pa.array([1, 2, 3]))
    corrupt_files = {
        "cut.parquet": valid_parquet[:10],
        "empty.parquet": b"",
        "_hidden.parquet": b"x",
    }
    for key, content in {
        "day=1 100%/a.parquet": valid_parquet,
        "notes.txt": b"hi",
        **corrupt_files,
    }.items():
        (tmp_path / "my bucket" / key).write_bytes(content)
    root = str(tmp_path / "my bucket")
    assert_same_rows(
        landings.parquet_footer_audit(spark, "", bucket_root=root).drop("message"),
        [
            ("day=1 100%/a.parquet", len(valid_parquet) / 1e6, "LANDED", 3, 1, 2),
            ("cut.parquet", 10e-6, "ERROR", None, None, None),
            ("empty.parquet", 0.0, "ERROR", None, None, None),
            ("_hidden.parquet", 1e-6, "ERROR", None, None, None),
            ("notes.txt", 2e-6, "SKIP", None, None, None),
        ],
    )
    sizes_df = housekeeping.lake_file_inventory(spark, "", bucket_root=root).select(
        "files", "total_mb"
    )
    assert_same_rows(sizes_df, [(1, len(valid_parquet) / 1e6), (2, 12e-6)])


def test_monitor_reads_each_landed_file_only_once(spark, tmp_path):
    noon = at("2024-04-01 12:00")
    valid_parquet = make_parquet_bytes(x=pa.array([1]))

    def land_file_and_get_statuses(event_id: int, key: str) -> list[str]:
        append_input_file(tmp_path, "landed_files", [(key, noon, valid_parquet)])
        data_dir = append_input_file(
            tmp_path,
            "landing_events",
            [(event_id, noon, make_notification("raw/a.parquet", key))],
        )
        log_df = streams.landing_monitor_stream(
            spark, data_dir, lake_root=str(tmp_path / "lake")
        )
        return [row.status for row in log_df.collect()]

    assert land_file_and_get_statuses(1, "raw/a.parquet") == ["LANDED"] * 2
    # Corrupt the file so that reading it again would fail.
    (tmp_path / "landed_files.parquet/part-0.parquet").write_bytes(b"gone")
    assert land_file_and_get_statuses(2, "raw/b.parquet") == ["LANDED"] * 4


def test_bucket_files_are_validated_once_across_restarts(spark, tmp_path):
    (tmp_path / "bucket/raw").mkdir(parents=True)
    valid_parquet = make_parquet_bytes(2, x=pa.array([1, 2, 3]))
    (tmp_path / "bucket/raw/a b.parquet").write_bytes(valid_parquet)
    (tmp_path / "bucket/raw/_empty.parquet").write_bytes(b"")
    (tmp_path / "outside.parquet").write_bytes(valid_parquet)
    path_options = {
        "lake_root": str(tmp_path / "lake"),
        "bucket_root": str(tmp_path / "bucket"),
    }
    first_event = (
        1,
        at("2024-04-01 12:01:30"),
        make_notification("raw/a+b.parquet", "raw/_empty.parquet"),
    )
    late_event = (
        2,
        at("2024-04-01 12:00:10"),
        make_notification("raw/gone.parquet", "raw/../../outside.parquet"),
    )

    data_dir = append_input_file(tmp_path, "landing_events", [first_event])
    assert streams.bad_file_alarm_stream(spark, data_dir, **path_options).count() == 2
    append_input_file(tmp_path, "landing_events", [late_event, first_event])
    assert_same_rows(
        streams.bad_file_alarm_stream(spark, data_dir, **path_options),
        [
            (at("2024-04-01 12:00"), "ALARM", 2, "raw/../../outside.parquet"),
            (at("2024-04-01 12:02"), "OK", 0, None),
        ],
    )
    log_df = streams.landing_monitor_stream(spark, data_dir, **path_options)
    assert log_df.count() == 4
    assert log_df.where("status = 'LANDED'").collect() == [
        (1, 1, "raw/a b.parquet", 5e-6, "LANDED", 3, 1, 2)
    ]
