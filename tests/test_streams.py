"""Tests that streaming jobs produce the same table regardless of arrival order, batch boundaries and restarts."""

import random
from datetime import timedelta

import pytest

from meterlake.ml.baselines import build_heuristic_baseline
from meterlake.ml.scoring import score_requests
from meterlake.operators.alarms import compute_alarm_states, filter_state_changes
from meterlake.operators.requests import deduplicate_requests, parse_requests
from meterlake.plans import streams, streams_sql
from meterlake.sources.storage import Storage
from meterlake.sources.tables import read_table, stream_table
from meterlake.streaming.logs import error_metric
from meterlake.streaming.requests import build_request_scoring_job
from meterlake.streaming.tables import AppendTable, UpsertTable
from tests.builders import at, create_dataframe, append_input_file, read_stored_rows
from tests.comparison import assert_matches_sql, assert_same_rows

NOON = at("2024-04-01 12:00")


def _minutes_after_noon(minutes: int):
    return NOON + timedelta(minutes=minutes)


def _make_error_logs(*minutes: int) -> list[tuple]:
    return [
        (0, _minutes_after_noon(minute), "fn", None, "[ERROR]") for minute in minutes
    ]


def _split_rows_randomly(data_dir: str, table: str) -> list[list[dict]]:
    rows = read_stored_rows(data_dir, table)
    random.Random(5).shuffle(rows)
    return [rows[::2], rows[1::2]]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("error_metric_stream", "log_lines"),
        ("trips_ingest_stream", "yellow_trips"),
        ("zone_features_stream", "yellow_trips"),
        ("run_table_upsert_stream", "training_runs"),
    ],
)
def test_stream_matches_sql_after_out_of_order_input_and_restart(
    spark, awkward_dir, tmp_path, job, table
):
    for batch in _split_rows_randomly(awkward_dir, table):
        result_df = getattr(streams, job)(
            spark,
            append_input_file(tmp_path, table, batch),
            lake_root=str(tmp_path / "lake"),
        )
    assert_matches_sql(result_df, getattr(streams_sql, job.upper()), awkward_dir)


def test_late_error_between_alarms_retracts_state_changes(spark, tmp_path):
    def ingest_and_get_state_changes(*minutes: int):
        data_dir = append_input_file(tmp_path, "log_lines", _make_error_logs(*minutes))
        state_changes = streams.error_alarm_stream(
            spark, data_dir, lake_root=str(tmp_path / "lake")
        ).collect()
        return sorted(
            (row.minute_start.minute, row.state, row.errors) for row in state_changes
        )

    assert ingest_and_get_state_changes(0, 1, 3) == [
        (0, "ALARM", 1),
        (2, "OK", 0),
        (3, "ALARM", 1),
        (4, "OK", 0),
    ]
    assert ingest_and_get_state_changes(2, 0) == [(0, "ALARM", 2), (4, "OK", 0)]


def test_multi_minute_alarm_matches_reference_implementation(spark):
    counts = [0] * 3 + random.Random(6).choices([0, 1, 2, 3, 4], k=200) + [0] * 3
    logs_df = create_dataframe(
        spark,
        "log_lines",
        _make_error_logs(
            *[minute for minute, count in enumerate(counts) for _ in range(count)]
        ),
    )
    expected, previous_state = [], "OK"
    for minute in range(2, len(counts)):
        current_state = "ALARM" if min(counts[minute - 2 : minute + 1]) >= 2 else "OK"
        if current_state != previous_state:
            expected.append(
                ("fn", _minutes_after_noon(minute), current_state, counts[minute])
            )
        previous_state = current_state
    assert_same_rows(
        filter_state_changes(
            compute_alarm_states(logs_df, ["log_group"], threshold=2, minutes=3)
        ),
        expected,
    )


@pytest.mark.parametrize("marker_is_written", [False, True])
def test_crash_during_commit_does_not_double_count(
    spark, tmp_path, monkeypatch, marker_is_written
):
    write_text = Storage.write_text

    def crash_at_marker(storage: Storage, path: str, text: str) -> None:
        is_marker = path.endswith("_FINISHED")
        if marker_is_written or not is_marker:
            write_text(storage, path, text)
        if is_marker:
            raise InterruptedError("machine lost")

    data_dir = append_input_file(tmp_path, "log_lines", _make_error_logs(0, 1))
    job = error_metric(
        stream_table(spark, data_dir, "log_lines"), str(tmp_path / "job")
    )
    with monkeypatch.context() as patch, pytest.raises(Exception, match="machine lost"):
        patch.setattr(Storage, "write_text", crash_at_marker)
        job.catch_up()
    append_input_file(tmp_path, "log_lines", _make_error_logs(1))
    assert_same_rows(
        job.catch_up(),
        [("fn", _minutes_after_noon(0), 1, 1), ("fn", _minutes_after_noon(1), 2, 2)],
    )


def test_stream_scores_each_request_once_and_matches_batch(
    spark, awkward_dir, tmp_path
):
    for batch in _split_rows_randomly(awkward_dir, "score_requests"):
        data_dir = append_input_file(
            tmp_path,
            "score_requests",
            [*batch, {"request_id": 10**9, "api": "carrier pigeon"}],
        )
    stream_df = stream_table(spark, data_dir, "score_requests", files_per_batch=1)
    responses_df = build_request_scoring_job(
        stream_df, build_heuristic_baseline(), str(tmp_path / "job")
    ).catch_up()
    requests_df = deduplicate_requests(read_table(spark, data_dir, "score_requests"))
    batch_scored_df = score_requests(
        build_heuristic_baseline(), parse_requests(requests_df)
    )
    assert_same_rows(responses_df, batch_scored_df.select(*responses_df.columns))
    assert responses_df.count() == len(
        {row["request_id"] for row in read_stored_rows(data_dir, "score_requests")}
    )


def _get_scanned_partitions(table: AppendTable) -> set[str]:
    return {"/".join(path.split("/")[-4:-2]) for path in table.read().inputFiles()}


def test_compaction_reduces_scanned_partitions_and_preserves_rows(spark, tmp_path):
    schema = "key int, value int, live boolean"
    table = UpsertTable(
        spark, str(tmp_path), schema, ["key"], live="live", merge_every=2
    )
    assert table.read().count() == 0
    batches = [
        [(1, 1, True), (2, 1, True), (None, 1, True)],
        [(1, 2, True), (2, 2, False)],
        [(None, 3, True)],
    ]
    for batch_id, rows in enumerate(batches):
        assert table.write(create_dataframe(spark, schema, rows), batch_id)
    assert not table.write(create_dataframe(spark, schema, [(9, 9, True)]), 2)
    assert_same_rows(table.read(), [(1, 2), (None, 3)])
    assert _get_scanned_partitions(table) == {"segments/0-1", "batches/2"}


def test_many_batches_are_read_from_few_compacted_segments(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "value int", merge_every=3)
    for batch_id in range(14):
        table.write(create_dataframe(spark, "value int", [(batch_id,)]), batch_id)
        assert sorted(row.value for row in table.read().collect()) == list(
            range(batch_id + 1)
        )
    assert _get_scanned_partitions(table) == {
        "segments/0-8",
        "segments/9-11",
        "batches/12",
        "batches/13",
    }


def test_retried_requests_keep_one_state_row_per_id(spark, tmp_path):
    for _ in range(3):
        data_dir = append_input_file(
            tmp_path,
            "score_requests",
            [{"request_id": n % 2, "api": "csv"} for n in range(500)],
        )
    job = build_request_scoring_job(
        stream_table(spark, data_dir, "score_requests"),
        build_heuristic_baseline(),
        str(tmp_path / "job"),
    )
    query = job.start()
    query.awaitTermination()
    assert [state.numRowsTotal for state in query.lastProgress.stateOperators] == [2]
