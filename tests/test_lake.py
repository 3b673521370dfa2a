"""Test lake storage: dataset versions, external tables, partitions, exports and training channels."""

import re
from collections import defaultdict
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from meterlake.operators.cleaning import clean_trips
from meterlake.operators.splits import training_channel_filters
from meterlake.periods import REPORT_MONTH
from meterlake.plans import csv_feed, experiments, housekeeping
from meterlake.plans.flow import TripFlow
from meterlake.schemas import CHANNEL_COLUMNS, FEATURE_TABLE_COLUMNS, to_ddl
from meterlake.session import get_checkpoint_dir
from meterlake.sources import catalog, channels
from meterlake.sources.lake import Lake
from meterlake.sources.monthly_table import MonthlyTable, select_period
from meterlake.sources.tables import read_table, register_raw_trips, table_path
from tests.builders import (
    get_file_mtimes,
    create_dataframe,
    append_input_file,
    get_physical_plan,
    read_stored_rows,
    trip,
)
from tests.comparison import assert_same_rows


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "the lake"))


def _count_trips_by_month(table: MonthlyTable) -> dict[int, int]:
    return dict(table.read().groupBy("month").count().collect())


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_partially_written_version_is_neither_read_nor_reused(lake):
    dataset = lake.dataset("processed/things")

    def write(output_dir: str) -> None:
        lake.storage.write_text(f"{output_dir}/data", "rows")

    def write_and_fail(output_dir: str) -> None:
        write(output_dir)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        dataset.ensure(write_and_fail, "input")
    assert dataset.latest() is None
    assert dataset.ensure(write, "input").endswith("/v2")
    assert dataset.ensure(write_and_fail, "input").endswith("/v2")
    assert (
        dataset.ensure(write, "other input")
        == dataset.latest()
        == f"{dataset.folder}/v3"
    )


def test_new_raw_files_trigger_stage_rebuild(spark, lake, tmp_path):
    data_dir = append_input_file(tmp_path, "yellow_trips", [trip()])
    initial_stage = TripFlow(spark, data_dir, lake.root).clean
    catalog.unregister_table(spark, lake.table(initial_stage.origin))
    assert TripFlow(spark, data_dir, lake.root).clean.origin == initial_stage.origin
    append_input_file(tmp_path, "yellow_trips", [trip()])
    assert TripFlow(spark, data_dir, lake.root).clean.rows.count() == 2


def test_same_size_overwrite_triggers_stage_rebuild(spark, lake, tmp_path):
    data_dir = append_input_file(tmp_path, "yellow_trips", [trip(tip_amount=2.0)])
    assert TripFlow(spark, data_dir, lake.root).clean.rows.first().tip_amount == 2
    append_input_file(tmp_path / "corrected", "yellow_trips", [trip(tip_amount=3.0)])
    old_file, new_file = (
        root / "yellow_trips.parquet/part-0.parquet"
        for root in (tmp_path, tmp_path / "corrected")
    )
    assert old_file.stat().st_size == new_file.stat().st_size
    old_file.write_bytes(new_file.read_bytes())
    assert TripFlow(spark, data_dir, lake.root).clean.rows.first().tip_amount == 3


def test_raw_table_registration_is_idempotent_and_drop_preserves_files(
    spark, lake, tmp_path
):
    location = table_path(
        append_input_file(tmp_path, "yellow_trips", [trip()] * 3), "yellow_trips"
    )
    mtimes_before = get_file_mtimes(location)
    table_name = register_raw_trips(lake, location)
    assert register_raw_trips(lake, location) == table_name
    assert spark.table(table_name).count() == 3
    assert "tpep_pickup_datetime TIMESTAMP_NTZ" in catalog.get_table_ddl(
        spark, table_name
    )
    catalog.unregister_table(spark, table_name)
    assert not spark.catalog.tableExists(table_name)
    assert get_file_mtimes(location) == mtimes_before


def test_unregister_table_rejects_managed_table(spark, lake):
    spark.range(1).write.saveAsTable(f"{lake.database}.managed")
    with pytest.raises(ValueError, match="not an external table"):
        catalog.unregister_table(spark, f"{lake.database}.managed")


def test_bucketed_write_respects_files_per_bucket(spark, lake, small_dir):
    clean_df = clean_trips(read_table(spark, small_dir, "yellow_trips")).repartition(6)
    single_file_table = MonthlyTable(lake, lake.path("compact/v1"), buckets=2)
    multi_file_table = MonthlyTable(
        lake, lake.path("divided/v1"), buckets=2, files_per_bucket=3
    )
    for table, expected_file_count in ((single_file_table, 6), (multi_file_table, 18)):
        table.write(clean_df)
        paths = [
            path for path in get_file_mtimes(table.folder) if path.suffix == ".parquet"
        ]
        assert len(paths) == expected_file_count
        buckets_by_zone = defaultdict(set)
        for path in paths:
            for zone in pq.ParquetFile(path).read()["pulocationid"].to_pylist():
                buckets_by_zone[zone].add(path.name.split("_")[-1].split(".")[0])
        assert all(len(bucket_ids) == 1 for bucket_ids in buckets_by_zone.values())
        assert_same_rows(table.read().drop("year", "month"), clean_df)


def test_bucketing_does_not_limit_feature_build_parallelism(
    spark, lake, tmp_path, monkeypatch
):
    plans = []

    def capture_plan_and_write(df, *args) -> None:
        plans.append(get_physical_plan(df))
        catalog.write_table(df, *args)

    monkeypatch.setattr("meterlake.plans.flow.write_table", capture_plan_and_write)
    pipeline = TripFlow(
        spark, append_input_file(tmp_path, "yellow_trips", [trip()]), lake.root
    )
    assert pipeline.partitioned.rows.count() == pipeline.features.rows.count() == 1
    assert "trips_by_month" in plans[-1]
    assert re.search(r"Exchange hashpartitioning\(pulocationid#\d+, _slice", plans[-1])


def test_select_period_prunes_month_partitions(spark, lake):
    table = MonthlyTable(lake, lake.path("trips/v1"))
    table.write(
        clean_trips(
            create_dataframe(spark, "yellow_trips", [trip(), trip("2024-02-10")])
        )
    )
    for path in get_file_mtimes(f"{table.folder}/year=2024/month=2"):
        # Corrupt the file so the read fails unless its partition is pruned.
        path.write_bytes(b"x" * path.stat().st_size)
    assert select_period(table.read(), REPORT_MONTH).count() == 1


@pytest.mark.parametrize("buckets", [None, 2])
def test_replace_month_overwrites_only_target_partition(spark, lake, buckets):
    def make_clean_trips(*pickup_times: str):
        return clean_trips(
            create_dataframe(spark, "yellow_trips", map(trip, pickup_times))
        )

    table = MonthlyTable(lake, lake.path("trips/v1"), buckets)
    table.write(make_clean_trips("2024-01-05", "2024-02-05"))
    february_mtimes = get_file_mtimes(f"{table.folder}/year=2024/month=2")
    for _ in range(2):
        table.replace_month(
            make_clean_trips("2024-01-06", "2024-01-06", "2024-02-06"), 2024, 1
        )
        assert _count_trips_by_month(table) == {1: 2, 2: 1}
        assert_same_rows(spark.read.parquet(table.folder), table.read())
    assert get_file_mtimes(f"{table.folder}/year=2024/month=2") == february_mtimes

    table.replace_month(make_clean_trips("2024-03-01"), 2024, 3)
    table.replace_month(make_clean_trips(), 2024, 2)
    catalog.unregister_table(spark, table.name)
    assert _count_trips_by_month(table) == {1: 2, 3: 1}


def test_interrupted_partition_swap_is_rolled_forward(spark, lake, monkeypatch):
    table = MonthlyTable(lake, lake.path("trips/v1"), 2)
    original_move = lake.storage.move
    table.write(
        clean_trips(
            create_dataframe(spark, "yellow_trips", [trip(), trip("2024-02-05")])
        )
    )

    def move_to_backup_or_fail(source: str, target: str) -> None:
        if "replaced" not in target:
            raise InterruptedError
        original_move(source, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(lake.storage, "move", move_to_backup_or_fail)
        table.replace_month(
            clean_trips(create_dataframe(spark, "yellow_trips", [trip()] * 3)), 2024, 1
        )
    assert _count_trips_by_month(table) == {1: 3, 2: 1}
    assert spark.read.parquet(f"{table.last_reload()}/replaced").count() == 1


def test_features_are_rebuilt_only_when_input_trips_change(spark, lake, tmp_path):
    data_dir = append_input_file(tmp_path, "yellow_trips", [trip(), trip("2024-02-05")])
    initial_features = TripFlow(spark, data_dir, lake.root).features
    table = TripFlow(spark, data_dir, lake.root).monthly_table(from_raw=True)
    assert (
        TripFlow(spark, data_dir, lake.root).features.origin == initial_features.origin
    )
    table.replace_month(
        clean_trips(create_dataframe(spark, "yellow_trips", [trip()] * 3)), 2024, 1
    )
    assert TripFlow(spark, data_dir, lake.root).features.rows.count() == 4


def test_completed_export_is_not_rewritten(spark, lake, small_dir):
    first_run_df = csv_feed.trips_csv_export(spark, small_dir, lake_root=lake.root)
    mtimes_before = get_file_mtimes(lake.root)
    assert_same_rows(
        csv_feed.trips_csv_export(spark, small_dir, lake_root=lake.root), first_run_df
    )
    assert get_file_mtimes(lake.root) == mtimes_before


def test_every_csv_line_is_converted_rejected_or_skipped(spark, lake, awkward_dir):
    converted_count = csv_feed.csv_to_parquet_convert(
        spark, awkward_dir, lake_root=lake.root
    ).count()
    rejected_df = spark.read.parquet(
        f"{lake.dataset('processed/trip_feed').latest()}/outcome=rejected"
    )
    rejected_lines = set(
        map(tuple, rejected_df.select("file_name", "line_no", "line_text").collect())
    )
    lines = {
        tuple(row.values()) for row in read_stored_rows(awkward_dir, "trip_csv_lines")
    }
    assert rejected_lines < lines
    assert converted_count + len(rejected_lines) + sum(
        line_no == 1 or not text for _, line_no, text in lines
    ) == len(lines)


def test_write_channels_rejects_existing_output_and_unknown_split(spark, tmp_path):
    def export(dir_name: str, *splits: str) -> None:
        features_df = create_dataframe(
            spark, to_ddl(FEATURE_TABLE_COLUMNS), [{"split": split} for split in splits]
        )
        channels.write_channels(
            features_df, str(tmp_path / dir_name), training_channel_filters()
        )

    export("used", "train")
    assert channels.read_channel(spark, str(tmp_path / "used/train")).collect() == [
        (-1,) * 17
    ]
    assert channels.read_channel(spark, str(tmp_path / "used/validation")).count() == 0
    with pytest.raises(FileExistsError):
        export("used", "train")
    with pytest.raises(ValueError, match="none of the channels"):
        export("fresh", "train", "holiday")
    assert not (tmp_path / "fresh").exists()


def test_channel_read_is_recursive_and_rejects_malformed_rows(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        channels.read_channel(spark, str(tmp_path))
    line = ",".join(["-1", "-1.0", *["0.5"] * (len(CHANNEL_COLUMNS) - 2)]) + "\n"
    (tmp_path / "a=1/b").mkdir(parents=True)
    for name, content in {
        "top": line,
        "a=1/b/deep.csv": line,
        ".notes": "words\n",
    }.items():
        (tmp_path / name).write_text(content)
    assert (
        channels.read_feature_matrix(spark, str(tmp_path)).collect()
        == [(-1, None, *[0.5] * 15)] * 2
    )
    for invalid_value in ("half", "1d", "7f", "", "NaN", " 1", "1,2"):
        (tmp_path / "bad").write_text(line.replace("0.5", invalid_value, 1))
        with pytest.raises(Exception, match="is not 17 numbers"):
            channels.read_feature_matrix(spark, str(tmp_path)).select(
                "tip_amount"
            ).collect()


def test_candidate_model_card_is_replaced_only_by_qualifying_run(
    spark, lake, awkward_dir
):
    def promote(family: str) -> str:
        experiments.candidate_promote(
            spark, awkward_dir, lake_root=lake.root, family=family
        )
        return lake.storage.read_json(
            f"{lake.dataset('models/candidate').latest()}/candidate.json"
        )["job_name"]

    assert promote("sk-tips-") == "my-sk-tips-deep-B"
    assert promote("no such family") == "my-sk-tips-deep-B"
    assert promote("sk-tips-nan") == "sk-tips-nan"


def test_resource_tag_merge_is_idempotent(spark, lake, awkward_dir, tmp_path):
    first_run_df = housekeeping.resource_tag_merge(
        spark, awkward_dir, lake_root=lake.root
    )
    merged_path = Path(
        lake.dataset("processed/resources").latest().removeprefix("file:")
    )
    data_dir = append_input_file(
        tmp_path, "cloud_resources", pq.read_table(merged_path).to_pylist()
    )
    assert_same_rows(housekeeping.resource_tag_merge(spark, data_dir), first_run_df)
