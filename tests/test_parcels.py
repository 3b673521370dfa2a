"""Tests that rows are shuffled in compressed batches to the tasks that write large files. All data is synthetic."""

import re

import pyarrow as pa
from pyspark.sql import functions as F

from meterlake.plans import layouts, raw_folders
from meterlake.schemas import TRIP_COLUMNS
from meterlake.sources import monthly_table, parcels
from tests.builders import (
    get_file_mtimes,
    create_dataframe,
    append_input_file,
    make_parquet_bytes,
    get_physical_plan,
    trip,
)
from tests.comparison import assert_same_rows

PACKED_SHUFFLE_PATTERN = re.compile(
    r"MapInArrow _unpack.*\n.*Exchange.*\n.*MapInArrow _pack"
)


def _capture_write_plans(monkeypatch, module) -> list[str]:
    plans, write_table = [], module.write_table
    monkeypatch.setattr(
        module,
        "write_table",
        lambda df, *args: plans.append(get_physical_plan(df)) or write_table(df, *args),
    )
    return plans


def test_pack_round_trip_preserves_rows_and_shuffle_key(spark, monkeypatch):
    monkeypatch.setattr(parcels, "_PACKED_AT_ONCE_BYTES", 1)
    edge_cases = [
        trip(None),
        trip("2024-03-10 02:30:00.000001"),
        trip("1000-01-01", store_and_fwd_flag="é"),
        {},
    ]
    trips_df = create_dataframe(
        spark,
        "yellow_trips",
        [*edge_cases, *[trip(pulocationid=1, fare_amount=float("inf"))] * 3],
    )
    packed_df = parcels.pack(trips_df, F.col("pulocationid"))
    assert_same_rows(parcels.unpack(packed_df, trips_df.schema), trips_df)
    packed_zone_df = packed_df.where(F.col(parcels.ADDRESS) == 1)
    assert_same_rows(
        parcels.unpack(packed_zone_df, trips_df.schema),
        trips_df.where("pulocationid = 1"),
    )
    assert parcels.unpack(parcels.pack(trips_df.limit(0)), trips_df.schema).isEmpty()


def test_raw_folder_consolidation_uses_packed_shuffle(spark, tmp_path, monkeypatch):
    plans = _capture_write_plans(monkeypatch, raw_folders)
    (tmp_path / "in/raw/yellow").mkdir(parents=True)
    (tmp_path / "in/raw/yellow/a.parquet").write_bytes(
        make_parquet_bytes(fare_amount=pa.array([1.0, 2.0]))
    )
    report_df = raw_folders.raw_folder_consolidate(
        spark, str(tmp_path / "in"), lake_root=str(tmp_path / "lake")
    )
    assert_same_rows(report_df.select("trips", "fare_total"), [(2, 3.0)])
    assert [bool(PACKED_SHUFFLE_PATTERN.search(plan)) for plan in plans] == [True]


def test_partition_build_uses_packed_shuffle(spark, tmp_path, monkeypatch):
    plans = _capture_write_plans(monkeypatch, monthly_table)
    data_dir = append_input_file(
        tmp_path / "in", "yellow_trips", [trip(), trip(), trip("2024-03-10 02:30:00")]
    )
    monthly_df = layouts.trips_partition_build(
        spark, data_dir, lake_root=str(tmp_path / "lake")
    )
    assert_same_rows(monthly_df.select("month", "trips"), [(1, 2), (3, 1)])
    assert [bool(PACKED_SHUFFLE_PATTERN.search(plan)) for plan in plans] == [True]


def test_reload_splits_large_buckets_across_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(monthly_table, "_TRIPS_PER_FILE", 10)
    january, february = (
        [trip(f"2024-0{month}-05 12:{minute:02}:00") for minute in range(60)]
        for month in (1, 2)
    )
    csv_rows = [
        TRIP_COLUMNS,
        *([str(row.get(name, "")) for name in TRIP_COLUMNS] for row in january),
    ]
    append_input_file(
        tmp_path / "in",
        "trip_csv_lines",
        [("a.csv", *line) for line in enumerate(map(",".join, csv_rows), 1)],
    )
    data_dir = append_input_file(tmp_path / "in", "yellow_trips", [trip(), *february])
    monthly_df = layouts.month_partition_reload(
        spark, data_dir, lake_root=str(tmp_path / "lake")
    )
    assert_same_rows(monthly_df, [(2024, 1, 60, 600.0), (2024, 2, 60, 600.0)])
    files = [
        path for path in get_file_mtimes(tmp_path / "lake") if path.suffix == ".parquet"
    ]
    partition_dirs = [
        path.parent.name for path in files if "_reloads" not in path.parts
    ]
    assert (partition_dirs.count("month=1"), partition_dirs.count("month=2")) == (3, 3)
