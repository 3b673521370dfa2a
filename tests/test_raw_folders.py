"""Tests for folder-based jobs against hand-computed rows and their table-based equivalents. All files are synthetic."""

from pathlib import Path

import pyarrow as pa
import pytest

from meterlake.plans import csv_feed, landings, raw_folders
from meterlake.schemas import TRIP_COLUMNS
from meterlake.sources.folders import resolve_folder, list_files, read_lines
from meterlake.sources.lake import Lake
from tests.builders import at, get_file_mtimes, make_parquet_bytes, read_stored_rows
from tests.comparison import assert_same_rows

HEADER = ",".join(TRIP_COLUMNS)


def _store(root: Path, files: dict[str, bytes | str]) -> str:
    for key, content in files.items():
        (root / key).parent.mkdir(parents=True, exist_ok=True)
        (root / key).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(root)


def _make_csv_line(**fields: object) -> str:
    return ",".join(str(fields.get(name, "")) for name in TRIP_COLUMNS)


@pytest.mark.parametrize("range_bytes", [1, 4, 1000])
def test_line_numbers_are_independent_of_split_size(spark, tmp_path, range_bytes):
    files = {
        "a": "one\n\nthrée\r\na rather long line\n\n",
        "_b/c": "\nno end",
        "d": "\n",
        "e": "",
    }
    folder = resolve_folder(spark, _store(tmp_path, files))
    expected = [
        (key, line_no, line)
        for key, text in files.items()
        for line_no, line in enumerate(
            text.removesuffix("\n").split("\n") if text else [], 1
        )
    ]
    assert_same_rows(
        read_lines(list_files(spark, folder), folder, range_bytes), expected
    )


def test_consolidates_raw_files_into_one_table_with_per_file_report(spark, tmp_path):
    lines = [
        HEADER,
        _make_csv_line(
            vendorid=3_000_000_000, passenger_count="2.0", fare_amount=1.005
        ),
        "",
        _make_csv_line(passenger_count=1.5, tpep_pickup_datetime="2024-01-02 03:04:05"),
        _make_csv_line(fare_amount="free"),
        HEADER,
    ]
    valid_parquet = make_parquet_bytes(
        Fare_Amount=pa.array([2.5, float("nan")]), passenger_count=pa.array([1, 3])
    )
    raw_files = {
        "raw/yellow_csv/a.csv": "\n".join(lines),
        "raw/yellow/empty.csv": "",
        "raw/yellow/_late/x=1 é%/b.parquet": valid_parquet,
        "raw/yellow/wide.parquet": make_parquet_bytes(vendorid=pa.array([1])),
        "raw/yellow/empty.parquet": b"",
        **dict.fromkeys(
            ["raw/yellow/_b.parquet", "raw/yellow/b.PARQUET", "raw/yellower/b.parquet"],
            valid_parquet,
        ),
    }
    root = _store(tmp_path / "bucket", raw_files)
    lake = Lake(spark, str(tmp_path / "lake"))
    expected = [
        ("raw/yellow_csv/a.csv", True, 2, 2, 2, 1.01, at("2024-01-02 03:04:05")),
        ("raw/yellow/empty.csv", True, 0, 0, None, None, None),
        ("raw/yellow/_late/x=1 é%/b.parquet", True, 0, 2, 4, 2.5, None),
        ("raw/yellow/wide.parquet", False, 0, 0, None, None, None),
        ("raw/yellow/empty.parquet", False, 0, 0, None, None, None),
    ]
    assert_same_rows(
        raw_folders.raw_folder_consolidate(spark, root, lake_root=lake.root), expected
    )
    version = lake.dataset("processed/delivered_trips").latest()
    trips_df = spark.table(lake.table(version))
    assert trips_df.dtypes == [*TRIP_COLUMNS.items(), ("object_key", "string")]
    assert (
        len(trips_df.inputFiles()) == 1
        and trips_df.where("vendorid IS NOT NULL").isEmpty()
    )
    rejected_df = (
        spark.read.parquet(f"{version}/_rejected/rows")
        .select("line_no", "line_text")
        .dropna()
    )
    assert_same_rows(rejected_df, [(5, lines[4]), (6, HEADER)])

    mtimes_before = get_file_mtimes(tmp_path)
    assert_same_rows(
        raw_folders.raw_folder_consolidate(spark, root, lake_root=lake.root), expected
    )
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_crawl_detects_tables_partitions_types_and_schema_drift(spark, tmp_path):
    files = {
        "sales/day=1/eu/a.parquet": make_parquet_bytes(
            ID=pa.array([1, 2]), fare=pa.array([1.0, 2.0])
        ),
        "sales/day=2/eu/hour=3/b.parquet": make_parquet_bytes(
            id=pa.array([3], pa.int32()), fare=pa.array([3.0])
        ),
        "sales/eu/cut.parquet": b"PAR1",
        "sales/eu/_skipped.parquet": b"",
        "sales/eu/a.csv": "ID,Fare,Note\n1,2,\n\nID,Fare,Note\nshort\n",
        "sales/eu/b.csv": "fare\n2.5",
        "sales/eu/empty.csv": "",
        "broken.parquet": b"",
    }
    tables_df = raw_folders.lake_folder_crawl(
        spark, _store(tmp_path, files), declared="id bigint, fare double"
    )
    assert_same_rows(
        tables_df,
        [
            (
                "sales/eu",
                "parquet",
                3,
                1,
                3,
                ["day", "hour"],
                ["fare:double", "id:bigint", "id:int"],
                ["id"],
            ),
            (
                "sales/eu",
                "csv",
                3,
                1,
                4,
                [],
                ["fare:double", "id:bigint", "note:string"],
                ["id"],
            ),
            ("", "parquet", 1, 1, 0, [], [], []),
        ],
    )


@pytest.mark.parametrize(
    "job", [raw_folders.raw_folder_consolidate, raw_folders.lake_folder_crawl]
)
def test_empty_folder_returns_no_rows(spark, tmp_path, job):
    assert job(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "job",
    [
        csv_feed.csv_to_parquet_convert,
        csv_feed.csv_schema_infer,
        csv_feed.first_lines_in_file_order,
    ],
)
def test_csv_folder_input_matches_table_input(spark, small_dir, tmp_path, job):
    files: dict[str, str] = {}
    for row in sorted(
        read_stored_rows(small_dir, "trip_csv_lines"), key=lambda row: row["line_no"]
    ):
        files[row["file_name"]] = (
            f"{files.get(row['file_name'], '')}{row['line_text']}\n"
        )
    assert_same_rows(
        job(spark, "", csv_folder=_store(tmp_path, files)), job(spark, small_dir)
    )


@pytest.mark.parametrize(
    "job", [landings.parquet_schema_drift, landings.landed_files_read]
)
def test_landing_folder_input_matches_table_input(spark, small_dir, tmp_path, job):
    root = _store(
        tmp_path,
        {
            row["object_key"]: row["content"]
            for row in read_stored_rows(small_dir, "landed_files")
        },
    )
    assert_same_rows(job(spark, "", bucket_root=root), job(spark, small_dir))
