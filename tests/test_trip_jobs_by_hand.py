"""Tests for trip jobs against hand-computed results on a 12-trip dataset."""

import math

import pytest

from meterlake.plans import exploration, feature_table, layouts
from meterlake.schemas import PICKUP
from tests.builders import at, append_input_file, trip
from tests.comparison import assert_same_rows

TRAIN = [
    trip("2024-01-06 08:00", fare_amount=10.0, tip_amount=1.0, total_amount=11.0),
    trip("2024-01-06 08:01", fare_amount=30.0, tip_amount=9.0, total_amount=39.0),
    trip(
        "2024-02-05 12:00",
        fare_amount=20.0,
        tip_amount=5.0,
        total_amount=25.0,
        pulocationid=None,
    ),
]
VALID = [
    trip("2024-03-01 00:00", fare_amount=10.0, tip_amount=0.0),
    trip(
        "2024-03-16 00:00",
        fare_amount=60.0,
        tip_amount=10.0,
        pulocationid=9,
        passenger_count=None,
    ),
]
CLEAN_ONLY = [
    trip(payment_type=2, tip_amount=0.0),
    trip(seconds=59.9),
    trip("2024-02-01", tip_amount=200.0),
]
DIRTY = [
    trip(None),
    trip("2009-01-01"),
    trip(trip_distance=math.nan),
    trip(seconds=-1, total_amount=0.0),
]


def _make_feed_line(pickup_date: str, fare: str) -> str:
    return f"1,{pickup_date} 10:00:00,{pickup_date} 10:30:00,1.0,2,1,N,7,8,1,{fare},0,0,1,0,0,9,0,0"


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("by_hand")
    csv_lines = [
        _make_feed_line("2024-01-09", "7.5"),
        "",
        _make_feed_line("2024-02-09", "8"),
        _make_feed_line("2024-01-09", "x"),
        "1,2",
    ]
    append_input_file(
        folder,
        "trip_csv_lines",
        [
            ("a.csv", line_no, line)
            for line_no, line in enumerate(["header", *csv_lines], 1)
        ],
    )
    data_dir = append_input_file(
        folder, "yellow_trips", TRAIN + VALID + CLEAN_ONLY + DIRTY
    )
    return lambda job: job(spark, data_dir)


JANUARY_TIPS = [(1, 3, 4.0), (2, 1, 0.0)]
LAYOUTS = ["csv", "flat", "partitioned_by_time", "partitioned_by_keys"]


def test_null_counts(run):
    counts = {
        row.column_name: row.missing
        for row in run(exploration.raw_null_counts).collect()
    }
    assert [
        counts.get(name) for name in (PICKUP, "trip_distance", "extra", "fare_amount")
    ] == [1, 1, 12, None]


def test_leakage_correlations(run):
    ranking = sorted(
        run(exploration.leakage_correlations).collect(), key=lambda row: row.place
    )
    assert_same_rows(
        [row[:4] for row in ranking[:2]],
        [("fare_amount", 3, 1.0, True), ("total_amount", 3, 1.0, True)],
    )
    assert (ranking[2], ranking[-1]) == (
        ("airport_fee", 0, None, False, 3),
        ("vendorid", 3, None, False, 15),
    )


def test_clean_trips(run):
    assert_same_rows(
        run(layouts.trips_clean_build).select("trip_minutes"),
        [(10.0,)] * 7 + [(59 / 60,)],
    )


def test_trip_features_and_training_channel_export(run):
    second_trip_features = (
        1,
        2.0,
        10.0,
        30.0,
        0.0,
        12.0,
        3.0,
        8,
        6,
        1,
        1,
        0.2,
        2,
        10.0,
        1.0,
        60,
    )
    third_trip_features = (
        1,
        2.0,
        10.0,
        10.0,
        0.0,
        12.0,
        1.0,
        0,
        5,
        0,
        0,
        0.2,
        2,
        20.0,
        9.0,
        55 * 86_400 - 28_860,
    )
    assert_same_rows(
        run(feature_table.trip_features_build).where("zone_prev_tip IS NOT NULL"),
        [
            (7, 8, *second_trip_features, 9.0, at("2024-01-06 08:01"), "train"),
            (7, 8, *third_trip_features, 0.0, at("2024-03-01"), "valid"),
        ],
    )
    exported_df = run(feature_table.training_channels_export).where("tip_amount = 10")
    assert exported_df.collect() == [
        ("validation", 10, -1, 2, 10, 60, 0, 12, 6, 0, 6, 1, 0, -1, -1, -1, -1, -1)
    ]


def test_feature_profiles(run):
    profile = {
        row.column_name: row[1:]
        for row in run(feature_table.valid_split_profile).collect()
    }
    assert (len(profile), profile["fare_amount"], profile["passenger_count"]) == (
        19,
        (2, 2, 10, 35, 60),
        (2, 1, 1, 1, 1),
    )
    report = {
        row[:3]: row[3:] for row in run(feature_table.feature_table_check).collect()
    }
    assert (
        report["rows", "train", "count"]
        == report["nulls", "zone_prev_tip", "count"]
        == (3, False)
    )
    assert report["range", "fare_amount", "mean"] == (26, False)
    assert report["target", "valid", "median"] == (5, False)
    assert report["correlation", "fare_amount", "pearson"] == (pytest.approx(1), True)
    assert report["correlation", "tolls_amount", "pearson"] == (None, False)
