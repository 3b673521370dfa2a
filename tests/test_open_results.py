"""Tests that jobs without a single exact result (samples, approximations, file sizes) stay within expected bounds."""

import math
import statistics
from collections import Counter

import pytest

from meterlake.plans import exploration, feature_table, layouts, serving
from meterlake.plans.shared_sql import IS_JANUARY, MODEL_TRIPS_CTES
from tests.builders import get_file_mtimes, append_input_file
from tests.comparison import run_sql


def _is_near_rank(value: float, values: list[float], quantile: float) -> bool:
    ranks = (rank for rank, other in enumerate(sorted(values), 1) if other == value)
    return any(
        abs(rank - quantile * len(values)) <= 0.001 * len(values) + 1 for rank in ranks
    )


def test_preview_returns_subset_of_table_rows(spark, small_dir):
    preview_counts = Counter(
        map(tuple, exploration.trips_preview(spark, small_dir).collect())
    )
    assert preview_counts.total() == 10
    assert preview_counts <= Counter(
        run_sql(
            "SELECT tpep_pickup_datetime, tip_amount FROM yellow_trips", small_dir
        ).fetchall()
    )


def test_samples_are_drawn_from_train_split(spark, awkward_dir):
    columns = "tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, trip_distance, fare_amount, tip_amount"
    query = f"WITH {MODEL_TRIPS_CTES} SELECT {columns} FROM model_trips WHERE split = 'train'"
    train_rows = run_sql(query, awkward_dir).fetchall()
    sampled_rows = feature_table.exact_sample(spark, awkward_dir).collect()
    small_sample, large_sample = (
        [row[1:] for row in sampled_rows if row.sample_size == size]
        for size in (1000, 1_500_000)
    )
    assert Counter(large_sample) == Counter(train_rows)
    assert len(small_sample) == 1000
    assert Counter(small_sample) <= Counter(train_rows)
    tips = [row[-1] for row in train_rows]
    standard_error = statistics.pstdev(tips) / math.sqrt(1000)
    assert statistics.fmean(row[-1] for row in small_sample) == pytest.approx(
        statistics.fmean(tips), abs=5 * standard_error
    )


def test_approximate_tip_medians_are_within_rank_tolerance(spark, awkward_dir):
    query = f"WITH {MODEL_TRIPS_CTES} SELECT split, pulocationid, list(tip_amount) FROM model_trips GROUP BY ALL"
    groups = {
        (split, zone): tips
        for split, zone, tips in run_sql(query, awkward_dir).fetchall()
    }
    for row in feature_table.tip_median_approx(spark, awkward_dir).collect():
        tips = groups.pop((row.split, row.pulocationid))
        assert (row.trips, row.mean_tip, row.max_tip) == (
            len(tips),
            pytest.approx(statistics.fmean(tips)),
            max(tips),
        )
        assert _is_near_rank(row.median_tip, tips, 0.5)
    assert not groups


def test_approximate_latency_percentiles_are_within_rank_tolerance(spark, awkward_dir):
    query = """SELECT endpoint, ts::DATE, list(latency_ms) FROM (SELECT DISTINCT * FROM score_requests)
                 WHERE NOT isnan(latency_ms) GROUP BY ALL"""
    groups = {
        (endpoint, day): latencies
        for endpoint, day, latencies in run_sql(query, awkward_dir).fetchall()
    }
    for row in serving.latency_percentiles_approx(spark, awkward_dir).collect():
        latencies = groups.pop((row.endpoint, row.call_date))
        assert (row.calls, row.max_ms) == (len(latencies), max(latencies))
        assert _is_near_rank(row.median_ms, latencies, 0.5)
        assert _is_near_rank(row.p95_ms, latencies, 0.95)
    assert not groups


def test_reported_format_sizes_match_file_sizes(spark, awkward_dir, tmp_path):
    report_df = layouts.format_size_comparison(
        spark, awkward_dir, lake_root=str(tmp_path)
    )
    sizes = {row.format: row for row in report_df.collect()}
    (trip_count,) = run_sql(
        f"SELECT count(*) FROM yellow_trips WHERE {IS_JANUARY}", awkward_dir
    ).fetchone()
    for file_format in ("csv", "parquet"):
        file_sizes = [
            path.stat().st_size
            for path in get_file_mtimes(tmp_path)
            if path.suffix == f".{file_format}"
        ]
        assert sizes[file_format][1:5] == (
            trip_count,
            19,
            len(file_sizes),
            sum(file_sizes) / 1e6,
        )
    assert sizes["parquet"].times_smaller > sizes["csv"].times_smaller == 1


def test_column_and_partition_pruning_reduce_bytes_scanned(spark, small_dir, tmp_path):
    report_df = layouts.scan_bytes_by_layout(spark, small_dir, lake_root=str(tmp_path))
    scans = {row.layout: row for row in report_df.collect()}
    scan_bytes = {layout: row.bytes_scanned for layout, row in scans.items()}
    assert scan_bytes["csv"] == sum(
        path.stat().st_size
        for path in get_file_mtimes(tmp_path)
        if path.suffix == ".csv"
    )
    assert (
        scan_bytes["csv"]
        > scan_bytes["flat"]
        > scan_bytes["partitioned_by_time"]
        > scan_bytes["partitioned_by_keys"]
        > 0
    )
    assert (
        scans["partitioned_unpruned"].files_opened
        == 3 * scans["partitioned_by_keys"].files_opened
    )
    assert scans["flat"].cost_usd == pytest.approx(scan_bytes["flat"] * 5e-12)


def test_scan_report_omits_partitioned_layouts_for_empty_table(spark, tmp_path):
    report_df = layouts.scan_bytes_by_layout(
        spark, append_input_file(tmp_path, "yellow_trips", [])
    )
    assert not [
        row for row in report_df.collect() if row.layout.startswith("partitioned")
    ]
