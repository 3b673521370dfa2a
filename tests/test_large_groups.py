"""Check that skew-handling operators split large groups across tasks and still match single-task results."""

import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from meterlake.operators import history, quantiles, sampling
from meterlake.operators.cleaning import clean_trips
from meterlake.operators.csv_lines import take_first_lines
from meterlake.operators.features import build_features
from meterlake.operators.ordering import (
    SLICE,
    with_salted_range_slices,
    top_n_per_group,
    with_row_number,
)
from meterlake.operators.sizing import broadcast_if_small, measure_group_sizes
from meterlake.session import session_settings
from meterlake.sources.tables import read_table
from tests.builders import at, create_dataframe, get_physical_plan
from tests.comparison import assert_same_rows

START = at("2024-03-09")


def _generate_events(distribution: str) -> list[tuple]:
    rng = random.Random(distribution)
    span_seconds = 40 * 86_400 if distribution == "spread over weeks" else 86_400
    rows = [
        (
            rng.choice([1, 1, 2, None]),
            START + timedelta(seconds=rng.uniform(0, span_seconds)),
            rng.randint(0, 9) / 2,
        )
        for _ in range(900)
    ]
    if distribution == "crowded into an instant":
        rows += [
            (1, START + timedelta(hours=5), float(value % 3)) for value in range(450)
        ]
    rng.shuffle(rows)
    return rows


def _expected_history(rows: list[tuple], lookback: int) -> list[tuple]:
    history_by_key, expected = defaultdict(list), []
    for key, event_time, value in sorted(rows, key=lambda row: row[1:]):
        window = history_by_key[key][-lookback:]
        features = (None, None, None)
        if window:
            gap_seconds = (event_time - window[-1][0]) // timedelta(seconds=1)
            features = (
                statistics.fmean(value for _, value in window),
                window[-1][1],
                gap_seconds,
            )
        expected.append((key, event_time, value, *features))
        history_by_key[key].append((event_time, value))
    return expected


@pytest.mark.parametrize(
    ("kind", "max_slice_rows"),
    [
        ("spread over weeks", 10_000),
        ("spread over weeks", 120),
        ("within a day", 200),
        ("crowded into an instant", 200),
    ],
)
def test_window_features_match_sequential_reference(spark, kind, max_slice_rows):
    rows = _generate_events(kind)
    columns = {
        "mean": history.rolling_mean("value", 5),
        "previous": history.previous_value("value"),
        "waited": history.seconds_since_previous("time"),
    }
    events_df = create_dataframe(
        spark, "key int, time timestamp_ntz, value double", rows
    )
    result_df = history.with_window_features(
        events_df, "key", "time", columns, max_slice_rows=max_slice_rows
    )
    assert_same_rows(result_df, _expected_history(rows, 5))


def test_build_features_shuffles_trips_once(spark, small_dir):
    features_df = build_features(
        clean_trips(read_table(spark, small_dir, "yellow_trips"))
    )
    features_df.collect()
    final_plan = get_physical_plan(features_df).split("Initial Plan")[0]
    assert final_plan.count("FileScan") == 1
    assert "ReusedExchange" in final_plan
    assert "BroadcastHashJoin" in final_plan
    assert "total_amount" not in final_plan


def test_salting_spreads_duplicates_across_range_slices(spark):
    duplicates_df = spark.range(0, 8000, 1, 1).select(F.lit(1).alias("value"))
    assert (
        measure_group_sizes(
            with_salted_range_slices(duplicates_df, ["value"], 8), SLICE
        ).largest
        <= 2000
    )


def test_row_numbers_and_quantiles_are_correct_across_slices(spark):
    rng = random.Random(4)
    keys = [
        rng.choice(["hot", "hot", "hot", None, f"k{index % 40}"])
        for index in range(3000)
    ]
    rows = [(key, float(rng.randint(0, 300))) for key in keys]
    groups = defaultdict(list)
    for key, value in sorted(rows, key=lambda row: row[1]):
        groups[key].append(value)
    df = create_dataframe(spark, "key string, value double", rows)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = with_row_number(df, ["key"], [F.desc("value")], "place")
        ranked_df = quantiles.rank_distinct_values(df, ["key"], "value")
    quantiles_df = ranked_df.groupBy("key").agg(
        quantiles.median(F.col("value")),
        quantiles.nearest_rank_quantile(F.col("value"), 0.95),
    )
    assert_same_rows(
        numbered_df,
        [
            (key, x, n)
            for key, xs in groups.items()
            for n, x in enumerate(reversed(xs), 1)
        ],
    )
    assert_same_rows(
        quantiles_df,
        [
            (key, statistics.median(xs), xs[math.ceil(95 * len(xs) / 100) - 1])
            for key, xs in groups.items()
        ],
    )


def test_top_n_applies_partial_limit_before_shuffle(spark):
    top_df = top_n_per_group(
        spark.range(100).withColumn("key", F.col("id") % 3), ["key"], [F.desc("id")], 2
    )
    assert "Partial" in get_physical_plan(top_df).split("Exchange")[1]
    assert sorted(row.id for row in top_df.collect()) == list(range(94, 100))


def test_lookup_is_broadcast_only_within_size_limit(spark):
    df, lookup_df = spark.range(100), spark.range(10)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" in get_physical_plan(
            df.join(broadcast_if_small(lookup_df, max_bytes=160), "id")
        )
        assert "Broadcast" not in get_physical_plan(
            df.join(broadcast_if_small(lookup_df, max_bytes=159), "id")
        )


def test_duplicate_rows_get_distinct_sample_keys(spark):
    df = spark.range(150_000).select((F.col("id") < 140_000).alias("common"))
    grouped = sampling.with_sample_key(df, seed=1).groupBy("common")
    stats_df = grouped.agg(
        F.count("*"),
        F.count_distinct(sampling.SAMPLE_KEY),
        F.round(F.avg(sampling.SAMPLE_KEY), 1),
    )
    assert_same_rows(
        stats_df, [(True, 140_000, 140_000, 0.5), (False, 10_000, 10_000, 0.5)]
    )


def test_sample_is_exact_uniform_and_independent_of_order_and_partitioning(spark):
    rows = [(None,)] * 3000 + [(value,) for value in range(6000)]
    df = create_dataframe(spark, "value int", rows)
    sample = Counter(row.value for row in sampling.sample_exact(df, 900).collect())
    assert sample.total() == 900
    assert 240 < sample[None] < 360
    assert all(count == 1 for value, count in sample.items() if value is not None)
    repartitioned_df = create_dataframe(spark, "value int", rows[::-1]).repartition(3)
    assert (
        Counter(
            row.value for row in sampling.sample_exact(repartitioned_df, 900).collect()
        )
        == sample
    )
    assert (
        Counter(row.value for row in sampling.sample_exact(df, 900, seed=7).collect())
        != sample
    )


def test_take_first_lines_spans_multiple_files(spark):
    rows = [
        (file_name, line_no, "" if line_no % 4 == 0 else "x")
        for file_name in "baC"
        for line_no in range(1, 30)
    ]
    expected = sorted(row for row in rows if row[1] > 1 and row[2])[:25]
    result_df = take_first_lines(create_dataframe(spark, "trip_csv_lines", rows), 25)
    assert_same_rows(
        result_df, [(position, *row) for position, row in enumerate(expected, 1)]
    )


def test_take_first_lines_supports_large_limits(spark):
    file_name = F.format_string("f%d", F.col("id") % 3)
    line_no = F.floor(F.col("id") / 3) + 2
    lines_df = (
        spark.range(300_000)
        .select(file_name, line_no, F.lit("x"))
        .toDF("file_name", "line_no", "line_text")
    )
    position_count, last_row = (
        take_first_lines(lines_df, 250_000)
        .agg(F.count_distinct("position"), F.max(F.struct("*")))
        .first()
    )
    assert (position_count, last_row) == (250_000, (250_000, "f2", 50_001, "x"))
