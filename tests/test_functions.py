"""Test column expressions against Python's decimal, datetime and urllib."""

import random
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal
from math import inf
from urllib.parse import unquote_plus

import pytest
from pyspark.sql import functions as F

from meterlake.functions import numbers, text, times
from meterlake.periods import Period, StudyDates
from tests.builders import at, create_dataframe


def evaluate(spark, data_type, values, expression):
    df = create_dataframe(spark, f"x {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(expression(F.col("x"))).collect()]


def test_rounded_mean_matches_decimal_arithmetic(spark):
    rng = random.Random(1)
    groups = [
        [Decimal(rng.randint(-50_000, 50_000)) / 100 for _ in range(2 + key % 3)]
        for key in range(600)
    ]
    df = create_dataframe(
        spark,
        "key int, x double",
        [(key, float(x)) for key, group in enumerate(groups) for x in group],
    )
    actual = dict(df.groupBy("key").agg(numbers.rounded_mean(F.col("x"), 2)).collect())
    expected = [
        (sum(group) / len(group)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for group in groups
    ]
    assert actual == dict(enumerate(map(float, expected)))


def test_ties_round_away_from_zero(spark):
    values = [1.005, -1.005, 2.675, 0.0049999996, 1e300, inf, None]
    actual = evaluate(spark, "double", values, lambda x: numbers.round_half_up(x, 2))
    assert actual == [1.01, -1.01, 2.68, 0, 1e300, inf, None]
    assert evaluate(spark, "double", [1.005, -0.125, 0.004], numbers.cents) == [
        101,
        -13,
        0,
    ]


def test_round_significant_matches_printf(spark):
    rng = random.Random(2)
    values = [
        0.0,
        inf,
        1000.0,
        999999.7,
        *(rng.uniform(-1, 1) * 10 ** rng.randint(-8, 12) for _ in range(500)),
    ]
    actual = evaluate(
        spark, "double", values, lambda x: numbers.round_significant(x, 6)
    )
    assert actual == [float(f"{value:.6g}") for value in values]


def test_floor_at_zero_preserves_null(spark):
    assert evaluate(spark, "double", [-1.0, None, 2.0], numbers.floor_at_zero) == [
        0,
        None,
        2,
    ]


def test_numbers_are_formatted_without_trailing_zeros(spark):
    actual = evaluate(
        spark, "double", [1.305, 1.2, 20.0, 0.0, 0.0001], numbers.without_trailing_zeros
    )
    assert actual == ["1.305", "1.2", "20", "0", "0.0001"]


def test_url_decoding_matches_urllib(spark):
    rng = random.Random(3)
    tokens = [
        "%",
        "+",
        "%2B",
        "%25",
        "%C3%A9",
        "%C3",
        "%zz",
        "%-1",
        "4",
        "1",
        "é",
        "/",
        "%F0%9F%9A%95",
    ]
    keys = ["".join(rng.choices(tokens, k=5)) for _ in range(400)]
    assert evaluate(spark, "string", keys, text.url_decoded) == [
        unquote_plus(key) for key in keys
    ]


def test_integer_parsing_preserves_precision(spark):
    cells = [
        "9007199254740993.0",
        "0.2e1",
        "2.0000000000000001",
        "1e30",
        "1e999999999",
        "2 ",
    ]
    assert evaluate(spark, "string", cells, text.whole_number_cell) == [
        9007199254740993,
        2,
        None,
        None,
        None,
        None,
    ]


def test_time_buckets_are_consistent_across_dst_and_epoch(spark):
    timestamps = [
        at("2024-03-10 02:34:56.7"),
        at("2024-11-03 01:30:01"),
        at("1969-12-31 23:59:59.5"),
        at("2400-01-01"),
    ]
    actual = evaluate(
        spark,
        "timestamp_ntz",
        timestamps,
        lambda x: times.time_bucket_start(times.time_bucket_index(x, 300), 300),
    )
    assert actual == [
        ts.replace(second=0, microsecond=0) - timedelta(minutes=ts.minute % 5)
        for ts in timestamps
    ]


def test_month_partitions_cover_period_across_year_boundary(spark):
    months_df = create_dataframe(
        spark,
        "year int, month int",
        [(2023, 11), (2023, 12), (2024, 1), (2024, 2), (2024, 12)],
    )
    period = Period(at("2023-12-31 23:00"), at("2024-02-01"))
    assert months_df.where(period.month_partitions()).collect() == [
        (2023, 12),
        (2024, 1),
    ]
    assert Period.month(2023, 12).end == at("2024-01-01")


def test_study_dates_must_be_in_order():
    with pytest.raises(ValueError, match="out of order"):
        StudyDates(
            at("2024-01-01"), at("2024-03-16"), at("2024-03-01"), at("2024-04-01")
        )


@pytest.mark.parametrize(
    ("days", "slots"),
    [(1, [-4, -1, 0, 2, 19792, None]), (3, [-2, -1, 0, 0, 6597, None])],
)
def test_whole_day_buckets_do_not_use_elapsed_seconds(spark, monkeypatch, days, slots):
    monkeypatch.delattr(times, "elapsed_seconds")
    timestamps = [
        "1969-12-28 12:00",
        "1969-12-31 23:59:59.9",
        "1970-01-01",
        "1970-01-03 23:59",
        "2024-03-10 02:30",
        None,
    ]
    df = spark.createDataFrame([(ts,) for ts in timestamps], "moment string")
    buckets_df = df.select(
        times.time_bucket_index(
            df.moment.cast("timestamp_ntz"), days * times.DAY_SECONDS
        )
    )
    assert [bucket for (bucket,) in buckets_df.collect()] == slots
