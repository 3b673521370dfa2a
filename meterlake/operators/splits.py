"""Time-based train, validation and test splits of trips."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.times import timestamp_ntz_literal
from meterlake.periods import STUDY
from meterlake.schemas import PICKUP

TRAINING_CHANNELS = ("train", "validation")
HOLDOUT_CHANNELS = ("train", "validation", "test")


def is_train() -> Column:
    """Return a predicate for rows in the ``train`` split."""
    return F.col("split") == "train"


def is_valid() -> Column:
    """Return a predicate for rows in the ``valid`` (validation) split."""
    return F.col("split") == "valid"


def with_split(trips: DataFrame, valid_from: datetime = STUDY.valid_from) -> DataFrame:
    """Add a ``split`` column: ``train`` for pickups before ``valid_from``, otherwise ``valid``."""
    return trips.withColumn(
        "split",
        F.when(F.col(PICKUP) < timestamp_ntz_literal(valid_from), "train").otherwise(
            "valid"
        ),
    )


def training_channel_filters() -> dict[str, Column]:
    """Return the row filter for each channel, using the entire ``valid`` split for validation."""
    return dict(zip(TRAINING_CHANNELS, [is_train(), is_valid()], strict=True))


def holdout_channels(test_from: datetime = STUDY.test_from) -> dict[str, Column]:
    """Return the row filter for each channel, holding out the end of the ``valid`` split as the test set."""
    in_test_period = F.col(PICKUP) >= timestamp_ntz_literal(test_from)
    return dict(
        zip(
            HOLDOUT_CHANNELS,
            [is_train(), is_valid() & ~in_test_period, is_valid() & in_test_period],
            strict=True,
        )
    )
