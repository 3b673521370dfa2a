"""Tests for how many times a training run scans its input channels."""

from dataclasses import replace

import pytest

from meterlake.ml import trainers
from meterlake.ml.settings import SUBSAMPLED
from meterlake.schemas import CHANNEL_COLUMNS

pytestmark = pytest.mark.training


def test_train_with_validation_reads_each_train_row_once(spark, tmp_path, monkeypatch):
    rows_read = {
        channel: spark.sparkContext.accumulator(0)
        for channel in ("train", "validation")
    }
    df = spark.range(300).selectExpr(
        *(f"double(id) AS {name}" for name in CHANNEL_COLUMNS)
    )

    def counting_read_channel(_, channel):
        return df.mapInArrow(
            lambda batches: (
                rows_read[channel].add(len(batch)) or batch for batch in batches
            ),
            df.schema,
        )

    monkeypatch.setattr(trainers, "read_channel", counting_read_channel)
    settings = replace(SUBSAMPLED, max_rounds=1, max_leaves=2)
    _, model_card = trainers.train_with_validation(
        spark, "train", "validation", str(tmp_path), settings
    )
    assert rows_read["train"].value == model_card["train_rows"] == 300
