"""Test numeric parsing and validation of channel CSV lines. The malformed cells are synthetic."""

import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from meterlake.functions.text import DECIMAL
from meterlake.schemas import FEATURES, TARGET
from meterlake.sources import channels
from meterlake.sources.number_lines import parse_lines
from tests.builders import get_physical_plan


def _write_channel(directory, last_cells: list[str]) -> str:
    (directory / "part.csv").write_text(
        "".join(f"{'1,' * len(FEATURES)}{cell}\n\n" for cell in last_cells)
    )
    return str(directory)


def test_decimal_lines_skip_full_regex_validation(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(channels, "_LINE", "(?!)")
    cells = ["2", "-1.0", "+.5", "3.", "1.5E-4", "1e999"]
    rows = channels.read_channel(spark, _write_channel(tmp_path, cells)).collect()
    assert [row[-1] for row in rows] == list(map(float, cells))


def test_parses_infinity(spark, tmp_path):
    assert channels.read_channel(
        spark, _write_channel(tmp_path, ["-Infinity"])
    ).first()[-1] == float("-inf")


@pytest.mark.parametrize(
    "cell", ["", ".", "1e", "1-2", "1,2", "1d", " 1", "NaN", "inf"]
)
def test_malformed_cell_raises_even_when_its_column_is_not_selected(
    spark, tmp_path, cell
):
    with pytest.raises(Exception, match="is not 17 numbers"):
        channels.read_channel(spark, _write_channel(tmp_path, ["1", cell])).select(
            TARGET
        ).count()


@pytest.mark.parametrize("kind", ["double", "float"])
def test_cast_matches_decimal_regex_on_numeric_characters(spark, kind):
    cells = [
        "".join(chars) for size in range(6) for chars in product("-+.07eE", repeat=size)
    ]
    df = spark.createDataFrame([(cell,) for cell in cells], "cell string")
    accepted = {
        row.cell for row in df.where(F.col("cell").try_cast(kind).isNotNull()).collect()
    }
    assert accepted == {cell for cell in cells if re.fullmatch(DECIMAL, cell)}


@pytest.mark.parametrize("kind", ["double", "float"])
def test_batch_parser_matches_spark_cast_exactly(spark, tmp_path, kind):
    rng = np.random.default_rng(1)
    cells = list(
        map(
            repr, (rng.normal(size=2000) * 10.0 ** rng.integers(-50, 50, 2000)).tolist()
        )
    )
    cells += [
        "-0.0",
        "1e-999",
        "-1e999",
        "4.9e-324",
        "Infinity",
        "1.00000005960464477539062501",
        "7" * 400,
    ]
    parsed_df = channels.read_channel(spark, _write_channel(tmp_path, cells), kind)
    cast_df = spark.createDataFrame([(cell,) for cell in cells], "cell string").select(
        F.col("cell").cast(kind)
    )
    assert [repr(row[-1]) for row in parsed_df.collect()] == [
        repr(row.cell) for row in cast_df.collect()
    ]
    assert "split(" not in get_physical_plan(parsed_df)


@pytest.mark.parametrize("kind", [pa.float64(), pa.float32()])
def test_batch_parser_matches_decimal_regex_on_numeric_characters(kind):
    def is_parseable(cell: str) -> bool:
        try:
            return bool(
                list(
                    parse_lines(
                        [pa.record_batch({"value": [cell]})],
                        pa.schema({"cell": kind}),
                        "never",
                    )
                )
            )
        except ValueError:
            return False

    cells = [
        "".join(chars)
        for size in range(1, 5)
        for chars in product("-+.07eE", repeat=size)
    ]
    assert set(filter(is_parseable, cells)) == {
        cell for cell in cells if re.fullmatch(DECIMAL, cell)
    }
