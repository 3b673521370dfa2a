"""Read and write training channels: directories of headerless, numeric CSV files with the target column first."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterlake.functions.numbers import nan_to_null, round_significant
from meterlake.functions.text import DECIMAL, anchor_pattern
from meterlake.schemas import CHANNEL_COLUMNS, FEATURES, to_ddl
from meterlake.sources.number_lines import parse_lines
from meterlake.sources.storage import Storage

# Sentinel for missing values in channel files and CSV requests.
MISSING = -1.0

_NUMBER = f"(?:{DECIMAL}|-?Infinity)"
_LINE = anchor_pattern(",".join([_NUMBER] * len(CHANNEL_COLUMNS)))
_COMPACT_DIGITS = 6
_SHORT_COLUMNS = ("pickup_hour", "pickup_dow", "is_weekend", "is_rush_hour")


def encode_missing(
    rows: DataFrame, columns: Sequence[str] = CHANNEL_COLUMNS
) -> DataFrame:
    """Convert ``columns`` to doubles, replacing null and NaN with the -1 sentinel."""
    return rows.withColumns(
        {name: F.coalesce(nan_to_null(name), F.lit(MISSING)) for name in columns}
    )


def decode_missing(rows: DataFrame, columns: Sequence[str] = FEATURES) -> DataFrame:
    """Replace the -1 sentinel with null. The target column is excluded by default."""
    return rows.withColumns(
        {name: F.when(F.col(name) != MISSING, F.col(name)) for name in columns}
    )


def _reduce_precision(df: DataFrame) -> DataFrame:
    column_names = [name for name in CHANNEL_COLUMNS if name not in _SHORT_COLUMNS]
    downcast_cols = {
        name: F.col(name).cast("float").cast("double") for name in column_names
    }
    return df.withColumns(
        {
            name: round_significant(col, _COMPACT_DIGITS)
            for name, col in downcast_cols.items()
        }
    )


def write_channels(
    features: DataFrame,
    root: str,
    channels: Mapping[str, Column],
    compact: bool = False,
) -> None:
    """Write the feature rows matching each channel's predicate to ``<root>/<channel>``.

    Raises before writing if an output directory already contains files or any row does not match exactly one channel.
    With ``compact``, values are reduced to float32 precision and rounded to six significant digits.
    """
    storage = Storage(features.sparkSession)
    if existing_channels := [
        name for name in channels if storage.holds_files(f"{root}/{name}")
    ]:
        raise FileExistsError(
            f"{root} already holds files for: {', '.join(existing_channels)}"
        )
    match_count = sum(
        F.when(predicate, 1).otherwise(0) for predicate in channels.values()
    )
    if invalid_count := features.where(match_count != 1).count():
        raise ValueError(
            f"{invalid_count} rows belong to none of the channels {', '.join(channels)}, or to several"
        )
    for name, predicate in channels.items():
        df = encode_missing(features.where(predicate).select(*CHANNEL_COLUMNS))
        (_reduce_precision(df) if compact else df).write.csv(
            f"{root}/{name}", mode="append", compression="none"
        )


def read_channel(spark: SparkSession, folder: str, kind: str = "double") -> DataFrame:
    """Recursively read all non-hidden files in ``folder``, mapping fields to columns by position.

    Fails if the directory has no files or a field is not numeric. Lines are validated as text because Spark's
    CSV reader would parse ``1d`` as a number and an empty field as null. The slower full regex check is needed
    only when a batch contains characters not used in decimal numbers, or a cast fails.
    """
    if not Storage(spark).holds_files(folder):
        raise FileNotFoundError(f"the channel folder {folder} holds no files")
    schema = StructType.fromDDL(to_ddl(dict.fromkeys(CHANNEL_COLUMNS, kind)))
    lines = spark.read.text(folder, recursiveFileLookup=True).where(
        F.col("value") != ""
    )
    return lines.mapInArrow(
        partial(parse_lines, schema=to_arrow_schema(schema), pattern=_LINE), schema
    )


def read_feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Read a channel as 32-bit floats, decoding missing feature values to null."""
    return decode_missing(read_channel(spark, folder, "float"))
