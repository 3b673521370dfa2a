"""Executor-side parsing of numeric CSV lines in Arrow batches."""

import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv
from pyspark import cloudpickle

# Pickle this module by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Arrow accepts a field made of these characters if and only if it is a valid decimal number.
_NUMERIC_LINE_BYTES = b"-+.,0123456789eE\n"


def _validate_lines(lines: pa.Array, pattern: str, num_fields: int) -> None:
    if len(
        invalid := lines.filter(pc.invert(pc.match_substring_regex(lines, pattern)))
    ):
        raise ValueError(
            f"a channel line is not {num_fields} numbers: {invalid[0].as_py().decode(errors='replace')[:200]}"
        )


def parse_lines(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema, pattern: str
) -> Iterator[pa.RecordBatch]:
    """Parse each line into a row of ``schema``. Lines with anything but plain decimals must match ``pattern``."""
    read_options = csv.ReadOptions(column_names=schema.names, use_threads=False)
    convert_options = csv.ConvertOptions(column_types=schema, null_values=[])
    for lines in (batch[0].cast(pa.binary()) for batch in batches if len(batch)):
        csv_bytes = (
            pc.binary_join(pa.ListArray.from_arrays([0, len(lines)], lines), b"\n")[
                0
            ].as_py()
            + b"\n"
        )
        if csv_bytes.translate(None, _NUMERIC_LINE_BYTES):
            _validate_lines(lines, pattern, len(schema))
        read_options.block_size = len(csv_bytes)
        try:
            table = csv.read_csv(
                pa.py_buffer(csv_bytes), read_options, convert_options=convert_options
            )
        except pa.ArrowInvalid:
            _validate_lines(lines, pattern, len(schema))
            raise
        yield from table.to_batches()
