"""Pack rows into compressed blocks to reduce shuffle size when a single task writes a large file.

Shuffled as individual rows, trips take about three times as many bytes as the resulting Parquet file.
"""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Pickle this module by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ADDRESS = "_address"

_PACKED_AT_ONCE_BYTES = 16 * 2**20


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _PACKED_AT_ONCE_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in _coalesce_batches(batches):
        rows = chunk.sort_by(ADDRESS)
        for key, start, count in zip(
            *np.unique(rows[ADDRESS].to_numpy(), return_index=True, return_counts=True)
        ):
            sink = pa.BufferOutputStream()
            pq.write_table(
                rows.slice(start, count).drop_columns(ADDRESS), sink, compression="zstd"
            )
            yield pa.record_batch(
                {
                    ADDRESS: pa.array([key], pa.int32()),
                    "content": [sink.getvalue().to_pybytes()],
                }
            )


def _unpack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for content in (content for batch in batches for content in batch["content"]):
        yield from pq.ParquetFile(pa.BufferReader(content.as_buffer())).iter_batches(
            use_threads=False
        )


def pack(rows: DataFrame, shuffle_key: Column | int = 0) -> DataFrame:
    """Compress rows into blocks of at most a few MB, grouped by integer shuffle key (``ADDRESS``; null maps to 0)."""
    keyed_df = rows.withColumn(
        ADDRESS, F.coalesce(F.lit(shuffle_key).cast("int"), F.lit(0))
    )
    return keyed_df.mapInArrow(_pack_batches, f"{ADDRESS} int, content binary")


def unpack(packed_df: DataFrame, schema: StructType) -> DataFrame:
    """Decompress blocks back into rows, preserving their partitioning."""
    return packed_df.mapInArrow(_unpack_batches, schema)
