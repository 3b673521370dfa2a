"""Deduplication for records with at-least-once delivery."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a batch or streaming DataFrame by ``key``, assuming rows with the same key are identical.

    Spark deduplicates within each task before the shuffle in batch queries, but not in streaming ones, where a
    retry storm would skew one task. Streams therefore get a stateless deduplication pass first. The state store
    holds each key once.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded_keys = batch[key].dictionary_encode(null_encoding="encode").indices
            yield batch.take(np.unique(encoded_keys, return_index=True)[1])

    return (
        df.mapInArrow(deduplicate_batches, df.schema) if df.isStreaming else df
    ).dropDuplicates([key])
