"""Parquet sink tables with exactly-once micro-batch writes.

Each batch is stored as a separate dataset named after its batch ID. When Spark replays a batch after a
restart, a committed batch is skipped and a partially written one is rewritten as a new version.

Every ``merge_every`` batches are compacted into a segment, that many segments into a larger one, and so on.
Segment names are derived from batch ID ranges, so reads open few directories and never list the full history.
"""

from collections.abc import Sequence
from itertools import chain, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterlake.operators.ordering import top_n_per_group
from meterlake.sources.lake import Dataset
from meterlake.sources.storage import Storage, glob_escape

BATCH_ID = "_batch_id"


class AppendTable:
    """An append-only table containing the rows of all committed batches."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        merge_every: int = 20,
    ) -> None:
        self._spark = spark
        self._storage = Storage(spark)
        self._folder = folder
        self._merge_every = merge_every
        data_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._columns = data_schema.names
        self._stored_schema = StructType(list(data_schema)).add(BATCH_ID, "long")

    def write(self, batch_df: DataFrame, batch_id: int) -> bool:
        """Write a batch idempotently. Return True if it is new, or False if it was already committed."""
        is_new = not self._part(batch_id, 1).latest()
        if is_new:
            output_df = batch_df.select(
                *self._columns, F.lit(batch_id).cast("long").alias(BATCH_ID)
            )
            self._part(batch_id, 1).publish(output_df.write.parquet)
        num_batches = self._merge_every
        while (batch_id + 1) % num_batches == 0:
            compacted_df = self._reduced(
                self._scan(self._folders(batch_id + 1 - num_batches, num_batches))
            )
            self._part(batch_id + 1 - num_batches, num_batches).ensure(
                compacted_df.write.parquet
            )
            num_batches *= self._merge_every
        return is_new

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self._stored_rows().drop(BATCH_ID)

    def follow(self) -> DataFrame:
        """Read the table as a stream. A batch interrupted just before its commit is delivered twice."""
        reader = self._spark.readStream.schema(self._stored_schema)
        return reader.parquet(f"{glob_escape(self._folder)}/batches/*/v*").drop(
            BATCH_ID
        )

    def _part(self, start_id: int, num_batches: int) -> Dataset:
        """Return the dataset for batch ``start_id``, or for the segment of ``num_batches`` starting there."""
        name = (
            f"batches/{start_id}"
            if num_batches == 1
            else f"segments/{start_id}-{start_id + num_batches - 1}"
        )
        return Dataset(self._storage, f"{self._folder}/{name}")

    def _folders(self, start_id: int, num_batches: int) -> list[str]:
        """Return the fewest directories that cover the committed batches in the given range."""
        if (
            version_dir := self._part(start_id, num_batches).latest()
        ) or num_batches == 1:
            return [version_dir] if version_dir else []
        step = num_batches // self._merge_every
        child_dirs = (
            self._folders(child_start, step)
            for child_start in range(start_id, start_id + num_batches, step)
        )
        return list(chain.from_iterable(takewhile(bool, child_dirs)))

    def _stored_rows(self) -> DataFrame:
        num_batches = 1
        while self._part(num_batches, 1).latest():
            num_batches *= self._merge_every
        return self._scan(self._folders(0, num_batches))

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        return self._spark.read.schema(self._stored_schema).parquet(*paths)

    def _reduced(self, df: DataFrame) -> DataFrame:
        """Return the rows to retain when compacting a segment."""
        return df.hint("rebalance")


class UpsertTable(AppendTable):
    """A table that keeps the row with the highest ``version`` per key, by default the last one written.

    Each batch stores only changed rows, so its write cost does not grow with the table. Rows are merged on
    read and during compaction. A row whose boolean ``live`` column is false is a tombstone for its key.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        keys: Sequence[str],
        version: str = BATCH_ID,
        live: str | None = None,
        merge_every: int = 20,
    ) -> None:
        super().__init__(spark, folder, schema, merge_every)
        self._keys = keys
        self._version = version
        self._live = live

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the table as of the last committed batch, optionally filtered to ``keys``."""
        df = self._stored_rows()
        latest_df = self._reduced(
            df if keys is None else df.join(keys, [*self._keys], "left_semi")
        ).drop(BATCH_ID)
        return (
            latest_df.where(F.col(self._live)).drop(self._live)
            if self._live
            else latest_df
        )

    def _reduced(self, df: DataFrame) -> DataFrame:
        return top_n_per_group(df, self._keys, [F.desc(self._version)], 1)
