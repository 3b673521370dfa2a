"""Run a streaming query into a sink table, indefinitely or until all available input is processed."""

from collections.abc import Callable
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from meterlake.session import session_settings, temporary_checkpoint
from meterlake.streaming.tables import AppendTable

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_MIN_PARTITIONS = 8

# Late data is never dropped, so state is never evicted. RocksDB keeps it on disk instead of on the heap.
_ROCKSDB_STATE_CONFIG = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def trigger(interval: str | None) -> dict[str, object]:
    """Return ``DataStreamWriter.trigger`` arguments: ``processingTime`` for an interval, else ``availableNow``."""
    return {"processingTime": interval} if interval else {"availableNow": True}


def _get_state_store_config(spark: SparkSession) -> dict[str, str]:
    """Return state store defaults for settings that the session has not configured."""
    settings = (
        {}
        if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None)
        else dict(_ROCKSDB_STATE_CONFIG)
    )
    if not spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None):
        # Each partition commits a state store every micro-batch, and AQE cannot coalesce these partitions.
        settings[_SHUFFLE_PARTITIONS_KEY] = str(
            max(spark.sparkContext.defaultParallelism, _MIN_PARTITIONS)
        )
    return settings


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame, an optional micro-batch transformation and a sink table.

    Restarting with the same ``checkpoint`` resumes where the job stopped. Set ``reuses_batch`` if
    ``per_batch`` reads its input more than once, so that each micro-batch is computed only once.
    """

    rows: DataFrame
    table: AppendTable
    checkpoint: str
    output_mode: str = "append"
    per_batch: Callable[[DataFrame], DataFrame] | None = None
    reuses_batch: bool = False

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as ``"1 minute"``; if omitted, stop once caught up."""
        spark = self.rows.sparkSession
        writer = self.rows.writeStream.outputMode(self.output_mode).foreachBatch(
            self._store
        )
        with session_settings(spark, _get_state_store_config(spark)):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger(interval))
                .start()
            )

    def catch_up(self) -> DataFrame:
        """Process all available input and return the contents of the sink table."""
        self.start().awaitTermination()
        return self.table.read()

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Checkpoint because a cache would serve only the first of several references to the batch in one plan.
        with (
            temporary_checkpoint(batch_df)
            if self.reuses_batch
            else nullcontext(batch_df)
        ) as df:
            # Stateful queries disable AQE. Re-enable it so that joins within the batch can handle skew.
            with session_settings(
                batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
            ):
                is_new = self.table.write(
                    self.per_batch(df) if self.per_batch else df, batch_id
                )
            if not is_new:
                # State is only updated when a batch is consumed, so a replayed batch must still be executed.
                df.write.format("noop").mode("append").save()
