"""Trip table partitioned by pickup month, so a single-month query scans only one partition."""

import math
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.periods import STUDY, Period
from meterlake.schemas import CLEAN_TRIP_COLUMNS, DROPOFF, MONTH_COLUMNS, PICKUP, ZONE
from meterlake.session import session_settings
from meterlake.sources.catalog import (
    TableLayout,
    refresh_partitions,
    register_table,
    unregister_table,
    write_table,
)
from meterlake.sources.lake import Dataset, Lake
from meterlake.sources.parcels import ADDRESS, pack, unpack

_TRIPS_PER_FILE = 8_000_000

# Each task holds the rows for one file, so the writer can skip sorting by partition and bucket.
_UNSORTED_WRITE = {"spark.sql.maxConcurrentOutputFileWriters": "4"}


def with_month(trips: DataFrame) -> DataFrame:
    """Add the ``year`` and ``month`` partition columns."""
    return trips.withColumns({"year": F.year(PICKUP), "month": F.month(PICKUP)})


def select_period(partitioned_df: DataFrame, period: Period) -> DataFrame:
    """Filter trips to ``period``, scanning only the matching month partitions.

    Spark does not know that the partition columns are derived from the pickup time, so filtering on the
    timestamp alone would not prune partitions.
    """
    return partitioned_df.where(period.month_partitions() & period.contains(PICKUP))


def estimate_files_per_bucket(trips: int, period: Period, buckets: int) -> int:
    """Estimate the ``files_per_bucket`` needed to bound the average file size and per-task workload."""
    return max(1, math.ceil(trips / (len(period.months()) * buckets * _TRIPS_PER_FILE)))


class MonthlyTable:
    """Cleaned trips in a lake version directory, partitioned by month and optionally bucketed by pickup zone.

    Each bucket in a partition is written as ``files_per_bucket`` files, with one task per file.
    """

    def __init__(
        self,
        lake: Lake,
        folder: str,
        buckets: int | None = None,
        files_per_bucket: int = 1,
    ) -> None:
        self._lake = lake
        self.folder = folder
        self._files_per_bucket = files_per_bucket
        self._layout = TableLayout(
            CLEAN_TRIP_COLUMNS | MONTH_COLUMNS,
            tuple(MONTH_COLUMNS),
            ZONE if buckets else None,
            buckets or 1,
        )
        self.name = lake.table(folder)
        self._reloads = Dataset(lake.storage, f"{folder}/_reloads")

    def write(self, clean: DataFrame, period: Period = STUDY.period) -> None:
        """Create the table from cleaned trips. The number of months in ``period`` is used to plan write tasks."""
        self._write(clean, period, self.name, self.folder)

    def read(self) -> DataFrame:
        """Read the table after completing any pending partition swap."""
        self._finish_reload()
        return register_table(self._lake.spark, self.name, self.folder, self._layout)

    def last_reload(self) -> str | None:
        """Return the directory of the latest partition reload, if any."""
        return self._reloads.latest()

    def replace_month(self, clean: DataFrame, year: int, month: int) -> None:
        """Overwrite one month's partition with the matching rows of ``clean``, ignoring all other rows.

        Rows are staged and swapped in once the write completes. The old partition is retained for rollback.
        An interrupted swap is completed the next time the table is used.
        """
        period = Period.month(year, month)

        def stage_partition(reload_dir: str) -> None:
            # Spark only supports bucketed writes through a catalog table.
            staging_table = f"{self.name}_{uuid.uuid4().hex}"
            self._write(
                clean.where(period.contains(PICKUP)),
                period,
                staging_table,
                f"{reload_dir}/new",
            )
            unregister_table(self._lake.spark, staging_table)
            # The marker also creates the partition directory for a month with no trips.
            self._lake.storage.write_text(
                f"{reload_dir}/new/year={year}/month={month}/_RELOADED", ""
            )

        self._finish_reload()
        self._reloads.publish(stage_partition)
        self._finish_reload()

    def _finish_reload(self) -> None:
        storage = self._lake.storage
        reload_dir = self.last_reload()
        for partition in (
            storage.find(f"{reload_dir}/new", "year=*/month=*") if reload_dir else ()
        ):
            if storage.exists(f"{self.folder}/{partition}"):
                storage.move(
                    f"{self.folder}/{partition}", f"{reload_dir}/replaced/{partition}"
                )
            storage.move(f"{reload_dir}/new/{partition}", f"{self.folder}/{partition}")
            refresh_partitions(self._lake.spark, self.name)

    def _write(self, clean: DataFrame, period: Period, name: str, folder: str) -> None:
        with session_settings(self._lake.spark, _UNSORTED_WRITE):
            write_table(
                self._grouped_by_file(with_month(clean), len(period.months())),
                name,
                folder,
                self._layout,
            )

    def _grouped_by_file(self, rows: DataFrame, num_months: int) -> DataFrame:
        if not self._layout.bucketed_by:
            return rows.hint("rebalance", *MONTH_COLUMNS)
        buckets = self._layout.buckets
        num_splits = self._files_per_bucket
        month_index = (F.col("year") * 12 + F.col("month")) % num_months
        # Matches the hash function Spark's writer uses to assign buckets.
        bucket_id = F.pmod(F.hash(ZONE), F.lit(buckets))
        file_id = (month_index * buckets + bucket_id) * num_splits + F.pmod(
            F.hash(PICKUP, DROPOFF), F.lit(num_splits)
        )
        return unpack(
            pack(rows, file_id).repartitionById(
                num_months * buckets * num_splits, ADDRESS
            ),
            rows.schema,
        )
