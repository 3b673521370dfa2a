"""Data lake layout: a root directory with one zone per data category, plus a catalog database.

``processed`` holds cleaned tables, ``features`` model inputs, ``models`` trained models,
``outputs`` predictions and reports, and ``streams`` the tables and checkpoints of streaming jobs.
"""

import hashlib
import re
import uuid
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.session import get_checkpoint_dir
from meterlake.sources.catalog import create_database
from meterlake.sources.storage import Storage

_FINISHED = "_FINISHED"
_BUILT_FROM = "_BUILT_FROM"


class Dataset:
    """A directory of immutable versions (``v1``, ``v2``, ...). Readers use the latest committed version.

    Writes never modify an existing version. An interrupted write leaves a directory without a commit
    marker, which is never read or reused, so jobs are safe to rerun. Each dataset assumes a single
    writer at a time.
    """

    def __init__(self, storage: Storage, folder: str, read_only: bool = False) -> None:
        self._storage = storage
        self._read_only = read_only
        self.folder = folder

    def _numbers(self, pattern: str) -> list[int]:
        suffixes = (
            path.split("/")[0][1:] for path in self._storage.find(self.folder, pattern)
        )
        return sorted(int(suffix) for suffix in suffixes if suffix.isdigit())

    def finished(self) -> list[str]:
        """Return the paths of all committed versions, oldest first."""
        return [
            f"{self.folder}/v{version}" for version in self._numbers(f"v*/{_FINISHED}")
        ]

    def latest(self) -> str | None:
        """Return the path of the latest committed version, if any."""
        return next(reversed(self.finished()), None)

    def publish(self, write_fn: Callable[[str], object], built_from: str = "") -> str:
        """Write a new version with ``write_fn``, commit it as the latest and return its path."""
        if self._read_only:
            raise PermissionError(
                f"{self.folder} would have to be built, but nothing may be written"
            )
        version_dir = f"{self.folder}/v{max(self._numbers('v*'), default=0) + 1}"
        write_fn(version_dir)
        self._storage.write_json(f"{version_dir}/{_BUILT_FROM}", built_from)
        self._storage.write_text(f"{version_dir}/{_FINISHED}", "")
        return version_dir

    def current(self, built_from: str) -> str | None:
        """Return the latest committed version's path if its input fingerprint matches ``built_from``."""
        version = self.latest()
        return (
            version
            if version
            and self._storage.read_json(f"{version}/{_BUILT_FROM}") == built_from
            else None
        )

    def ensure(self, write_fn: Callable[[str], object], built_from: str = "") -> str:
        """Reuse the :meth:`current` version if there is one, otherwise publish a new one."""
        return self.current(built_from) or self.publish(write_fn, built_from)


class Lake:
    """A data lake at ``root``, which defaults to a new directory under the session's checkpoint directory."""

    def __init__(
        self, spark: SparkSession, root: str | None = None, read_only: bool = False
    ) -> None:
        self._read_only = read_only
        self.spark = spark
        self.storage = Storage(spark)
        self.root = self.storage.qualified(
            root or f"{get_checkpoint_dir(spark)}/lake-{uuid.uuid4().hex}"
        )

    def path(self, relative_path: str) -> str:
        """Resolve a relative path against the lake root."""
        return f"{self.root}/{relative_path}"

    def dataset(self, relative_path: str) -> Dataset:
        """Return the versioned dataset at ``relative_path``."""
        return Dataset(self.storage, self.path(relative_path), self._read_only)

    @cached_property
    def database(self) -> str:
        """The catalog database name, derived from a hash of the root so that lakes never share tables."""
        name = f"lake_{hashlib.sha256(self.root.encode()).hexdigest()[:12]}"
        create_database(self.spark, name, self.path("catalog"))
        return name

    def table(self, version_dir: str) -> str:
        """Return the catalog table name for a version directory, e.g. ``<database>.trip_features_v1``."""
        return f"{self.database}.{re.sub('[^0-9a-z]', '_', '_'.join(version_dir.lower().split('/')[-2:]))}"

    def publish_rows(
        self, relative_path: str, df: DataFrame, *partition_cols: str
    ) -> DataFrame:
        """Publish ``df`` as a new Parquet version of a dataset and read it back."""
        writer = df.write.option("compression", "snappy").partitionBy(*partition_cols)
        version_dir = self.dataset(relative_path).publish(writer.parquet)
        return self.spark.read.schema(df.schema).parquet(version_dir)

    def publish_screened(
        self, relative_path: str, df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Publish accepted (null ``rejected_because``) and rejected partitions in one pass and return both."""
        outcome = F.when(F.isnull("rejected_because"), "accepted").otherwise("rejected")
        published_df = self.publish_rows(
            relative_path, df.withColumn("outcome", outcome), "outcome"
        )
        accepted_df, rejected_df = (
            published_df.where(F.col("outcome") == name)
            for name in ("accepted", "rejected")
        )
        return accepted_df.drop("outcome", "rejected_because"), rejected_df.drop(
            "outcome"
        )
