"""Access marker files, JSON metadata and model directories on any Spark-supported file system. Never deletes."""

import json
import re
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def utc_now() -> str:
    """Return the current UTC time in the ISO 8601 format used in metadata files."""
    return datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")


def glob_escape(path: str) -> str:
    """Escape Hadoop glob metacharacters so that ``path`` matches literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def listing_digest(files_df: DataFrame) -> str:
    """Return an order-independent digest of all rows in a file listing."""
    count, digest = files_df.agg(
        F.count("*"), F.bit_xor(F.xxhash64(*files_df.columns))
    ).first()
    return f"{count} files, digest {digest}"


class Storage:
    """Small-file I/O through the session's Hadoop file systems. Not used to read or write table rows."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()

    def _locate(self, path: str) -> tuple[Any, Any]:
        hadoop_path = self._hadoop.Path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def qualified(self, path: str) -> str:
        """Return the fully qualified path. The catalog would resolve a relative one against the warehouse."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def find(self, folder: str, pattern: str) -> list[str]:
        """Return the paths under ``folder`` that match a glob pattern, relative to ``folder``."""
        fs, hadoop_path = self._locate(f"{glob_escape(folder)}/{pattern}")
        depth = pattern.count("/") + 1
        paths = (
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
        )
        return ["/".join(path.split("/")[-depth:]) for path in paths]

    def holds_files(self, folder: str) -> bool:
        """Return whether ``folder`` or any of its subdirectories contains a file."""
        fs, hadoop_path = self._locate(folder)
        return (
            fs.exists(hadoop_path)
            and fs.getContentSummary(hadoop_path).getFileCount() > 0
        )

    def size(self, path: str) -> int:
        """Return the total size of a file or directory in bytes."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def fingerprint(self, path: str) -> str:
        """Return a fingerprint that changes when a data file at or under ``path`` is added, removed or rewritten."""
        fs, hadoop_path = self._locate(path)
        if (status := fs.getFileStatus(hadoop_path)).isFile():
            return f"{self.qualified(path)}: {status.getLen()} bytes, written {status.getModificationTime()}"
        files_df = self._spark.read.format("binaryFile").load(
            path, recursiveFileLookup=True
        )
        return f"{self.qualified(path)}: {listing_digest(files_df.drop('content'))}"

    def read_json(self, path: str) -> Any:
        """Read a JSON document from ``path``."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a short string to ``path``, overwriting any existing file."""
        fs, hadoop_path = self._locate(path)
        stream = fs.create(hadoop_path, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def write_json(self, path: str, document: Any) -> None:
        """Write a JSON document to ``path``, overwriting any existing file."""
        self.write_text(path, json.dumps(document, indent=2, ensure_ascii=False) + "\n")

    def copy(self, source: str, target: str) -> None:
        """Copy a small file or directory, such as a model. ``target`` must not exist."""
        if self.exists(target):
            raise FileExistsError(target)
        self._hadoop.FileUtil.copy(
            *self._locate(source), *self._locate(target), False, self._configuration
        )

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. ``target`` must not exist."""
        fs, target_path = self._locate(target)
        fs.mkdirs(target_path.getParent())
        if fs.exists(target_path) or not fs.rename(
            self._locate(source)[1], target_path
        ):
            raise OSError(f"{source} cannot be moved to {target}")
