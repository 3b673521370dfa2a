"""Distributed listing and reading of raw files directly from storage.

Spark's file sources skip empty files and names starting with an underscore or a dot, provide no line numbers, and
fail on the first corrupt file. That makes them unsuitable for audits, so tasks use PyArrow filesystems instead.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlake.session import materialize
from meterlake.sources.storage import Storage

# Pickle this module by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RANGE_BYTES = 16 * 2**20

_BYTES_PER_TASK = 128 * 2**20
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_FILE_OPEN_COST_BYTES = 2**18
_ENTRIES_PER_BATCH = 10_000
_LISTING_SCHEMA = pa.schema(
    {"object_key": pa.string(), "size_bytes": pa.int64(), "modified_ns": pa.int64()}
)
_LINE = pa.schema(
    {"file_name": pa.string(), "line_no": pa.int64(), "line_text": pa.string()}
)


@dataclass(frozen=True)
class Folder:
    """A root directory on local disk, HDFS or an object store. A file's *key* is its path relative to the root."""

    root: str
    system: pyarrow.fs.FileSystem
    base: str

    def open(self, key: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        if ".." in key.split("/"):
            raise ValueError("the key leads out of the folder")
        return self.system.open_input_file(f"{self.base}/{key}")

    def entries(self, key: str) -> Iterator[tuple[str, int | None, int | None]]:
        """Yield ``(key, size, mtime_ns)`` for each direct child of a subdirectory. Size is None for directories."""
        for entry in self.system.get_file_info(
            pyarrow.fs.FileSelector(f"{self.base}/{key}")
        ):
            if entry.is_file or entry.type == pyarrow.fs.FileType.Directory:
                yield f"{key}/{entry.base_name}".lstrip("/"), entry.size, entry.mtime_ns


def resolve_folder(spark: SparkSession, root: str) -> Folder:
    """Resolve ``root`` to a :class:`Folder` using Spark's path resolution rules."""
    root = Storage(spark).qualified(root)
    filesystem, base_path = pyarrow.fs.FileSystem.from_uri(
        quote(root.replace("s3a://", "s3://", 1), safe="/:@")
    )
    return Folder(root, filesystem, base_path.rstrip("/"))


def list_files(spark: SparkSession, folder: Folder) -> DataFrame:
    """Recursively list all files as ``(object_key, size_bytes, modified_ns)``, including empty and hidden files.

    Traversal is breadth-first, and directories at the same depth are listed in parallel.
    """

    def list_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (
            entry
            for batch in batches
            for key in batch[0].to_pylist()
            for entry in folder.entries(key)
        )
        return (
            pa.record_batch(list(zip(*chunk)), _LISTING_SCHEMA)
            for chunk in batched(entries, _ENTRIES_PER_BATCH)
        )

    listings = []
    pending_dirs = spark.range(1, numPartitions=1).select(F.lit("").alias("object_key"))
    while True:
        listings.append(
            materialize(
                pending_dirs.mapInArrow(
                    list_directories,
                    "object_key string, size_bytes bigint, modified_ns bigint",
                )
            )
        )
        pending_dirs = listings[-1].where("size_bytes IS NULL").select("object_key")
        if not (dir_count := pending_dirs.count()):
            return reduce(DataFrame.union, listings).where("size_bytes IS NOT NULL")
        pending_dirs = pending_dirs.repartition(
            min(dir_count, spark.sparkContext.defaultParallelism)
        )


def repartition_by_file_size(files: DataFrame) -> DataFrame:
    """Repartition a file listing based on the total ``size_bytes`` to read, since the rows themselves are tiny."""
    file_count, total_bytes = files.agg(
        F.count("*"), F.sum(F.col("size_bytes") + _FILE_OPEN_COST_BYTES)
    ).first()
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    return files.repartition(
        max(min(file_count, max(parallelism, (total_bytes or 0) // _BYTES_PER_TASK)), 1)
    )


def _read_lines_in_range(file: pa.NativeFile, start: int, size: int) -> list[str]:
    """Read each full line that follows a newline in the byte range, plus the first line if ``start`` is 0."""
    file.seek(start)
    chunks = [file.read(size)]
    if start and b"\n" not in chunks[0]:
        return []
    while chunk := file.read(2**16):
        line_tail, newline, _ = chunk.partition(b"\n")
        chunks.append(line_tail + newline)
        if newline:
            break
    return (
        b"".join(chunks)
        .decode(errors="replace")
        .removesuffix("\n")
        .split("\n")[bool(start) :]
    )


def read_lines(
    files: DataFrame, folder: Folder, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read the listed UTF-8 files as ``(file_name, line_no, line_text)``, split on LF and numbered from 1.

    Large files are read in parallel byte ranges. A first pass counts the newlines before each range to number its lines.
    """

    @F.arrow_udf("bigint")
    def count_newlines(keys: pa.Array, starts: pa.Array) -> pa.Array:
        def count_in_range(key: str, start: int) -> int:
            with folder.open(key) as file:
                return file.read_at(range_bytes, start).count(b"\n")

        file_offsets = zip(keys.to_pylist(), starts.to_pylist())
        return pa.array(
            [
                count_in_range(key, start) if start >= 0 else 0
                for key, start in file_offsets
            ],
            pa.int64(),
        )

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            with folder.open(row["object_key"]) as file:
                lines = _read_lines_in_range(file, row["start"], row["size_bytes"])
            start_line = row["feeds_before"] + 1 + bool(row["start"])
            yield pa.record_batch(
                [
                    [row["object_key"]] * len(lines),
                    range(start_line, start_line + len(lines)),
                    lines,
                ],
                _LINE,
            )

    size, start = F.col("size_bytes"), F.col("start")
    ranges = files.where(size > 0).withColumn(
        "start", F.explode(F.sequence(F.lit(0), size - 1, F.lit(range_bytes)))
    )
    ranges = ranges.select(
        "object_key",
        "start",
        F.least(size - start, F.lit(range_bytes)).alias("size_bytes"),
    )
    newline_counts = repartition_by_file_size(ranges).withColumn(
        "feeds", count_newlines("object_key", start - range_bytes)
    )
    line_offsets = newline_counts.withColumn(
        "feeds_before",
        F.sum("feeds").over(Window.partitionBy("object_key").orderBy(start)),
    )
    return repartition_by_file_size(materialize(line_offsets)).mapInArrow(
        read_ranges, "file_name string, line_no bigint, line_text string"
    )
