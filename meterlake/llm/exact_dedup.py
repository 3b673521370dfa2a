"""Exact deduplication by deterministic block naming (Karp-Miller-Rosenberg), using only DataFrame operations.

Texts are split into fixed-size blocks, which are sorted to assign each distinct block an integer content id (the
``name`` column). Adjacent ids are paired and the pairs are assigned ids in the same way, level by level, until
each document has a single id. Ids come from content comparison rather than hashing, so different texts cannot
collide. Text is shuffled once; each later level shuffles only integers, half as many as the previous level.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.llm.support.documents import (
    WHITESPACE,
    document_key,
    id_order,
    select_documents_by_key,
    text_or_empty,
)
from meterlake.llm.support.scratch import stored

BLOCK_BYTES = 1024
HOT_KEY_THRESHOLD = 1000

_BLOCKS_PER_CHUNK = 256
_MAX_HOT_KEYS = 100_000


def remove_whitespace(text: Column) -> Column:
    """Normalize text for comparison by removing all ASCII whitespace."""
    return reduce(lambda acc, char: F.replace(acc, F.lit(char)), WHITESPACE, text)


def _split_bytes(content: Column, size: int) -> Column:
    """Split binary content into chunks of ``size`` bytes. Empty input produces one empty chunk."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(content), F.lit(1)), F.lit(size))
    return F.transform(starts, lambda start: F.substring(content, start, size))


def _blocks(documents: DataFrame, block_bytes: int) -> DataFrame:
    """Return one row per block: document key, position, position of the document's last block, and content."""
    content = F.col("content")
    texts = documents.select(
        document_key().alias("document"),
        remove_whitespace(text_or_empty()).cast("binary").alias("content"),
    )
    # Each substring call copies its source value, so split long texts into chunks first, then into blocks.
    chunks = texts.withColumn(
        "last", F.floor(F.greatest(F.length(content) - 1, F.lit(0)) / block_bytes)
    ).select(
        "document",
        "last",
        F.posexplode(_split_bytes(content, block_bytes * _BLOCKS_PER_CHUNK)).alias(
            "stretch", "bytes"
        ),
    )
    blocks = chunks.select(
        "*",
        F.posexplode(_split_bytes(F.col("bytes"), block_bytes)).alias(
            "block", "content"
        ),
    )
    position = F.col("stretch") * _BLOCKS_PER_CHUNK + F.col("block")
    return blocks.select("document", position.alias("position"), "last", "content")


def _rank_by_content(blocks: DataFrame) -> DataFrame:
    """Sort ``blocks`` by content and set ``name`` to the lowest rank among rows with the same content."""
    sorted_blocks = blocks.repartition("route").sortWithinPartitions("route", "content")
    min_rank = F.min("rank").over(Window.partitionBy("route", "content"))
    return (
        sorted_blocks.withColumn("rank", F.monotonically_increasing_id())
        .withColumn("name", min_rank)
        .drop("rank")
    )


def _assign_content_ids(blocks: DataFrame, crowd: int) -> DataFrame:
    """Add an integer id, ``name``, that two rows share if and only if their ``content`` is equal.

    The content hash is only a partition key. To avoid skew, hot keys (more than ``crowd`` rows) are deduplicated
    before ranking and assigned negative ids. This is limited to the 100,000 most frequent hot keys, since no
    other key can account for more than 1/100,000 of the rows.
    """
    blocks = blocks.withColumn("route", F.xxhash64("content"))
    hot_key_counts = blocks.groupBy("route").count().where(F.col("count") > crowd)
    hot_keys = stored(
        hot_key_counts.orderBy(F.desc("count")).limit(_MAX_HOT_KEYS).select("route")
    )
    if hot_keys.isEmpty():
        return _rank_by_content(blocks)
    regular_rows, hot_rows = (
        blocks.join(F.broadcast(hot_keys), "route", how)
        for how in ("left_anti", "left_semi")
    )
    hot_ids = _rank_by_content(hot_rows.select("route", "content").distinct()).select(
        "content", (-1 - F.col("name")).alias("name")
    )
    return _rank_by_content(regular_rows).unionByName(
        hot_rows.join(stored(hot_ids), "content")
    )


def _pair_adjacent_ids(blocks_with_ids: DataFrame) -> DataFrame:
    """Pair adjacent ids to form the next level's blocks. Documents with a single id are marked ``finished``."""
    is_left = F.col("position") % 2 == 0
    pair = F.struct(
        F.max(F.when(is_left, F.col("name"))).alias("left"),
        F.max(F.when(~is_left, F.col("name"))).alias("right"),
    )
    return blocks_with_ids.groupBy(
        "document",
        (F.col("last") == 0).alias("finished"),
        F.shiftright("position", 1).alias("position"),
        F.shiftright("last", 1).alias("last"),
    ).agg(pair.alias("content"))


def compute_text_identities(
    documents: DataFrame, block_bytes: int = BLOCK_BYTES, crowd: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Return one ``identity`` per ``document``, equal if and only if the texts match, ignoring whitespace."""
    blocks = _blocks(documents, block_bytes)
    level_results = []
    while not level_results or not blocks.isEmpty():
        level = stored(_pair_adjacent_ids(_assign_content_ids(blocks, crowd)))
        identity = F.struct(
            F.lit(len(level_results)).alias("level"),
            F.col("content.left").alias("name"),
        )
        level_results.append(
            level.where("finished").select("document", identity.alias("identity"))
        )
        blocks = level.where("NOT finished").drop("finished")
    return reduce(DataFrame.unionByName, level_results)


def find_exact_duplicates(
    documents: DataFrame, block_bytes: int = BLOCK_BYTES, crowd: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Group documents by text, ignoring whitespace, and select one document to keep from each group.

    Returns one row per document: ``document``, ``doc_id``, ``keep_id``, ``group_size`` and ``kept``. The text
    with the most code points is kept, with ties broken by smallest id (nulls last). Null, empty and blank texts
    form one group. Rows with the same id and text produce one output row, but all count toward ``group_size``.
    Empty input returns no rows. ``block_bytes`` and ``crowd`` (the hot-key threshold) only affect performance.
    """
    lengths = documents.select(
        document_key().alias("document"), F.length(text_or_empty()).alias("length")
    )
    members = stored(
        lengths.groupBy("document")
        .agg(F.max("length").alias("length"), F.count("*").alias("rows"))
        .join(compute_text_identities(documents, block_bytes, crowd), "document")
    )
    groups = members.groupBy("identity").agg(
        F.min(F.struct(-F.col("length"), *id_order()))["document"].alias("keeper"),
        F.sum("rows").alias("group_size"),
    )
    return members.join(stored(groups), "identity").select(
        "document",
        "document.doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (F.col("document") == F.col("keeper")).alias("kept"),
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Keep one row per duplicate group, as selected by :func:`find_exact_duplicates`, preserving all columns."""
    return select_documents_by_key(
        documents, find_exact_duplicates(documents).where("kept").select("document")
    )
