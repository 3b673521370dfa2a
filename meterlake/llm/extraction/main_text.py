"""Extract the main text of web pages using per-host suffix arrays.

The token streams of a host's pages are concatenated, and a suffix array finds long substrings that repeat across
distinct pages. Blocks covered by these substrings are dropped as boilerplate, and unique text is kept.

Large hosts are split into partitions of a few megabytes. A substring found on a given fraction of a host's pages
must reach that fraction in at least one partition, so the per-partition suffix arrays together find every such
candidate. Each partition then counts all candidates, giving exact host-level counts for filtering. Pages are
parsed and shuffled once, and all three steps reuse the shuffle output.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from meterlake.llm.extraction.blocks import Role, extract_blocks
from meterlake.llm.extraction.suffix_array import (
    count_pages_per_substring,
    find_repeated_substrings,
    window_starts,
)
from meterlake.llm.support.batches import limit_arrow_batch_size
from meterlake.llm.support.documents import text_or_empty
from meterlake.llm.support.ragged import RaggedArray, coverage_mask
from meterlake.llm.support.texts import (
    splitmix64_finalize,
    rebatch_by_bytes,
    split_words,
    string_hashes,
    window_hashes,
)
from meterlake.operators.sizing import broadcast_if_small

PART_BYTES = 4 * 2**20

# In smaller partitions the frequency threshold would drop to a single page, making every substring a candidate.
_MIN_PAGES_PER_PART = 64
_PAGE_OVERHEAD_BYTES = 64
_PARENT_TYPE = pa.struct({"path": pa.int64(), "start": pa.int32(), "end": pa.int32()})
_BLOCKS_TYPE = pa.list_(
    pa.struct(
        {
            "text": pa.string(),
            "path": pa.int64(),
            "role": pa.int8(),
            "parent": _PARENT_TYPE,
        }
    )
)
_PARSED_SCHEMA = (
    "host string, parts bigint, host_pages bigint, part bigint, page_id bigint, url string, "
    "texts string, paths array<bigint>, roles array<tinyint>, parents array<struct<path: bigint, start: int, end: int>>"
)


@dataclass(frozen=True)
class PageThreshold:
    """A minimum count and minimum fraction of a host's pages."""

    pages: int
    share: float

    def of(self, host_pages: int) -> int:
        """Return the smallest page count that satisfies both minimums."""
        return max(self.pages, math.ceil(self.share * host_pages))


@dataclass(frozen=True)
class BoilerplateRules:
    """Page-frequency thresholds for treating substrings of ``width`` tokens as boilerplate within a host.

    Articles may be quoted or republished, so blocks inside a marked article are only dropped at the ``template``
    threshold. Other blocks are dropped at the ``recurring`` threshold. If the fraction of words remaining would
    be below ``least_unique``, the page is treated as a duplicate of another page and its article text is kept.
    """

    width: int = 8
    recurring: PageThreshold = PageThreshold(pages=2, share=0.1)
    template: PageThreshold = PageThreshold(pages=5, share=0.6)
    least_unique: float = 0.1


class _TokenStreams:
    """Token streams for the pages in one partition. Each block is encoded as its path followed by its words.

    Blocks are padded to ``width`` tokens by repeating the path, so short labels at a consistent position in the
    markup are still detected as repeats.
    """

    def __init__(self, partition: pa.Table, width: int) -> None:
        self.width = width
        self.host_pages = partition["host_pages"][0].as_py() or len(partition)
        self.roles = RaggedArray.of_lists(partition["roles"].combine_chunks())
        self.texts = pc.split_pattern(
            partition["texts"].combine_chunks().filter(self.roles.lengths > 0), "\n"
        ).flatten()
        vocabulary, words = split_words(self.texts)
        prefix_lengths = np.maximum(width - words.lengths, 1)
        paths = splitmix64_finalize(
            RaggedArray.of_lists(partition["paths"].combine_chunks()).values.astype(
                np.uint64
            )
            + 1
        )
        hashes = string_hashes(vocabulary)[0][words.values]
        tokens = np.insert(
            hashes,
            np.repeat(words.starts, prefix_lengths),
            np.repeat(paths, prefix_lengths),
        )
        self.blocks = RaggedArray.of_lengths(tokens, words.lengths + prefix_lengths)
        self.is_word = ~coverage_mask(
            len(tokens), self.blocks.starts, self.blocks.starts + prefix_lengths
        )
        self.word_counts = words.lengths
        self.pages = RaggedArray(tokens, self.blocks.offsets[self.roles.offsets])

    def fingerprints(self, starts: np.ndarray) -> np.ndarray:
        return window_hashes(self.pages.values, starts, self.width).view(np.int64)

    def occurrences(self, substrings: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset of each match and its index in ``substrings``."""
        starts = np.flatnonzero(window_starts(self.pages, self.width))
        indices = (
            pc.index_in(self.fingerprints(starts), substrings.combine_chunks())
            .fill_null(-1)
            .to_numpy()
        )
        return starts[indices >= 0], indices[indices >= 0]

    def mostly_covered(self, starts: np.ndarray) -> np.ndarray:
        """Return a mask of blocks with more than half their words covered by the substrings at ``starts``."""
        is_covered = (
            coverage_mask(len(self.is_word), starts, starts + self.width) & self.is_word
        )
        return 2 * self.blocks.holding(is_covered).sums() > self.word_counts

    def page_words(self, block_mask: np.ndarray) -> np.ndarray:
        """For each block, return its page's word count, counting only the blocks in ``block_mask``."""
        return np.repeat(
            self.roles.holding(self.word_counts * block_mask).sums(), self.roles.lengths
        )


def _parse_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, by="html"):
        blocks = pa.array(
            [extract_blocks(html) for html in batch["html"].to_pylist()], _BLOCKS_TYPE
        )
        texts, *metadata = (
            pa.ListArray.from_arrays(blocks.offsets, field)
            for field in blocks.values.flatten()
        )
        pages = batch.drop_columns("html")
        column_names = [*pages.column_names, "texts", "paths", "roles", "parents"]
        yield pa.record_batch(
            [*pages.columns, pc.binary_join(texts, "\n"), *metadata], column_names
        )


def _build_substring_counts(
    partition: pa.Table, substrings: np.ndarray, page_counts: np.ndarray
) -> pa.Table:
    host_rows = partition.select(["host", "parts"]).take(
        np.zeros(len(substrings), np.int64)
    )
    return host_rows.append_column("substring", pa.array(substrings)).append_column(
        "pages", pa.array(page_counts)
    )


def _find_candidate_substrings(
    partition: pa.Table, rules: BoilerplateRules
) -> pa.Table:
    streams = _TokenStreams(partition, rules.width)
    min_fraction = min(rules.recurring.share, rules.template.share)
    starts = find_repeated_substrings(
        streams.pages, rules.width, PageThreshold(2, min_fraction).of(len(partition))
    )
    return _build_substring_counts(
        partition, streams.fingerprints(starts), np.zeros(len(starts), np.int64)
    )


def _count_candidate_pages(
    partition: pa.Table, candidates: pa.Table, rules: BoilerplateRules
) -> pa.Table:
    if not len(partition) or not len(candidates):
        return _build_substring_counts(
            partition, np.empty(0, np.int64), np.empty(0, np.int64)
        )
    streams = _TokenStreams(partition, rules.width)
    starts, indices = streams.occurrences(candidates["substring"])
    counts = count_pages_per_substring(
        indices, streams.pages.owners()[starts], len(candidates)
    )
    return _build_substring_counts(
        partition, candidates["substring"].to_numpy()[counts > 0], counts[counts > 0]
    )


def _in_main_element(partition: pa.Table, word_counts: RaggedArray) -> np.ndarray:
    """Return a mask of blocks inside each page's main content element, inferred from its unmarked blocks.

    ``word_counts`` holds the number of retained words per block. The first element with at least half as many as
    the page's largest is selected, because comments follow the article and may be longer. Other elements with
    the same path are also included.
    """
    parents = partition["parents"].combine_chunks().flatten()
    unmarked = np.flatnonzero(parents.is_valid())
    paths, starts, ends = (field.to_numpy() for field in parents.drop_null().flatten())
    page_indices = word_counts.owners()[unmarked]
    element_ids = np.unique(
        np.column_stack([page_indices, starts, paths]), axis=0, return_inverse=True
    )[1].ravel()
    totals = np.bincount(element_ids, word_counts.values[unmarked])[element_ids]
    max_totals = np.zeros(len(word_counts))
    np.maximum.at(max_totals, page_indices, totals)
    candidates = np.flatnonzero(2 * totals >= max_totals[page_indices])
    main_paths = np.zeros(len(word_counts), np.int64)
    matched_pages, first_indices = np.unique(
        page_indices[candidates], return_index=True
    )
    main_paths[matched_pages] = paths[candidates[first_indices]]
    is_main = paths == main_paths[page_indices]
    page_offsets = word_counts.starts[page_indices]
    return coverage_mask(
        len(parents), (page_offsets + starts)[is_main], (page_offsets + ends)[is_main]
    )


def _extract_part_text(
    partition: pa.Table, substring_counts: pa.Table, rules: BoilerplateRules
) -> pa.Table:
    if not len(partition):
        return partition.select(["page_id", "url", "texts"]).rename_columns(
            ["page_id", "url", "text"]
        )
    streams = _TokenStreams(partition, rules.width)
    starts, indices = streams.occurrences(substring_counts["substring"])
    page_counts = substring_counts["pages"].to_numpy()[indices]
    roles = streams.roles.values
    is_template = streams.mostly_covered(
        starts[page_counts >= rules.template.of(streams.host_pages)]
    )
    is_recurring = streams.mostly_covered(
        starts[page_counts >= rules.recurring.of(streams.host_pages)]
    )
    in_article = roles == Role.ARTICLE
    is_candidate = in_article | ((roles == Role.UNMARKED) & ~is_template)
    is_unique = is_candidate & ~np.where(in_article, is_template, is_recurring)
    is_duplicate_page = streams.page_words(
        is_unique
    ) < rules.least_unique * streams.page_words(is_candidate)
    keep_mask = np.where(is_duplicate_page, is_candidate, is_unique)
    keep_mask &= in_article | _in_main_element(
        partition, streams.roles.holding(streams.word_counts * keep_mask)
    )
    texts = pc.binary_join(
        streams.roles.where(keep_mask).to_lists(streams.texts.filter(keep_mask)), "\n"
    )
    return partition.select(["page_id", "url"]).append_column("text", texts)


def _parts(pages: DataFrame, part_bytes: int) -> DataFrame:
    """Parse each page and add its ``host`` and its hash partition within that host (``part``)."""
    host = F.lower(
        F.regexp_extract(
            "url", r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#]*)", 1
        )
    )
    pages = pages.select(
        F.col("page_id").cast("bigint"), "url", text_or_empty("html").alias("html")
    )
    pages = pages.withColumn("host", F.coalesce(host, F.lit("")))
    host_bytes = F.sum(F.octet_length("html") + _PAGE_OVERHEAD_BYTES)
    num_partitions = F.least(
        F.ceil(host_bytes / part_bytes), F.floor(F.count("*") / _MIN_PAGES_PER_PART)
    )
    large_hosts = (
        pages.groupBy("host")
        .agg(num_partitions.alias("parts"), F.count("*").alias("host_pages"))
        .where("parts > 1")
    )
    pages_with_stats = pages.join(
        broadcast_if_small(large_hosts), "host", "left"
    ).fillna({"parts": 1})
    partition_id = F.pmod(F.xxhash64("page_id", "url", "html"), "parts").alias("part")
    partitioned_pages = pages_with_stats.select(
        "host", "parts", "host_pages", partition_id, "page_id", "url", "html"
    )
    return partitioned_pages.mapInArrow(_parse_pages, _PARSED_SCHEMA)


def _replicate_host_totals(partial_counts: DataFrame) -> GroupedData:
    totals = partial_counts.groupBy("host", "parts", "substring").agg(
        F.sum("pages").alias("pages")
    )
    partition_id = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    return totals.select("host", partition_id, "substring", "pages").groupBy(
        "host", "part"
    )


def extract_main_text(
    pages: DataFrame,
    rules: BoilerplateRules = BoilerplateRules(),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from each page's ``html``, one block per line.

    Drops repeated blocks according to ``rules``, as well as blocks that the markup identifies as boilerplate:
    menus, headers, footers, sidebars, notices, ads, forms and comments. Markup is checked because these do not
    always repeat, and a host may have only one page. If the markup identifies no article, the element with the
    most unique text is used instead.

    Null or empty HTML produces empty text, and malformed HTML is parsed on a best-effort basis. Pages whose URL
    is null or has no host are grouped under an empty host. Duplicate rows count as distinct pages and each
    produces an output row. Empty input returns no rows.
    """
    limit_arrow_batch_size(pages.sparkSession)
    parsed = _parts(pages, part_bytes)
    counts_schema = "host string, parts bigint, substring bigint, pages bigint"

    def group_pages() -> GroupedData:
        return parsed.toDF(*parsed.columns).groupBy("host", "part")

    candidates = group_pages().applyInArrow(
        lambda partition: _find_candidate_substrings(partition, rules), counts_schema
    )
    with_candidates = group_pages().cogroup(_replicate_host_totals(candidates))
    counts = with_candidates.applyInArrow(
        lambda partition, substrings: _count_candidate_pages(
            partition, substrings, rules
        ),
        counts_schema,
    )
    with_counts = group_pages().cogroup(_replicate_host_totals(counts))
    return with_counts.applyInArrow(
        lambda partition, totals: _extract_part_text(partition, totals, rules),
        "page_id bigint, url string, text string",
    )
