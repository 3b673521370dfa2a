"""Helpers for building small synthetic test corpora."""

import random
import re
from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import combinations
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "document row size count score kept component_id keep_id shard slot rank target taken start offset "
    "node tag content position removed spans host part vector toxic a.b"
).split()


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int, vocab_size: int = 100_000) -> str:
    """Generate deterministic text made of synthetic words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size):x}" for _ in range(num_words))


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"e{seed}x{index}"
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in ``CONFLICTING_COLUMN_NAMES``."""
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def documents(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a documents DataFrame, coalesced to three partitions, with all the conflicting columns added."""
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), schema).coalesce(3)
    )


def brute_force_components(
    nodes: Sequence[Hashable], has_edge: Callable[[Hashable, Hashable], bool]
) -> dict:
    """Map each node to the first node, in input order, of its connected component."""
    roots = {node: node for node in nodes}
    for left, right in combinations(nodes, 2):
        if roots[left] != roots[right] and has_edge(left, right):
            new_root, old_root = sorted([roots[left], roots[right]], key=nodes.index)
            roots = {
                node: new_root if root == old_root else root
                for node, root in roots.items()
            }
    return roots


def assert_matches_corpus_sql(result_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same columns and rows as a DuckDB query over the corpus tables."""
    conn = duckdb.connect()
    for name in ("documents", "embeddings"):
        conn.execute(
            f"CREATE VIEW {name} AS FROM read_parquet('{Path(data_dir, name)}.parquet')"
        )
    expected = conn.execute(query)
    assert result_df.columns == [column[0] for column in expected.description]
    assert_same_rows(result_df, expected.fetchall())
