"""Exact top-k inner product search using Fagin's threshold algorithm.

Queries and candidates are partitioned into blocks of bounded size, and each pair of blocks is one unit of work.
Within a pair, the candidates are sorted once per dimension. Each query scans the sorted lists in lockstep and
scores every new row. The entries at the current depth give an upper bound on the score of any unseen row, and the
scan stops once that bound falls below the k-th best score. Each block pair emits only its top k per query.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.llm.support.ragged import RaggedArray
from meterlake.llm.support.scratch import stored

BLOCK_ROWS = 8192

_STEP_GROWTH = 3


def quantize_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize each ``embedding`` to an integer ``vector`` of ``floor(scale * x)``, keeping its ``vec_id``.

    Rows are dropped if the id or the vector is null, if a component is null or not finite, or if the norm
    is large enough that an inner product could overflow 64 bits.
    """
    scaled = F.transform(
        "embedding", lambda component: component.cast("double") * scale
    )
    squared_norm_bound = F.aggregate(
        scaled, F.lit(0.0), lambda acc, x: acc + F.pow(F.abs(x) + 1, 2)
    )
    valid_rows = embeddings.where(
        F.col("vec_id").isNotNull() & (squared_norm_bound < 2.0**63)
    )
    return valid_rows.select(
        F.col("vec_id").cast("bigint"),
        F.transform(scaled, lambda x: F.floor(x)).alias("vector"),
    )


@dataclass(frozen=True)
class SortedLists:
    """Vectors with their row indices sorted by each dimension, in both descending and ascending order."""

    ids: np.ndarray
    vectors: np.ndarray
    lists: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> Self:
        """Build the index by sorting ``vectors`` (integer values in any dtype) by each dimension."""
        ascending = np.argsort(vectors.T, axis=1)
        return cls(ids, vectors, np.stack([ascending[:, ::-1], ascending]))

    def search(
        self, query: np.ndarray, k: int, query_id: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the ids and scores of the top ``k`` rows, excluding ``query_id``, and the scan depth reached."""
        directions = (query < 0).astype(np.intp)
        dimensions = np.arange(len(query))
        weights = query.astype(np.int64).tolist()
        unseen = self.ids != query_id
        top_ids = top_scores = np.empty(0, np.int64)
        depth, step = 0, k
        while unseen.any():
            entries = self.lists[directions, dimensions, depth : depth + step]
            depth = depth + entries.shape[1]
            step = step * _STEP_GROWTH
            prev_unseen = unseen.copy()
            unseen[entries] = False
            new_rows = np.flatnonzero(prev_unseen != unseen)
            scores = (self.vectors.take(new_rows, axis=0) @ query).astype(np.int64)
            if len(top_ids) == k:
                new_rows = new_rows[scores >= top_scores[-1]]
                scores = scores[scores >= top_scores[-1]]
            ids = np.concatenate([top_ids, self.ids[new_rows]])
            scores = np.concatenate([top_scores, scores])
            top_indices = np.lexsort((ids, -scores))[:k]
            top_ids = ids[top_indices]
            top_scores = scores[top_indices]
            upper_bound = math.sumprod(
                weights,
                self.vectors[entries[:, -1], dimensions].astype(np.int64).tolist(),
            )
            # Use a strict comparison: an unseen row that ties the k-th score could still rank higher by id.
            if len(top_ids) == k and upper_bound < int(top_scores[-1]):
                break
        return top_ids, top_scores, depth


def _to_matrix(rows: pa.Table, dim: int) -> np.ndarray:
    vectors = RaggedArray.of_lists(rows["vector"].combine_chunks())
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[np.arange(dim) < vectors.lengths[:, None]] = vectors.values
    return matrix


def _select_exact_dtype(max_value: int) -> type:
    """Return the fastest dtype that represents every integer up to ``max_value`` exactly."""
    return (
        np.float32
        if max_value <= 2**24
        else np.float64 if max_value <= 2**53 else np.int64
    )


def _search_block(block: pa.Table, k: int) -> pa.Table:
    queries = block.filter(block["asks"])
    candidates = block.filter(pc.invert(block["asks"]))
    dim = max(pc.max(pc.list_value_length(block["vector"])).as_py(), 1)
    query_matrix = _to_matrix(queries, dim)
    candidate_matrix = _to_matrix(candidates, dim)
    dtype = _select_exact_dtype(
        dim
        * int(np.abs(query_matrix).max(initial=1))
        * int(np.abs(candidate_matrix).max(initial=1))
    )
    index = SortedLists.of(
        candidates["vec_id"].to_numpy(), candidate_matrix.astype(dtype)
    )
    results = [np.empty((3, 0), np.int64)]
    for query_id, query in zip(
        queries["vec_id"].to_numpy(), query_matrix.astype(dtype), strict=True
    ):
        ids, scores, _ = index.search(query, k, query_id)
        results.append(np.stack([np.full(len(ids), query_id), ids, scores]))
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _assign_blocks(
    vectors: DataFrame, block_rows: int, block_column: str
) -> tuple[DataFrame, int]:
    """Assign rows to blocks by hashing a generated row id, so that duplicate vectors do not cause skew."""
    rows = stored(
        vectors.select(
            "vec_id", "vector", F.monotonically_increasing_id().alias(block_column)
        )
    )
    num_blocks = max(math.ceil(rows.count() / block_rows), 1)
    return (
        rows.withColumn(
            block_column, F.pmod(F.xxhash64(block_column), F.lit(num_blocks))
        ),
        num_blocks,
    )


def find_top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return up to ``k`` candidates with the highest inner product for each query.

    Both inputs have ``vec_id`` and an integer ``vector``, as produced by :func:`quantize_embeddings`. Returns
    ``query_id``, one-based ``rank``, ``vec_id`` and ``score``; ties go to the smaller id. Candidates with the same
    id as the query are excluded. Shorter vectors, including empty ones, are zero-padded. Duplicate candidates are
    ranked separately; queries are deduplicated by id, keeping the lexicographically smallest vector. Empty input
    returns no rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    query_rows, num_query_blocks = _assign_blocks(queries, block_rows, "query_block")
    candidate_rows, num_candidate_blocks = _assign_blocks(
        candidates, block_rows, "candidate_block"
    )
    query_rows = query_rows.withColumn(
        "candidate_block",
        F.explode(F.sequence(F.lit(0), F.lit(num_candidate_blocks - 1))),
    )
    candidate_rows = candidate_rows.withColumn(
        "query_block", F.explode(F.sequence(F.lit(0), F.lit(num_query_blocks - 1)))
    )
    block_results = (
        query_rows.withColumn("asks", F.lit(True))
        .unionByName(candidate_rows.withColumn("asks", F.lit(False)))
        .groupBy("query_block", "candidate_block")
        .applyInArrow(
            lambda block: _search_block(block, k),
            "query_id bigint, vec_id bigint, score bigint",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    )
    return block_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).where(F.col("rank") <= k)
