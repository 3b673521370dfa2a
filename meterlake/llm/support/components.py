"""Connected components of an edge list, using distributed union-find.

Each task runs union-find on its partition and emits a root for each node. A node that appears in several
partitions is assigned to its highest-priority root, its other roots become edges between roots, and the step
repeats on that much smaller graph. Priorities are re-randomised at each step, so even a long chain shrinks by a
constant factor (randomised contraction).
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.llm.support.scratch import stored

LINKS_PER_TASK = 250_000


def _find_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, using vectorised hooking and path compression."""
    parents = np.arange(num_nodes)
    while (roots_differ := parents[src] != parents[dst]).any():
        src = parents[src[roots_differ]]
        dst = parents[dst[roots_differ]]
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
    return parents


def _build_local_forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not (buffered_batches := list(batches)):
        return
    edges = pa.concat_batches(buffered_batches)
    endpoints = pa.concat_arrays([edges["one"], edges["other"]]).dictionary_encode()
    indices = endpoints.indices.to_numpy()
    priorities = np.empty(len(endpoints.dictionary), np.int64)
    priorities[indices] = np.concatenate([edges["one_lot"], edges["other_lot"]])
    priority_order = np.argsort(priorities)
    nodes = endpoints.dictionary.take(priority_order)
    ranks = np.argsort(priority_order)[indices]
    yield pa.record_batch(
        {
            "node": nodes,
            "root": nodes.take(_find_roots(len(nodes), *np.split(ranks, 2))),
        }
    )


def _random_priority(node_col: str, step: int) -> Column:
    return F.xxhash64(F.lit(step), node_col)


def _build_partition_forests(edges: DataFrame, step: int) -> DataFrame:
    """Return the partition-local ``root`` of each ``node``, with one row per partition containing the node."""
    prioritized = edges.withColumns(
        {
            "one_lot": _random_priority("one", step),
            "other_lot": _random_priority("other", step),
        }
    )
    return stored(
        prioritized.mapInArrow(_build_local_forest, edges.toDF("node", "root").schema)
    )


def _contract_graph(
    edges: DataFrame, num_partitions: int, step: int
) -> tuple[DataFrame, DataFrame]:
    """Return a ``node`` to ``component`` mapping and the remaining edges between components."""
    forests = _build_partition_forests(
        edges.repartitionByRange(num_partitions, "other", "one"), step
    )
    mapping = stored(
        forests.groupBy("node").agg(
            F.min_by("root", _random_priority("root", step)).alias("component")
        )
    )
    component_edges = forests.join(mapping.toDF("node", "one"), "node").join(
        mapping.toDF("root", "other"), "root"
    )
    return mapping, stored(
        component_edges.select("one", "other").where("one != other").distinct()
    )


def connected_components(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Label each ``node`` with a ``component``: a representative node of its connected component.

    ``edges`` must have two columns of the same type. Self-loops and edges with a null endpoint are ignored. No
    task holds much more than ``links_per_task`` edges; the graph is contracted until at most that many remain
    between its roots.
    """
    edges = stored(edges.toDF("one", "other").where("one != other"))
    mappings = []
    while (num_edges := edges.count()) > (links_per_task if mappings else 0):
        num_partitions = max(
            math.ceil(num_edges / links_per_task),
            edges.sparkSession.sparkContext.defaultParallelism,
        )
        mapping, edges = _contract_graph(edges, num_partitions, len(mappings))
        mappings.append(mapping)
    labels = (
        _build_partition_forests(edges.coalesce(1), len(mappings))
        if num_edges
        else edges
    ).toDF("node", "component")
    for mapping in reversed(mappings):
        joined = mapping.join(labels.toDF("component", "final"), "component", "left")
        labels = stored(
            joined.select("node", F.coalesce("final", "component").alias("component"))
        )
    return labels
