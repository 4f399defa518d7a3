"""Distributed connected components using iterative graph contraction."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, least, lit, xxhash64

from matchcast.llm.batches import chunk_by_size, checkpoint_stage

EDGES_PER_TASK = 2**20


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` of the ``(left, right)`` edges with its ``component``'s smallest node.

    In each iteration, every task contracts the local components of its partition to their smallest
    nodes. Local components that share a node become neighbours in the next iteration. Edges are
    partitioned by the lower of their two endpoint hashes, so even a long chain shrinks by a
    constant factor, and the edges of a high-degree node can be spread across tasks.
    """
    parent_maps = []
    edges = checkpoint_stage(edges.select("left", "right"))
    while (num_edges := edges.count()) or not parent_maps:
        hashes = (
            xxhash64(endpoint, lit(len(parent_maps))) for endpoint in ("left", "right")
        )
        partitioned = edges.withColumn("meeting", least(*hashes)).hint(
            "rebalance", "meeting"
        )
        local_roots = checkpoint_stage(
            partitioned.coalesce(max(1, ceil(num_edges / edges_per_task)))
            .sortWithinPartitions("meeting")
            .mapInArrow(
                partial(_contract_edges, edges_per_task), "node long, root long"
            )
        )
        parents = local_roots.groupBy("node").agg(F.min("root").alias("component"))
        parent_maps.append(parents)
        cross_edges = local_roots.join(parents, "node").filter("root != component")
        edges = checkpoint_stage(
            cross_edges.selectExpr("root AS left", "component AS right").distinct()
        )

    components = parent_maps.pop()
    for parents in reversed(parent_maps):
        merged = checkpoint_stage(
            components.selectExpr("node AS component", "component AS merged")
        )
        components = parents.join(merged, "component", "left").select(
            "node", coalesce("merged", "component").alias("component")
        )
    return components


def local_connected_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an in-memory edge list and the smallest node in each one's component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((next_roots := roots[roots]) != roots).any():
            roots = next_roots
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[roots]


def _contract_edges(
    edges_at_once: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in map(pa.Table.from_batches, chunk_by_size(batches, len, edges_at_once)):
        nodes, roots = local_connected_components(
            chunk["left"].to_numpy(), chunk["right"].to_numpy()
        )
        yield pa.record_batch({"node": nodes, "root": roots})
