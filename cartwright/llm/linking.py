"""Cluster near-duplicates into connected components without enumerating all pairs in a cluster."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cartwright.operators.components import connected_components
from cartwright.sources.scratch import materialize

EDGE_SCHEMA = "one bigint, other bigint"
LINKS_PER_TASK = 1_000_000


def compute_spanning_edges(one: np.ndarray, other: np.ndarray) -> pa.RecordBatch:
    """Return a spanning forest that connects each node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.stack([one, other]), return_inverse=True)
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
    is_child = parent != np.arange(len(nodes))
    return pa.record_batch({"one": nodes[is_child], "other": nodes[parent[is_child]]})


def find_components(edges: DataFrame) -> DataFrame:
    """Return each `node` in the `EDGE_SCHEMA` rows with its smallest reachable node as `component`.

    Each task first contracts a bounded partition of the edges in memory. This leaves short paths,
    so the distributed algorithm converges in few iterations.
    """
    edges = materialize(edges, "links")
    n_partitions = max(1, math.ceil(edges.count() / LINKS_PER_TASK))
    contracted = edges.repartition(n_partitions).mapInArrow(
        _contract_edges, EDGE_SCHEMA
    )
    return connected_components(contracted, "one", "other")


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if partition_batches := list(batches):
        edges = pa.Table.from_batches(partition_batches)
        yield compute_spanning_edges(edges["one"].to_numpy(), edges["other"].to_numpy())
