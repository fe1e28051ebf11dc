"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learntrail.operators.batches import to_vector
from learntrail.operators.joins import Lookup
from learntrail.session import materialize

EDGE_BATCH_SIZE = 1 << 20


def find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, given the edge endpoints ``left`` and ``right``."""
    root = np.arange(num_nodes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        is_unmerged = root[left] != root[right]
        left = root[left[is_unmerged]]
        right = root[right[is_unmerged]]
    return root


def _to_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Rewrite each component as a star in which every other node points directly to the smallest node."""
    nodes, endpoints = np.unique(
        np.r_[to_vector(edges, "node"), to_vector(edges, "root")], return_inverse=True
    )
    roots = nodes[find_component_roots(len(nodes), *np.split(endpoints, 2))]
    return pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= EDGE_BATCH_SIZE:
            yield _to_star_edges(pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield _to_star_edges(pa.concat_batches(buffer))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``root``, the smallest node in its component, for every non-root node.

    ``edges`` has two id columns. Each iteration contracts the edges within each partition, makes each node's smallest
    neighbour its parent (``hook``), and replaces both endpoints of every edge with their parents, which at least halves
    long chains. Adjacency lists are never collected, so high-degree nodes are safe.
    """
    edges = edges.toDF("node", "root")
    while True:
        edges = materialize(edges.mapInArrow(_contract_edges, "node long, root long"))
        endpoints = edges.select("node", "root").union(
            edges.select("root", F.lit(None))
        )
        node_stats = endpoints.groupBy("node").agg(
            F.min("root").alias("hook"),
            F.max("root").alias("largest"),
            F.bool_or(F.isnull("root")).alias("is_root"),
        )
        parents = materialize(node_stats.filter(F.col("hook").isNotNull()))
        is_unconverged = F.col("is_root") | (F.col("hook") != F.col("largest"))
        num_rows, num_unconverged = parents.agg(
            F.count("*"), F.count_if(is_unconverged)
        ).first()
        if not num_unconverged:
            return parents.select("node", F.col("hook").alias("root"))

        node_lookup = Lookup(parents.select("node", "hook"), ["node"], num_rows)
        root_lookup = Lookup(
            parents.select(F.col("node").alias("root"), F.col("hook").alias("above")),
            ["root"],
            num_rows,
        )
        joined = root_lookup.attach(
            node_lookup.attach(edges, spread_by="root"), spread_by="node"
        )
        new_node = F.when(F.col("root") == F.col("hook"), F.col("node")).otherwise(
            F.col("hook")
        )
        edges = joined.select(
            new_node.alias("node"), F.coalesce("above", "root").alias("root")
        ).distinct()
