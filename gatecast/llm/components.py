"""Connected components over an edge list."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatecast.operators.joins import salted_join
from gatecast.session import checkpoint

_SCHEMA = "node long, component long"


def connected_components(
    links: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest reachable node id. Root nodes are omitted.

    ``links`` is an edge list with two integer columns. Each iteration contracts every partition's edges to
    stars, then repoints each edge to its target's smallest neighbour (pointer jumping). Partition size is
    bounded regardless of component size, and a salted join handles skew on the roots of large components.
    """
    edges = checkpoint(links.toDF("node", "component"))
    partition_keys = ["node", "component"]
    while True:
        num_partitions = max(math.ceil(edges.count() / links_per_task), 1)
        partition_id = F.pmod(F.xxhash64(*partition_keys), num_partitions).cast("int")
        stars = checkpoint(
            edges.repartitionById(num_partitions, partition_id).mapInArrow(
                _contract_to_stars, _SCHEMA
            )
        )
        if num_partitions == 1:
            return stars
        parents = stars.groupBy("node").agg(F.min("component"), F.max("component"))
        parents = checkpoint(parents.toDF("component", "parent", "last_parent"))
        joined = checkpoint(
            salted_join(stars, parents.drop("last_parent"), "component", "node", "left")
        )
        edges = joined.select(
            "node", F.coalesce("parent", "component").alias("component")
        )
        edges = checkpoint(edges.distinct())
        partition_keys = ["node"]
        if (
            parents.filter("parent != last_parent").isEmpty()
            and joined.dropna().isEmpty()
        ):
            return edges


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_arrays = [np.stack([batch["node"], batch["component"]]) for batch in batches]
    if not edge_arrays:
        return
    nodes, endpoints = np.unique(
        np.concatenate(edge_arrays, axis=1).ravel(), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    is_leaf = root != np.arange(len(nodes))
    yield pa.record_batch({"node": nodes[is_leaf], "component": nodes[root[is_leaf]]})
