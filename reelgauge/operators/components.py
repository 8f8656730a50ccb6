"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020): each
node merges into the node with the lowest random priority in its neighbourhood, shrinking the graph
by a constant factor per iteration regardless of diameter. Here the neighbourhood is extended to all
nodes reachable within a task's partition of the edges, so most graphs need very few iterations.
"""

from functools import partial
from itertools import batched, count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from reelgauge.session import Batches
from reelgauge.sources.scratch import materialise, release

# Maximum number of Arrow batches of edges that a task holds in memory.
_BATCHES_IN_MEMORY = 100


def _min_component_labels(
    left: np.ndarray, right: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each node from 0 to `num_nodes` - 1 with the lowest node in its component."""
    parent = np.arange(num_nodes)
    while not np.array_equal(a := parent[left], b := parent[right]):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
    return parent


def _propose_representatives(seed: int, batches: Batches) -> Batches:
    for chunk in batched(batches, _BATCHES_IN_MEMORY):
        endpoints = pa.concat_arrays(
            [batch[side] for side in ("a", "b") for batch in chunk]
        )
        encoded = endpoints.dictionary_encode()
        node_ids = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashed = pd.util.hash_array(node_ids, categorize=False)
        priority = pd.util.hash_array(hashed + np.uint64(seed)).view(np.int64)
        by_priority = np.argsort(priority)
        nodes = encoded.dictionary.take(by_priority)
        left, right = np.argsort(by_priority)[encoded.indices.to_numpy()].reshape(2, -1)
        roots = _min_component_labels(left, right, len(nodes))
        yield pa.record_batch(
            {
                "node": nodes,
                "priority": priority[by_priority][roots],
                "leader": nodes.take(roots),
            }
        )


def _contract_edges(proposals: DataFrame, assignments: DataFrame) -> DataFrame:
    """Map both endpoints of each (`node`, `leader`) edge to components and drop self-loops."""
    node_components = assignments.select("node", col("component").alias("a"))
    leader_components = assignments.select(
        col("node").alias("leader"), col("component").alias("b")
    )
    edges = proposals.join(node_components, "node").select("a", "leader").distinct()
    return edges.join(leader_components, "leader").where(col("a") != col("b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and `component` for every endpoint of the non-null edges (`a`, `b`).

    Each component is labelled with an arbitrary member. Pass isolated nodes as self-loops. Edges
    are partitioned by both endpoints, so a high-degree node is spread across tasks.
    """
    node_type = dict(edges.dtypes)["a"]
    schema = f"node {node_type}, priority bigint, leader {node_type}"
    assignment_history, to_release = [], []
    for seed in count():
        distinct_edges = edges.select("a", "b").distinct()
        proposals = distinct_edges.mapInArrow(
            partial(_propose_representatives, seed), schema
        )
        # Proposals depend on how the edges were partitioned, so materialise them before use.
        proposals = materialise(proposals, "leaders")
        release(*to_release)
        to_release = [proposals]
        assignments = proposals.groupBy("node").agg(
            F.min(struct("priority", "leader"))["leader"].alias("component"),
            (F.min("leader") != F.max("leader")).alias("disputed"),
        )
        assignments = materialise(assignments, "choices")
        assignment_history.append(assignments)
        if assignments.where("disputed").isEmpty():
            break
        edges = _contract_edges(proposals, assignments)
    release(*to_release)

    labels = assignment_history.pop()
    for assignments in reversed(assignment_history):
        label_mapping = labels.select(
            col("node").alias("component"), col("component").alias("merged")
        )
        merged = assignments.join(label_mapping, "component", "left")
        relabelled = merged.select(
            "node", coalesce("merged", "component").alias("component")
        )
        to_release = [assignments, labels]
        labels = materialise(relabelled, "components")
        release(*to_release)
    return labels.select("node", "component")
