"""Connected components by iterative graph contraction."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, min_by

from scorebook.operators.lookup import Lookup
from scorebook.sources.scratch import Staging, stage

EDGES_PER_TASK = 200_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return the ``component`` of each ``node`` in ``edges``, an edge list with bigint columns ``a`` and ``b``.

    Each component is labelled with one of its node IDs. Use a self-loop to include an isolated node.

    In each iteration, every task runs union-find on its partition of the edges. Each node then merges into the
    top-priority root that any task found for it. Priorities are re-randomized every iteration, so the graph shrinks
    by a constant factor each time regardless of its diameter (Bögeholz, Brand and Todor, ICDE 2020).
    """
    mappings: list[DataFrame] = []
    edges = edges.select("a", "b")
    with Staging() as staging:
        for seed in itertools.count():
            edge_metrics, conflict_metrics = Observation(), Observation()
            edges = staging.stage(
                edges.observe(edge_metrics, count("*").alias("edges"))
            )
            num_partitions = max(
                1, math.ceil(2 * edge_metrics.get["edges"] / edges_per_task)
            )
            merged = _merge_neighbours(edges, num_partitions, seed).observe(
                conflict_metrics, count_if("disputed").alias("nodes")
            )
            mappings.append(stage(merged.drop("disputed")))
            # Converged once all partitions agree on every node's root: both endpoints of each edge share a component.
            if not conflict_metrics.get["nodes"]:
                break
            edges = _contract_edges(edges, Lookup.of(mappings[-1], ["node"]))

    labels = mappings.pop()
    for mapping in reversed(mappings):
        label_lookup = Lookup.of(labels.toDF("component", "final"), ["component"])
        final_label = coalesce("final", "component").alias("component")
        labels = stage(
            label_lookup.attach(mapping, spread_by=["node"]).select("node", final_label)
        )
    return labels


def _merge_neighbours(edges: DataFrame, num_partitions: int, seed: int) -> DataFrame:
    def find_local_roots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        edge_arrays = [batch.to_numpy() for batch in batches]
        if not edge_arrays:
            return
        local_edges = np.concatenate(edge_arrays)
        # The hash is a bijection, so indexing the sorted hashes indexes the nodes in priority order.
        priority, first_indices, endpoints = np.unique(
            pd.util.hash_array(local_edges.ravel() + seed),
            return_index=True,
            return_inverse=True,
        )
        root = np.arange(len(priority))
        while (root[endpoints[0::2]] != root[endpoints[1::2]]).any():
            edge_roots = root[endpoints].reshape(-1, 2)
            np.minimum.at(root, edge_roots.max(axis=1), edge_roots.min(axis=1))
            while (root[root] != root).any():
                root = root[root]
        nodes = local_edges.ravel()[first_indices]
        yield pd.DataFrame(
            {
                "node": nodes,
                "root": nodes[root],
                "priority": (priority[root] >> 1).astype("int64"),
            }
        )

    # Range partitioning co-locates a node's edges, but can still split a high-degree node across tasks.
    partitioned_edges = (
        edges.union(edges.select("b", "a")).repartitionByRange(num_partitions, "a", "b")
        if num_partitions > 1
        else edges.coalesce(1)
    )
    local_roots = partitioned_edges.mapInPandas(
        find_local_roots, "node bigint, root bigint, priority bigint"
    )
    has_conflict = F.min("root") != F.max("root")
    return local_roots.groupBy("node").agg(
        min_by("root", "priority").alias("component"), has_conflict.alias("disputed")
    )


def _contract_edges(edges: DataFrame, component_lookup: Lookup) -> DataFrame:
    """Map each edge's endpoints to their components, dropping self-loops and duplicate edges."""
    a_mapped = component_lookup.renamed(node="a", component="new_a").attach(
        edges, spread_by=["b"]
    )
    both_mapped = (
        component_lookup.renamed(node="b", component="new_b")
        .attach(a_mapped, spread_by=["a"])
        .where("new_a != new_b")
    )
    return both_mapped.selectExpr(
        "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
    ).distinct()
