"""Connected components by randomised contraction, as in "In-database connected component analysis" (ICDE 2020).

Each iteration merges every node into the lowest-hash node reachable within a batch of edges. This is at least as
effective as picking the lowest-hash neighbour, which shrinks any graph, including long chains, by a constant factor in
expectation. Iteration stops when no edges remain. Each iteration is materialized to shared storage, so losing an
executor requires recomputing only one iteration.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seamark.operators.joins import lookup
from seamark.sources.tables import materialize

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and `component` for each edge endpoint (`one`, `other`). A component's id is one of its node ids."""
    edges = materialize(edges.select("one", "other"), "edges")
    leader_mappings = []
    while not leader_mappings or not edges.isEmpty():
        leader_mappings.append(
            materialize(_elect_leaders(edges, seed=len(leader_mappings)), "leaders")
        )
        endpoints = [
            "least(one_part, other_part) as one",
            "greatest(one_part, other_part) as other",
        ]
        edges = materialize(
            cross_component_edges(edges, leader_mappings[-1])
            .selectExpr(*endpoints)
            .distinct(),
            "edges",
        )

    components = leader_mappings.pop()
    for mapping in reversed(leader_mappings):
        merged = lookup(
            mapping, components.toDF("component", "merged_into"), ["component"]
        )
        components = materialize(
            merged.selectExpr("node", "coalesce(merged_into, component) as component"),
            "components",
        )
    return components


def with_component(
    df: DataFrame, node_col: str, components: DataFrame, output_col: str, **hints
) -> DataFrame:
    """Add each node's component as `output_col`. Isolated nodes map to themselves. `hints` are passed to `lookup`."""
    return lookup(
        df, components.toDF(node_col, output_col), [node_col], **hints
    ).withColumn(output_col, F.coalesce(output_col, node_col))


def cross_component_edges(edges: DataFrame, components: DataFrame) -> DataFrame:
    """Return edges that connect different components, adding the component ids as `one_part` and `other_part`."""
    labelled_edges = edges
    for endpoint in ("one", "other"):
        labelled_edges = with_component(
            labelled_edges, endpoint, components, f"{endpoint}_part", like=edges
        )
    return labelled_edges.filter("one_part != other_part")


def find_local_roots(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct nodes of an in-memory edge list and the index of each node's lowest reachable node."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = node_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    return nodes, root


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    hashed_edges = edges.selectExpr(
        "one", "other", f"xxhash64({seed}, one) as a", f"xxhash64({seed}, other) as b"
    )
    candidates = hashed_edges.mapInArrow(_propose_leaders, "node bigint, leader bigint")
    return candidates.groupBy("node").agg(
        F.expr(f"min_by(leader, xxhash64({seed}, leader)) as component")
    )


def _propose_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each node's candidate leader per batch. The hash is a bijection on 64-bit ids, so hashes identify nodes."""
    for batch in batches:
        src, dst, src_hash, dst_hash = (column.to_numpy() for column in batch.columns)
        _, first_indices = np.unique(
            np.concatenate([src_hash, dst_hash]), return_index=True
        )
        nodes = np.concatenate([src, dst])[first_indices]
        yield pa.record_batch(
            {"node": nodes, "leader": nodes[find_local_roots(src_hash, dst_hash)[1]]}
        )
