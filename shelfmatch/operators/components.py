"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfmatch.functions.sql import aggregate_by
from shelfmatch.operators.joins import lookup
from shelfmatch.operators.staging import stage_as_files

# Approximate limit on the edges a task holds in memory. A graph within this limit is solved in a single task.
EDGES_PER_TASK = 1_000_000

_EDGES = "a bigint, b bigint"


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` of the edges (``a``, ``b``) with a representative node of its ``component``.

    Representatives may have no row of their own. Each iteration merges every node into the neighbour
    with the smallest hash, so even a long chain converges in a logarithmic number of iterations.
    """
    remaining = stage_as_files(_contract_to_stars(edges, edges_per_task))
    mappings = []
    while remaining.rows > edges_per_task:
        adjacency = remaining.df.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbor)"
        )
        representative = f"min_by(neighbor, xxhash64({len(mappings)}, neighbor))"
        mappings.append(
            stage_as_files(aggregate_by(adjacency, ["node"], component=representative))
        )
        contracted = remaining.df
        for endpoint in ("a", "b"):
            contracted = lookup(
                contracted.withColumnRenamed(endpoint, "node"), mappings[-1], "node"
            )
            contracted = contracted.drop("node").withColumnRenamed(
                "component", endpoint
            )
        canonical_edges = contracted.filter("a <> b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        previous = remaining
        remaining = stage_as_files(canonical_edges.distinct())
        previous.release()

    labels = _contract_to_stars(remaining.df.coalesce(1), edges_per_task).selectExpr(
        "a AS node", "b AS component"
    )
    for mapping in reversed(mappings):
        final_labels = stage_as_files(
            labels.selectExpr("node AS component", "component AS final")
        )
        joined = lookup(mapping, final_labels, "component", "left")
        labels = joined.selectExpr("node", "coalesce(final, component) AS component")
    return labels


def _contract_to_stars(edges: DataFrame, edges_per_task: int) -> DataFrame:
    """Replace each bounded chunk of edges with star graphs of the same connectivity, without a shuffle."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) > edges_per_task:
                yield _link_to_roots(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield _link_to_roots(pa.Table.from_batches(buffer))

    return edges.select("a", "b").mapInArrow(contract_partition, _EDGES)


def _link_to_roots(edges: pa.Table) -> pa.RecordBatch:
    nodes, endpoints = np.unique(
        np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()]),
        return_inverse=True,
    )
    (a, b), root = endpoints.reshape(2, -1), np.arange(len(nodes))
    while (a != b).any():
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
        a, b = root[a], root[b]
    leaves = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.record_batch([nodes[leaves], nodes[root[leaves]]], ["a", "b"])
