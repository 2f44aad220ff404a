"""Connected components of a graph of any diameter.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020): each node is relabelled with the locally reachable node that has the smallest
hash, and the resulting self-loops are dropped. Each iteration is expected to remove a constant
fraction of the nodes, so the iteration count is logarithmic and the cost falls geometrically.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from starsift.operators.scaling import lookup_join
from starsift.sources.scratch import ScratchTable

# Approximate number of edges a task processes at once, which bounds its memory use.
EDGES_PER_CHUNK = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the bigint edges ``(a, b)`` to its representative node, ``component``.

    The representatives themselves are omitted. Use ``relabel`` to apply the mapping.
    """
    mappings = []
    remaining = ScratchTable(_simplify_edges(edges))
    while n_edges := remaining.rows.count():
        with remaining as edges:
            # Full chunks contract the most, which matters once few edges are left.
            chunks = edges.coalesce(math.ceil(n_edges / EDGES_PER_CHUNK))
            mappings.append(
                ScratchTable(_pick_local_representatives(chunks, seed=len(mappings)))
            )
            labels = mappings[-1].rows
            remaining = ScratchTable(
                _simplify_edges(relabel(relabel(edges, "a", labels), "b", labels))
            )

    components = mappings.pop() if mappings else remaining
    for mapping in reversed(mappings):
        with mapping as labels, components as later_labels:
            later_only = later_labels.join(labels, "node", "anti")
            components = ScratchTable(
                later_only.unionByName(relabel(labels, "component", later_labels))
            )
    return components.rows.toDF("node", "component")


def relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace the node ids in ``column`` with their component ids."""
    joined = lookup_join(
        df, components["node", "component"].toDF(column, "_name"), [column], "left"
    )
    return joined.withColumn(column, coalesce("_name", column)).drop("_name")


def _simplify_edges(edges: DataFrame) -> DataFrame:
    normalized = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return normalized.filter(col("a") != col("b")).distinct()


def _pick_local_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-hash node reachable within a chunk of edges.

    The candidates always include at least the node's direct neighbours.
    """
    chunk_size = EDGES_PER_CHUNK

    def contract(chunk: pa.Table) -> pa.RecordBatch:
        a, b, a_hash, b_hash = (column.to_numpy() for column in chunk.columns)
        # Index the nodes in hash order, so the smallest index has the smallest hash.
        hashes, first_index, endpoints = np.unique(
            np.r_[a_hash, b_hash], return_index=True, return_inverse=True
        )
        nodes = np.r_[a, b][first_index]
        endpoints = endpoints.reshape(2, -1)
        root = np.arange(len(hashes))
        while endpoints.size:
            np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
            while (root[root] != root).any():
                root = root[root]
            endpoints = root[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        return pa.record_batch(
            {"node": nodes, "component": nodes[root], "lot": hashes[root]}
        )

    def contract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_rows += batch.num_rows
            if buffered_rows >= chunk_size:
                yield contract(pa.Table.from_batches(buffer))
                buffer, buffered_rows = [], 0
        if buffered_rows:
            yield contract(pa.Table.from_batches(buffer))

    # xxhash64 is one-to-one on a single bigint, so node hashes cannot collide.
    hashed_edges = edges.select(
        "a", "b", *[xxhash64(lit(seed), endpoint) for endpoint in ("a", "b")]
    )
    candidates = hashed_edges.mapInArrow(
        contract_chunks, "node bigint, component bigint, lot bigint"
    )
    labels = candidates.groupBy("node").agg(
        min_by("component", "lot").alias("component")
    )
    return labels.filter(col("node") != col("component"))
