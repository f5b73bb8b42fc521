"""Connected components of a graph of any size and diameter."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, sort_array

from placelake.lake.scratch import materialize
from placelake.operators.joins import join_lookup

EDGES_PER_CHUNK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return each ``node`` in ``edges`` (``a``, ``b``) with its ``component``, identified by one of its nodes.

    Each pass contracts bounded chunks of edges to one root per local component. A node that appears in several
    chunks links their roots, and those links form the much smaller graph of the next pass. Edges are range
    partitioned, so node IDs that sort by locality converge in two or three passes. Roots are chosen by a new hash
    in each pass, so other graphs, including long chains, still shrink geometrically. Once the remaining edges fit
    in one chunk, a final pass completes the contraction.
    """
    node_type = edges.schema["a"].dataType.simpleString()
    edges = materialize(edges.select("a", "b"))
    pass_labels = []
    while n_edges := edges.count():
        hash_exprs = (
            f"xxhash64({len(pass_labels)}, {endpoint}) AS {endpoint}_lot"
            for endpoint in "ab"
        )
        is_last_pass = bool(pass_labels) and n_edges <= edges_per_chunk
        hashed_edges = (
            edges.repartition(1) if is_last_pass else edges.repartitionByRange("a", "b")
        ).selectExpr("a", "b", *hash_exprs)
        chunk_roots = hashed_edges.mapInArrow(
            _make_chunk_contractor(edges_per_chunk),
            f"node {node_type}, root {node_type}",
        )
        # A node has at most one root per chunk.
        roots = materialize(
            chunk_roots.groupBy("node").agg(
                sort_array(collect_set("root")).alias("roots")
            )
        )
        pass_labels.append(roots.selectExpr("node", "roots[0] AS component"))
        edges = roots.selectExpr(
            "roots[0] AS a", "explode(slice(roots, 2, size(roots))) AS b"
        )
    if not pass_labels:
        return edges.selectExpr("a AS node", "b AS component")
    labels = pass_labels.pop()
    for previous_labels in reversed(pass_labels):
        merged = join_lookup(
            previous_labels,
            labels.selectExpr("node AS component", "component AS whole"),
            ["component"],
            "left",
        )
        labels = merged.selectExpr("node", "coalesce(whole, component) AS component")
    return labels


def _make_chunk_contractor(
    edges_per_chunk: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the ``mapInArrow`` function as a closure, so executors need numpy and pyarrow but not this package."""

    def contract_chunk(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        """Map each node to its root: the node with the lowest hash that it is connected to within the chunk."""
        endpoints = pa.concat_arrays(
            [batch[endpoint] for endpoint in "ab" for batch in chunk]
        ).dictionary_encode()
        node_indices = endpoints.indices.to_numpy()
        hashes = np.empty(len(endpoints.dictionary), dtype=np.int64)
        hashes[node_indices] = np.concatenate(
            [
                batch[f"{endpoint}_lot"].to_numpy()
                for endpoint in "ab"
                for batch in chunk
            ]
        )
        hash_order = np.argsort(hashes)
        src, dst = np.argsort(hash_order)[node_indices].reshape(2, -1)
        parent = np.arange(len(hashes))
        while (parent[src] != parent[dst]).any():
            np.minimum.at(
                parent,
                np.maximum(parent[src], parent[dst]),
                np.minimum(parent[src], parent[dst]),
            )
            while (parent != parent[parent]).any():
                parent = parent[parent]
        nodes = endpoints.dictionary.take(hash_order)
        return pa.record_batch({"node": nodes, "root": nodes.take(parent)})

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, n_edges = [], 0
        for batch in batches:
            for start in range(0, len(batch), edges_per_chunk):
                chunk.append(batch.slice(start, edges_per_chunk))
                n_edges += len(chunk[-1])
                if n_edges >= edges_per_chunk:
                    yield contract_chunk(chunk)
                    chunk, n_edges = [], 0
        if chunk:
            yield contract_chunk(chunk)

    return contract_partition
