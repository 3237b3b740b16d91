"""Connected components for near-duplicate graphs, which have many small and a few huge clusters.

Each task contracts its own edges locally. Nodes seen by several tasks connect their local
components, and those connections form the much smaller graph for the next iteration.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.workers import map_batches
from tallyloom.operators.joins import join_on_id
from tallyloom.storage.scratch import materialize, materialize_observed, scratch_folder

LINKS_PER_BLOCK = 250_000


def connected_components(
    edges: DataFrame, links_per_block: int = LINKS_PER_BLOCK
) -> DataFrame:
    """Return one row per connected `node`, with the smallest reachable node as its `component`.

    `edges` has bigint columns `a` and `b`; self-loops, duplicates and edges with nulls are ignored.
    No task holds much more than `links_per_block` edges at a time, regardless of component size.
    Each iteration is materialized, so losing an executor recomputes only part of one iteration.
    """
    with scratch_folder(edges.sparkSession) as scratch:
        mappings: list[DataFrame] = []
        while True:
            edges = edges.filter(F.col("a") != F.col("b")).select("a", "b").distinct()
            edges, metrics = materialize_observed(
                edges, {"links": F.count("*")}, scratch
            )
            if not metrics["links"]:
                break
            roots = _find_local_roots(
                edges, metrics["links"], links_per_block, seed=len(mappings)
            )
            roots = materialize(roots, scratch)
            mappings.append(roots.groupBy("node").agg(F.min("root").alias("component")))
            edges = (
                join_on_id(roots, mappings[-1], "node")
                .select("root", "component")
                .toDF("a", "b")
            )
        if not mappings:
            return edges.sparkSession.createDataFrame(
                [], "node bigint, component bigint"
            ).limit(0)
        return materialize(_compose_root_mappings(mappings))


def find_component_roots(node_count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to `node_count` - 1, return the smallest node reachable via edges `a[i]`-`b[i]`."""
    roots = np.arange(node_count)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        a, b = roots[a], roots[b]
        roots_differ = a != b
        a, b = a[roots_differ], b[roots_differ]
    return roots


def contract_edges(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of the given edges and the smallest node reachable from each."""
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    return (
        nodes,
        nodes[
            find_component_roots(len(nodes), endpoints[: len(a)], endpoints[len(a) :])
        ],
    )


def _find_local_roots(
    edges: DataFrame, edge_count: int, links_per_block: int, seed: int
) -> DataFrame:
    """Partition edges by a random endpoint and contract locally; even a chain shrinks by a third."""

    def contract_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _chunk_batches(batches, links_per_block):
            nodes, roots = contract_edges(block["a"].to_numpy(), block["b"].to_numpy())
            yield pa.record_batch({"node": nodes, "root": roots})

    endpoint_hashes = [F.xxhash64(F.lit(seed), endpoint) for endpoint in ("a", "b")]
    keyed_edges = edges.withColumn("draw", F.least(*endpoint_hashes))
    keyed_edges = keyed_edges.hint(
        "rebalance", edge_count // links_per_block + 1, "draw"
    )
    sorted_edges = keyed_edges.sortWithinPartitions("draw").drop("draw")
    return map_batches(sorted_edges, contract_blocks, "node bigint, root bigint")


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += batch.num_rows
        if row_count >= chunk_size:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _compose_root_mappings(mappings: list[DataFrame]) -> DataFrame:
    """Compose the per-iteration node-to-component mappings, starting from the last and smallest."""
    composed = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        joined = join_on_id(
            mapping, composed.toDF("component", "final"), "component", "left"
        )
        composed = joined.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return composed
