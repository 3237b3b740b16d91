"""Connected components, implemented as joins and aggregations over an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import stack_rows
from tallyloom.operators.joins import join_on_key
from tallyloom.operators.ranking import max_per_group
from tallyloom.storage.scratch import materialize, materialize_observed, scratch_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` label of each `node` that has an edge to another node.

    `edges` has columns `a` and `b` of any orderable type. Each iteration merges every node into the
    node with the greatest hash among itself and its neighbours. This contracts the graph by a
    constant factor regardless of node numbering, so a chain of n nodes takes about log n
    progressively cheaper iterations
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).

    Each iteration is materialized to truncate lineage, so executor loss recomputes only one.
    """
    with scratch_folder(edges.sparkSession) as scratch_dir:
        merges: list[DataFrame] = []
        while True:
            edges, observed = materialize_observed(
                _symmetrise_edges(edges), {"edges": F.count("*")}, scratch_dir
            )
            if merges and not observed["edges"]:
                return materialize(_compose_merges(merges))
            merges.append(_select_merge_targets(edges, seed=len(merges)))
            edges = _contract_edges(edges, merges[-1])


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    both_directions = stack_rows(("a", "b"), [("a", "b"), ("b", "a")])
    return edges.filter(F.col("a") != F.col("b")).select(both_directions).distinct()


def _select_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    hashed = edges.withColumn("hash", F.xxhash64(F.lit(seed), "b"))
    is_local_max = F.xxhash64(F.lit(seed), "a") > F.col("hash")
    return max_per_group(hashed, ["a"], ["hash", "b"]).select(
        F.col("a").alias("node"),
        F.when(is_local_max, F.col("a")).otherwise(F.col("b")).alias("component"),
    )


def _contract_edges(edges: DataFrame, merge_targets: DataFrame) -> DataFrame:
    """Keep one direction of each edge and replace its endpoints with their merge targets."""
    edges = edges.filter(F.col("a") < F.col("b"))
    for endpoint in ("a", "b"):
        joined = join_on_key(
            edges, merge_targets.withColumnRenamed("node", endpoint), [endpoint]
        )
        edges = joined.drop(endpoint).withColumnRenamed("component", endpoint)
    return edges


def _compose_merges(merges: list[DataFrame]) -> DataFrame:
    """Compose the merge mappings into final components, starting from the last and smallest."""
    components = merges[-1]
    for mapping in reversed(merges[:-1]):
        joined = join_on_key(
            mapping, components.toDF("component", "final"), ["component"], "left"
        )
        components = joined.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return components
