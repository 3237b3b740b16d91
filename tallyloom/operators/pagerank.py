"""PageRank on a bipartite graph, implemented as joins and aggregations over an edge table."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.sizing import estimate_num_partitions
from tallyloom.storage.scratch import materialize, materialize_observed, scratch_folder

MAX_ITERATIONS = 200


def compute_pagerank(edges: DataFrame, damping: float, tolerance: float) -> DataFrame:
    """Return each `node` with its `degree` and PageRank `score`, normalised to a mean of 1.

    `edges` holds distinct pairs of bigint `node` and `via`. With probability `damping`, the random
    walk moves from a node to one of its vias and on to one of that via's nodes; otherwise it
    teleports to any node. Weights propagate in two hops, which avoids a self-join on `via`.

    The scores solve (I - damping * W) x = 1 - damping. W is symmetric once nodes are weighted by
    1 / degree, so the conjugate gradient method applies and converges much faster than power
    iteration. When no residual exceeds `tolerance * (1 - damping)`, each score's relative error is
    at most `tolerance`. Each iteration is materialized, so executor loss recomputes only one.

    Edges are cached partitioned by node and by via, so an iteration shuffles only weights. Edges
    are distinct, so the degree of a via is bounded by the number of nodes, and vice versa.
    """
    exceeds_tolerance = F.abs("residual") > tolerance * (1 - damping)
    metrics = _inner_products()
    with scratch_folder(edges.sparkSession) as scratch_dir, ExitStack() as stack:
        edges = materialize(edges, scratch_dir)
        num_partitions = estimate_num_partitions(edges.count())
        edges_by_node = stack.enter_context(
            _cache_partitioned_links(edges, "node", num_partitions)
        )
        edges_by_via = stack.enter_context(
            _cache_partitioned_links(edges, "via", num_partitions)
        )
        degrees = edges_by_node.groupBy("node").agg(F.count("*").alias("degree"))
        state = degrees.withColumns(
            {
                "score": F.lit(0.0),
                "residual": F.lit(1.0 - damping),
                "direction": F.lit(1.0),
            }
        )
        for iteration in range(MAX_ITERATIONS):
            state = _with_matrix_vector_product(
                state, edges_by_node, edges_by_via, num_partitions, damping
            )
            state, inner_products = materialize_observed(state, metrics, scratch_dir)
            # The first step sets every score to 1, giving each connected component the right total.
            alpha, beta = (
                _compute_step_sizes(inner_products) if iteration else (1.0, 0.0)
            )
            state = _update_solver_state(state, alpha, beta)
            if state.filter(exceeds_tolerance).isEmpty():
                return materialize(state.select("node", "degree", "score"))
    raise ArithmeticError(f"scores did not reach a tolerance of {tolerance}")


@contextmanager
def _cache_partitioned_links(
    edges: DataFrame, key: str, num_partitions: int
) -> Iterator[DataFrame]:
    """Cache the edges, partitioned and sorted for a join on `key`, and unpersist them on exit."""
    cached_edges = (
        edges.repartition(num_partitions, key).sortWithinPartitions(key).persist()
    )
    try:
        # The planner only knows how a cache is partitioned once it is populated.
        cached_edges.count()
        yield cached_edges
    finally:
        cached_edges.unpersist()


def _with_matrix_vector_product(
    state: DataFrame,
    edges_by_node: DataFrame,
    edges_by_via: DataFrame,
    num_partitions: int,
    damping: float,
) -> DataFrame:
    """Add `effect`, the product of (I - damping * W) and the search `direction`."""
    contributions = state.select(
        "node", (F.col("direction") / F.col("degree")).alias("share")
    )
    via_weights = (
        edges_by_node.join(contributions, "node")
        .groupBy("via")
        .agg(F.avg("share").alias("share"))
    )
    via_weights = via_weights.repartition(num_partitions, "via")
    node_inflows = (
        edges_by_via.join(via_weights, "via")
        .groupBy("node")
        .agg(F.sum("share").alias("inflow"))
    )
    product = F.col("direction") - F.col("inflow") * damping
    return state.join(node_inflows, "node").withColumn("effect", product).drop("inflow")


def _inner_products() -> dict[str, Column]:
    operands = {
        "residuals": ("residual", "residual"),
        "curvature": ("direction", "effect"),
        "overlap": ("residual", "effect"),
        "effects": ("effect", "effect"),
    }
    return {
        name: F.sum(F.col(a) * F.col(b) / F.col("degree"))
        for name, (a, b) in operands.items()
    }


def _compute_step_sizes(inner_products: dict[str, float]) -> tuple[float, float]:
    """Return the conjugate gradient step size (alpha) and direction update coefficient (beta)."""
    alpha = inner_products["residuals"] / inner_products["curvature"]
    next_squared_norm = (
        inner_products["residuals"]
        - 2 * alpha * inner_products["overlap"]
        + alpha * alpha * inner_products["effects"]
    )
    return alpha, max(next_squared_norm, 0.0) / inner_products["residuals"]


def _update_solver_state(state: DataFrame, alpha: float, beta: float) -> DataFrame:
    direction = F.col("direction")
    residual = F.col("residual") - F.col("effect") * alpha
    return state.select(
        "node",
        "degree",
        (F.col("score") + direction * alpha).alias("score"),
        residual.alias("residual"),
        (residual + direction * beta).alias("direction"),
    )
