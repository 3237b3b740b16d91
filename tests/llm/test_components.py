"""Test connected components with blocks small enough to force multiple iterations."""

import random
from itertools import pairwise

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tallyloom.llm.components import connected_components, find_component_roots
from tests.llm.graphs import reference_connected_components
from tests.support.running import override_conf


@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29))))
def test_local_contraction_matches_reference(edges):
    src, dst = np.array(edges, int).reshape(-1, 2).T
    assert dict(
        enumerate(find_component_roots(30, src, dst))
    ) == reference_connected_components(range(30), edges)


def test_merges_chains_stars_and_random_graphs_across_blocks(spark):
    rng = random.Random(1)
    edges = [
        *pairwise(range(-100, 200)),
        *((1500, leaf) for leaf in range(1000, 2000)),
        *((rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(300)),
    ]
    edges_df = spark.createDataFrame(
        [*edges, *edges[:9], (None, 1), (9000, 9000)], "a long, b long"
    )
    small_block_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    }

    with override_conf(spark, small_block_conf):
        actual = connected_components(edges_df, links_per_block=150).collect()

    edges = [(src, dst) for src, dst in edges if src != dst]
    nodes = {node for edge in edges for node in edge}
    assert sorted(map(tuple, actual)) == sorted(
        reference_connected_components(nodes, edges).items()
    )


def test_empty_graph_returns_no_components(spark):
    assert (
        connected_components(spark.createDataFrame([], "a long, b long")).collect()
        == []
    )
