"""Test the DataFrame operators against brute-force reference results."""

import random
from datetime import datetime
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from tallyloom.entities import CUSTOMER
from tallyloom.operators.components import connected_components
from tallyloom.operators.constraints import ConstraintViolation, require_unique
from tallyloom.operators.keys import with_surrogate_ids
from tallyloom.operators.merge import merge
from tallyloom.operators.pagerank import compute_pagerank
from tallyloom.operators.percentiles import percentile, with_cumulative_positions
from tallyloom.operators.sequences import with_sequence_columns
from tests.support.marketplace import as_arrow, customer
from tests.support.running import override_conf, values

NOW = datetime(2025, 1, 1, 3)


def make_df(spark, rows, *columns):
    return spark.createDataFrame(pa.table(dict(zip(columns, zip(*rows)))))


@pytest.mark.parametrize("broadcast", [False, True])
@pytest.mark.parametrize("changed_only", [False, True])
def test_merge_upserts_and_preserves_unmatched_target_rows(
    spark, changed_only, broadcast
):
    null_key_row = customer(4, email=None)
    duplicate_row = customer(2) | {"customer_id": 5}
    target = [customer(1), customer(2), customer(3), null_key_row, duplicate_row]
    source = [customer(1), customer(2, address=None), customer(9)]
    target, source = (
        spark.createDataFrame(as_arrow(CUSTOMER.table, rows))
        for rows in (target, source)
    )

    merged_df = merge(target, source, CUSTOMER, NOW, 100, changed_only, broadcast)

    has_new_timestamp = "year(load_dttm) = 2025"
    assert values(
        merged_df,
        "least(customer_id, 101)",
        "action",
        "customer_address",
        has_new_timestamp,
    ) == [
        (1, "unchanged", "1 Test Lane", not changed_only),
        (2, "updated", None, True),
        (3, "kept", "3 Test Lane", False),
        (4, "kept", "4 Test Lane", False),
        (5, "updated", None, True),
        (101, "inserted", "9 Test Lane", True),
    ]


def test_surrogate_ids_are_unique_and_independent_of_partitioning(spark):
    def assign_ids(num_partitions):
        keys_df = spark.range(0, 40_000, 1, num_partitions).toDF("key")
        return values(with_surrogate_ids(keys_df, "id", ["key"], last_id=500))

    ids = assign_ids(1)
    assert ids == assign_ids(7)
    assert len({surrogate_id for _, surrogate_id in ids}) == 40_000
    assert min(surrogate_id for _, surrogate_id in ids) > 500


def test_sequence_columns_are_correct_across_range_partitions(spark):
    rng = random.Random(1)
    rows = [("hot", n) for n in rng.sample(range(-500, 500), 300)]
    rows += [(f"{rng.choice('az')}{n % 40}", n) for n in range(150)]
    expected = []
    for group, members in groupby(sorted(rows), key=lambda row: row[0]):
        padded = [None, *(n for _, n in members), None]
        expected += [
            (group, padded[i], i, padded[i - 1], padded[i + 1])
            for i in range(1, len(padded) - 1)
        ]

    with override_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result_df = with_sequence_columns(
            make_df(spark, rows, "name", "n"), ["name"], ["n"]
        )
        assert len(result_df.inputFiles()) == 8
        assert (
            values(result_df, "name", "n", "place", "previous.n", "following.n")
            == expected
        )


def test_histogram_percentiles_match_raw_value_percentiles(spark):
    rng = random.Random(2)
    rows = [
        (g, rng.randint(-5, 30), rng.randint(1, 9))
        for g in range(30)
        for _ in range(g + 1)
    ]
    histogram_df = make_df(
        spark, [*rows, (0, None, 50), (99, None, 3)], "g", "days", "n"
    )
    percents = (0, 1, 50, 90, 99, 100)
    aggregates = [percentile("days", p, "double").alias(f"p{p}") for p in percents]

    actual = values(
        with_cumulative_positions(histogram_df, ["g"], "days", "n")
        .groupBy("g")
        .agg(*aggregates)
    )

    assert actual.pop() == (99, *[None] * len(percents))
    for group, *results in actual:
        days = [value for g, value, n in rows if g == group for _ in range(n)]
        assert results == pytest.approx(np.percentile(days, percents))


def test_require_unique_rejects_duplicates_but_ignores_nulls(spark):
    require_unique(make_df(spark, [(1,), (None,), (None,)], "id"), ["id"], "things")
    with pytest.raises(ConstraintViolation, match="things"):
        require_unique(make_df(spark, [(1,), (1,)], "id"), ["id"], "things")


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain, star = range(120), range(1000, 1400)
    edges = [*zip(chain, chain[1:]), *((1200, leaf) for leaf in star)]
    edges += [(7, 6), (-1, -2), (5000, 5000)]

    actual = values(
        connected_components(make_df(spark, edges, "a", "b")), "component", "node"
    )

    components = [
        [node for _, node in rows]
        for _, rows in groupby(actual, key=lambda row: row[0])
    ]
    assert sorted(components) == [[-2, -1], list(chain), list(star)]


def test_pagerank_matches_closed_form_solution(spark):
    rng = random.Random(3)
    edges = {(rng.randrange(12), rng.randrange(25)) for _ in range(90)}
    # Add a hub `via` vertex linked to nearly every node, and a node disconnected from the rest.
    edges |= {(node, 25) for node in range(12)} | {(12, 26)}
    adjacency = np.zeros((13, 27))
    adjacency[tuple(zip(*edges))] = 1
    adjacency = adjacency[:, adjacency.any(axis=0)]
    transition = (adjacency / adjacency.sum(axis=0)) @ (
        adjacency.T / adjacency.sum(axis=1)
    )
    expected = np.linalg.solve(np.eye(13) - 0.85 * transition, np.full(13, 0.15))

    scores = values(
        compute_pagerank(
            make_df(spark, edges, "node", "via"), damping=0.85, tolerance=1e-6
        )
    )

    assert [degree for _, degree, _ in scores] == list(adjacency.sum(axis=1))
    assert [score for *_, score in scores] == pytest.approx(expected, rel=1e-6)
