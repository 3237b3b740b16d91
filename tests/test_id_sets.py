"""Tests that id sets select the same rows using a broadcast list, a bitmap or a shuffle join."""

import pytest

from tallyloom.operators.id_sets import (
    with_membership_flag,
    build_id_set,
    filter_by_ids,
    exclude_ids,
)
from tests.support.running import values

INCLUDED_IDS = [-(2**63), -513, -512, -1, *range(0, 1100, 3), 2**63 - 1]
EXCLUDED_IDS = [-(2**63) + 1, -514, -2, *range(1, 1100, 3), 2**40, 2**63 - 2]


@pytest.fixture(
    autouse=True, params=[10_000, 100, 0], ids=["list", "bitmap", "shuffle"]
)
def broadcast_limit(request, monkeypatch):
    monkeypatch.setattr("tallyloom.operators.joins.MAX_BROADCAST_KEYS", request.param)


def test_filters_handle_duplicate_extreme_and_null_ids(spark):
    def create_id_df(id_values):
        return spark.createDataFrame([(value,) for value in id_values], "id bigint")

    df = create_id_df([None, *INCLUDED_IDS, *EXCLUDED_IDS])
    ids = build_id_set(create_id_df([None, *INCLUDED_IDS, *INCLUDED_IDS]), "id", 1000)

    assert values(filter_by_ids(df, ids, "id")) == [(value,) for value in INCLUDED_IDS]
    assert values(exclude_ids(df, ids, "id")) == [
        (value,) for value in (None, *EXCLUDED_IDS)
    ]


def test_membership_matches_on_all_id_set_columns(spark):
    df = spark.range(600).selectExpr("id div 2 AS id", "id % 2 AS month")
    ids = build_id_set(df.filter("id % 3 = month"), "id", 200)
    assert values(with_membership_flag(df, ids, "id", "listed")) == values(
        df, "*", "id % 3 = month"
    )
