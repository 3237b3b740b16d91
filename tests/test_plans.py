"""Test query plan properties that only affect performance at scale."""

import re

import pytest

from tallyloom.defaults import LOAD_DATE, RUN_TIME
from tallyloom.entities import CUSTOMER, ORDER
from tallyloom.marts.craftsman_report import CRAFTSMAN_MART
from tallyloom.marts.customer_report import CUSTOMER_MART
from tallyloom.marts.delta import get_changed_orders
from tallyloom.marts.queries import customer_report_full_build
from tallyloom.marts.sql import CUSTOMER_REPORT
from tallyloom.operators.joins import broadcast_if_small, join_on_key, join_on_id
from tallyloom.operators.keys import with_surrogate_ids
from tallyloom.operators.merge import merge, find_new_keys
from tallyloom.operators.ranking import top_n_per_group
from tallyloom.sources.orders import read_source_rows
from tallyloom.sources.star import StarSchema
from tallyloom.storage.clustering import build_data_skipping_filter
from tallyloom.storage.months import repartition_by_month
from tallyloom.streaming.deduplication import deduplicate_with_digest
from tests.support.marketplace import write_tables
from tests.support.running import override_conf

# Simulate cluster scale: disable auto-broadcast and lower the AQE thresholds for skewed partitions.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.maxMetadataStringLength": "1000",
}


@pytest.fixture(autouse=True)
def large_data(spark):
    with override_conf(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def plan(capsys):
    def get_physical_plan(df):
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_physical_plan


@pytest.fixture
def star(spark, odd_dir):
    return StarSchema.read(spark, odd_dir)


@pytest.mark.parametrize("join, key", [(join_on_key, ["key"]), (join_on_id, "key")])
def test_skew_join_applies_between_aggregations_on_join_key(spark, plan, join, key):
    skewed_df = spark.range(0, 150_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id % 500) key", "hash(id) v"
    )
    lookup_df = spark.range(1000).selectExpr("id % 500 AS key").groupBy("key").count()
    totals_df = join(skewed_df, lookup_df, key, "left").groupBy("key").sum("count", "v")

    assert sum(row[1] for row in totals_df.collect()) == 300_000
    assert "skew=true" in plan(totals_df)


@pytest.mark.parametrize("broadcast_limit", [0, 10**6])
def test_delta_filters_are_pushed_down_with_or_without_broadcast(
    star, plan, monkeypatch, broadcast_limit
):
    monkeypatch.setattr("tallyloom.operators.joins.MAX_BROADCAST_KEYS", broadcast_limit)
    plan_text = plan(get_changed_orders(star, LOAD_DATE))
    filtered_tables = re.findall(
        r"(\w+)\.parquet.*PushedFilters: .*GreaterThan\(load_dttm", plan_text
    )
    assert (
        filtered_tables.count("f_order") == 1
        and plan_text.count("f_order.parquet") == 2
    )
    assert plan_text.count("LeftOuter") == len(filtered_tables) - 1 >= 2
    assert plan_text.count("BroadcastHashJoin") == (
        len(filtered_tables) - 1 if broadcast_limit else 0
    )


@pytest.mark.parametrize(
    "mart", [CUSTOMER_MART, CRAFTSMAN_MART], ids=lambda mart: mart.table.name
)
def test_report_scans_each_table_once(star, plan, mart):
    scanned_tables = re.findall(r"(\w+)\.parquet", plan(mart.rows(star)))
    assert sorted(scanned_tables) == [
        "d_craftsman",
        "d_customer",
        "d_product",
        "f_order",
    ]


def test_deduplication_preaggregates_in_jvm_before_shuffle(spark, plan):
    df = deduplicate_with_digest(
        spark.range(0, 6000, 1, 2).selectExpr("if(id % 3 = 0, -1, id) AS key")
    )
    assert "Aggregate" in plan(df).partition("Exchange")[2] and "Arrow" not in plan(df)
    assert df.select("row_digest").distinct().count() == df.count() == 4001


def test_small_batch_ids_are_pushed_down_to_scan(spark, star, plan):
    small_df, large_df = (
        spark.range(count).toDF("customer_id") for count in (20, 10_000)
    )
    assert "In(customer_id" in plan(
        star.fact.filter(build_data_skipping_filter(small_df, "customer_id"))
    )
    assert (
        star.fact.filter(build_data_skipping_filter(large_df, "customer_id")).count()
        == star.fact.count()
    )


def test_ids_are_broadcast_only_when_known_count_is_small(spark, star, plan):
    ids_df = spark.range(10).toDF("customer_id")
    small_star, large_star = (
        star.of_owners(CUSTOMER, broadcast_if_small(ids_df, count))
        for count in (10, 10**9)
    )
    assert "Exchange hashpartitioning" not in plan(small_star.fact)
    assert "Broadcast" not in plan(large_star.fact)


def test_report_runs_in_jvm_and_preaggregates_orders_before_shuffle(star, plan):
    plan_text = plan(CUSTOMER_MART.rows(star))
    for forbidden in (
        "Python",
        "SinglePartition",
        "Broadcast",
        "Cartesian",
        "product_description",
    ):
        assert forbidden not in plan_text
    lines = plan_text.splitlines()
    shuffle_indices = [
        n for n, line in enumerate(lines) if "hashpartitioning(customer_id" in line
    ]
    assert shuffle_indices
    for n in shuffle_indices:
        preaggregated = re.search("Aggregate|WindowGroupLimit .* Partial", lines[n + 1])
        assert preaggregated or "d_customer.parquet" in "".join(lines[n : n + 4])


def test_source_scans_prune_unused_columns(spark, odd_dir, plan):
    plan_text = plan(read_source_rows(spark, odd_dir, columns=CUSTOMER.key))
    for pruned_column in ("product_description", "craftsman_name", "customer_address"):
        assert pruned_column not in plan_text


def test_small_batch_merge_does_not_shuffle_fact_table(star, plan):
    batch_df = star.fact.limit(5)
    lines = plan(
        merge(star.fact, batch_df, ORDER, RUN_TIME, 0, broadcast=True)
    ).splitlines()
    join_indices = [
        n for n, line in enumerate(lines) if "Join" in line and "_route" in line
    ]
    assert join_indices and all("BroadcastHashJoin" in lines[n] for n in join_indices)


def test_find_new_keys_joins_after_source_aggregation(spark, plan):
    source_df = spark.range(1000).selectExpr("id % 10 AS key").groupBy("key").count()
    with override_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        plan_text = plan(find_new_keys(source_df, spark.range(5).toDF("key"), ["key"]))
    assert plan_text.index("Join") < plan_text.index("Aggregate")


def test_skewed_month_is_written_by_multiple_tasks(spark, tmp_path):
    period_expr = "if(id % 4 = 0, '2024-0' || (id % 7 + 1), '2024-12') AS report_period"
    df = spark.range(0, 80_000, 1, 8).selectExpr("id", period_expr)
    repartition_by_month(df, CUSTOMER_MART.table).write.parquet(f"{tmp_path}/rows")
    rows_per_file_df = (
        spark.read.parquet(f"{tmp_path}/rows").groupBy("_metadata.file_name").count()
    )
    assert max(row_count for _, row_count in rows_per_file_df.collect()) < 20_000


def test_surrogate_ids_avoid_single_partition_shuffle(spark, plan):
    assert "SinglePartition" not in plan(
        with_surrogate_ids(spark.range(10), "new_id", ["id"], 0)
    )


def test_top_n_applies_partial_limit_before_shuffle(spark, plan):
    df = spark.range(10).selectExpr("id", "id % 2 AS parity")
    top_df = top_n_per_group(df, ["parity"], ["id"], 3)
    assert re.search("WindowGroupLimit .* Partial", plan(top_df))
