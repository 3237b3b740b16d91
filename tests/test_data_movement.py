"""Tests for shuffle and write behaviour with automatic broadcast joins disabled."""

import re

import pyarrow.parquet as pq
import pyspark.sql.functions as F
import pytest

from tallyloom.defaults import LOAD_DATE, RUN_TIME
from tallyloom.entities import CUSTOMER, ORDER
from tallyloom.identity.erasure import erase_customers
from tallyloom.marts.craftsman_report import CRAFTSMAN_MART
from tallyloom.marts.customer_report import CUSTOMER_MART
from tallyloom.marts.delta import find_affected_entities
from tallyloom.marts.measures import aggregate_order_totals
from tallyloom.marts.publish import (
    recompute_entities,
    with_last_action,
    write_full_mart,
)
from tallyloom.marts.queries import customer_report_full_build, order_detail_export
from tallyloom.marts.refresh import backfill
from tallyloom.marts.sql import CUSTOMER_REPORT
from tallyloom.operators.joins import join_on_key, union_all
from tallyloom.operators.merge import merge_by_range
from tallyloom.operators.pagerank import compute_pagerank
from tallyloom.schemas import ORDER_DETAIL
from tallyloom.sources.orders import SOURCE1, read_source_rows
from tallyloom.sources.star import StarSchema
from tallyloom.storage import writer
from tallyloom.storage.layer import Layer
from tallyloom.storage.scratch import materialize, materialize_observed
from tallyloom.streaming.jobs import start_stream
from tallyloom.streaming.sink import Sink
from tallyloom.warehouse.exclusions import exclude_erased_customers
from tests.support.compare import assert_tables_equal, run_sql
from tests.support.marketplace import (
    craftsman,
    customer,
    write_stream_file,
    order,
    product,
    write_tables,
)
from tests.support.running import override_conf, values

SELLER = craftsman(1)
TOY = product(1)
ANNA = customer(1)
BORIS = customer(2)
ORDERS = [order(1, SELLER, TOY, ANNA), order(2, SELLER, TOY, BORIS, on="2023-05-01")]


@pytest.fixture(autouse=True)
def no_broadcast(spark):
    with override_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="module")
def given(tmp_path_factory):
    dimensions = {
        "d_craftsman": [SELLER],
        "d_product": [TOY],
        "d_customer": [ANNA, BORIS],
    }
    data_dir = tmp_path_factory.mktemp("given")
    return write_tables(data_dir, f_order=ORDERS, src1_orders_wide=ORDERS, **dimensions)


@pytest.fixture
def shuffles(capsys):
    """Return a function that extracts the plan text (columns and keys) of each shuffle."""

    def find_exchanges(df):
        df.explain("formatted")
        return re.findall(
            r"\) Exchange\n(Input.*\nArguments.*)", capsys.readouterr().out
        )

    return find_exchanges


@pytest.fixture
def written(monkeypatch):
    """Capture the last DataFrame written to each table, keyed by table name."""
    last_writes = {}

    def record_write(df, tables, *args):
        last_writes[tables[0].name] = df
        return writer.write_tables(df, tables, *args)

    monkeypatch.setattr("tallyloom.storage.layer.write_tables", record_write)
    return last_writes


def test_erasure_does_not_shuffle_report_or_sources(
    spark, given, tmp_path, shuffles, written
):
    warehouse = Layer(spark, f"{tmp_path}/dwh", given)
    marts = Layer(spark, f"{tmp_path}/marts")
    write_full_mart(marts, CUSTOMER_MART, StarSchema.of(warehouse))
    source_df = read_source_rows(spark, given, [SOURCE1])

    erase_customers(warehouse, source_df.filter("customer_id = 2"), RUN_TIME, marts)

    filtered_df = exclude_erased_customers(source_df, warehouse)
    assert not shuffles(written["customer_report"]) and not shuffles(filtered_df)
    assert values(filtered_df, "customer_id") == [(1,)]
    names = values(marts.read(CUSTOMER_MART.table), "customer_name")
    assert names == [("Customer 1",), ("erased",)]


def test_refresh_compares_rows_without_shuffling_them(
    spark, given, tmp_path, shuffles, written
):
    marts = Layer(spark, str(tmp_path))
    star = StarSchema.read(spark, given)
    write_full_mart(marts, CUSTOMER_MART, star)
    updated_star = star.with_fact(
        star.fact.withColumn("order_status", F.lit("created"))
    )
    duplicate_ids_df = spark.createDataFrame([(1,), (1,)], "customer_id bigint")

    actions = recompute_entities(marts, CUSTOMER_MART, updated_star, duplicate_ids_df)

    assert actions["updated"] == sum(actions.values()) == 1
    exchanges = "".join(shuffles(written["customer_report_changes"]))
    assert exchanges and not re.search("customer_expenses|new#|old#", exchanges)


def test_totals_by_craftsman_populate_only_order_count(spark, given):
    totals = aggregate_order_totals(
        StarSchema.read(spark, given), CUSTOMER, {}, ["craftsman_id"]
    )
    craftsman_totals = values(
        totals.filter("NOT by_duration"), "count_order", "turnover", "id"
    )
    assert craftsman_totals == [(1, None, None)] * 2
    assert dict(totals.dtypes)["newest_order"] == "date"


def test_customer_attributes_are_joined_after_last_order_shuffle(
    spark, given, shuffles
):
    order_exchanges = [
        text
        for text in shuffles(StarSchema.read(spark, given).orders())
        if "order_id" in text
    ]
    assert len(order_exchanges) == 3 and "customer_address" not in "".join(
        order_exchanges
    )


def test_wide_orders_spread_skewed_customer_across_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tallyloom.operators.sizing.ROWS_PER_TASK", 100)
    orders = [order(n, SELLER, TOY, ANNA if n % 50 else BORIS) for n in range(1500)]
    dimensions = {"d_craftsman": [SELLER], "d_product": [TOY], "d_customer": [ANNA]}
    star = StarSchema.read(spark, write_tables(tmp_path, f_order=orders, **dimensions))
    for how in ("inner", "left"):
        expected_df, wide_df = star.orders(how=how), star.wide_orders(how)
        assert values(wide_df, *expected_df.columns) == values(expected_df)
    assert (
        max(
            size
            for _, size in wide_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 500
    )


def test_customer_report_write_does_not_shuffle_output_rows(
    spark, given, tmp_path, shuffles, written
):
    marts = Layer(spark, str(tmp_path))
    write_full_mart(marts, CUSTOMER_MART, StarSchema.read(spark, given))
    exchanges = "".join(shuffles(written["customer_report"]))
    assert exchanges and "customer_expenses" not in exchanges
    assert values(marts.read(CUSTOMER_MART.table, ["2023-05"]), "customer_id") == [(2,)]


def test_tables_and_intermediate_results_are_stored_with_zstd(spark, given, tmp_path):
    warehouse = Layer(spark, str(tmp_path), given)
    for table in (CUSTOMER.table, ORDER.table):
        warehouse.overwrite(table, materialize(warehouse.read(table), str(tmp_path)))
    files = map(pq.read_metadata, tmp_path.rglob("part-*.parquet"))
    assert {
        file.row_group(0).column(0).compression for file in files if file.num_rows
    } == {"ZSTD"}


def test_join_on_key_shuffles_no_extra_columns(spark, shuffles):
    joined_df = join_on_key(spark.range(10), spark.range(8, 20), ["id"])
    assert [text.partition(":")[0] for text in shuffles(joined_df)] == ["Input [1]"] * 2
    assert values(joined_df) == [(8,), (9,)]


def test_export_does_not_shuffle_output_rows(spark, given, tmp_path, shuffles, written):
    for _ in range(2):
        assert order_detail_export(spark, given, str(tmp_path)).count() == 2
    exchanges = "".join(shuffles(written["order_detail"]))
    assert exchanges and "report_period" not in exchanges
    assert values(
        Layer(spark, str(tmp_path)).read(ORDER_DETAIL, ["2023-05"]), "order_id"
    ) == [(2,)]


def test_craftsman_report_shuffles_totals_twice(spark, given, shuffles):
    report = CRAFTSMAN_MART.rows(StarSchema.read(spark, given))
    assert sum("order_month" in text for text in shuffles(report)) == 2
    assert values(report, "count_order", "count_customer") == [(1, 1), (1, 1)]


@pytest.mark.parametrize("copies, tasks", [(100_000, 2), (1_000_000, 11)])
def test_craftsman_report_partition_count_scales_with_input(
    spark, given, shuffles, copies, tasks
):
    star = StarSchema.read(spark, given)
    report = CRAFTSMAN_MART.rows(
        star.with_fact(star.fact.crossJoin(spark.range(copies)).drop("id"))
    )
    totals_exchanges = [text for text in shuffles(report) if "order_month" in text]
    assert totals_exchanges and all(
        f", {tasks}), REPARTITION_BY_NUM" in text for text in totals_exchanges
    )


def test_pagerank_iteration_does_not_shuffle_edges(spark, shuffles, monkeypatch):
    exchanges = []

    def record_exchanges(state, *args):
        exchanges.extend(
            text for text in shuffles(state) if "ENSURE_REQUIREMENTS" in text
        )
        return materialize_observed(state, *args)

    monkeypatch.setattr(
        "tallyloom.operators.pagerank.materialize_observed", record_exchanges
    )
    monkeypatch.setattr("tallyloom.operators.sizing.ROWS_PER_TASK", 2)
    edges = spark.createDataFrame([(1, 7), (2, 7), (2, 8)], "node bigint, via bigint")
    scores = values(compute_pagerank(edges, damping=0.85, tolerance=1e-6), "score")
    assert sum(score for (score,) in scores) == pytest.approx(2)
    assert exchanges and not any(
        "node#" in text and "via#" in text for text in exchanges
    )


def test_customer_report_shuffles_measures_once(spark, given, shuffles):
    report = CUSTOMER_MART.rows(StarSchema.read(spark, given))
    measure_exchanges = [
        text for text in shuffles(report) if re.search("order_month|buf#", text)
    ]
    assert len(measure_exchanges) == 1
    assert values(report, "count_order", "top_master") == [(1, "Craftsman 1")] * 2


@pytest.mark.parametrize("rows_per_list, named", [(1000, 10), (50, 10), (50, 0)])
def test_skew_handling_does_not_change_report(
    spark, tmp_path, monkeypatch, rows_per_list, named
):
    monkeypatch.setattr("tallyloom.operators.sizing.ROWS_PER_LIST", rows_per_list)
    monkeypatch.setattr("tallyloom.operators.sizing.MAX_BUSY_IDS", named)
    sellers = [craftsman(0, name=None), SELLER, craftsman(2)]
    products = [TOY, product(2, None)]
    buyers = [BORIS, *[ANNA] * 10]
    orders = [
        order(
            n,
            sellers[n % 3],
            products[n % 2],
            buyers[n % 11],
            on=f"2024-0{n % 5 + 1}-01",
            days=n,
        )
        for n in range(300)
    ]
    dimensions = {
        "d_craftsman": sellers,
        "d_product": products,
        "d_customer": [ANNA, BORIS],
    }
    data_dir = write_tables(tmp_path, f_order=orders, **dimensions)
    report = customer_report_full_build(spark, data_dir)
    assert_tables_equal(report.toArrow(), run_sql(data_dir, CUSTOMER_REPORT))


def test_reading_large_patches_does_not_shuffle_rows(
    spark, tmp_path, shuffles, monkeypatch
):
    monkeypatch.setattr("tallyloom.operators.joins.MAX_BROADCAST_KEYS", 10)
    data_dir = write_tables(tmp_path / "given", d_customer=[*map(customer, range(60))])
    warehouse = Layer(spark, f"{tmp_path}/dwh", data_dir)
    table = CUSTOMER.table
    base_df = warehouse.read(table)
    warehouse.overwrite(table, base_df.withColumn("customer_address", F.lit("first")))
    for address, start in (("second", 20), ("third", 40)):
        updates_df = base_df.filter(f"customer_id >= {start}").withColumn(
            "customer_address", F.lit(address)
        )
        warehouse.patch(table, updates_df, deleted=F.col("customer_id") == 59)

    current_df = warehouse.read(table)

    assert "customer_address" not in "".join(shuffles(current_df))
    expected = [(n, ("first", "second", "third")[n // 20]) for n in range(59)]
    assert values(current_df, "customer_id", "customer_address") == expected


def test_existing_and_inserted_rows_share_one_shuffle(spark, given, capsys):
    fact_df = StarSchema.read(spark, given).fact
    incoming_df = fact_df.withColumn("customer_id", F.lit(1).cast("bigint"))
    parts = merge_by_range(
        fact_df, incoming_df, ORDER, RUN_TIME, 2, False, "order_created_date"
    )
    merged_df = union_all(parts)

    assert sorted(row["action"] for row in merged_df.collect()) == [
        "inserted",
        "kept",
        "unchanged",
    ]
    merged_df.explain()
    executed_plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert executed_plan.count("- Exchange rangepartitioning") == 1


def test_streaming_upsert_does_not_reshuffle_large_batch(
    spark, given, tmp_path, shuffles, written, monkeypatch
):
    monkeypatch.setattr("tallyloom.operators.joins.MAX_BROADCAST_KEYS", 0)
    sink = Sink(spark, f"{tmp_path}/dwh", initial=given)
    for status, buyers in (("delivery", [ANNA]), ("created", [ANNA, BORIS])):
        batch = [order(7, SELLER, TOY, buyer, status=status) for buyer in buyers]
        write_stream_file(tmp_path / "inbox", SOURCE1.orders, batch)
        start_stream("order_upsert", f"{tmp_path}/inbox", sink).awaitTermination()

    exchanges = "".join(shuffles(written["f_order"]))
    assert exchanges and "xxhash64(product_id" not in exchanges
    stored = values(
        sink.layer().read(ORDER.table), "least(order_id, 3)", "order_status"
    )
    assert stored == [(1, "delivery"), (2, "done"), (3, "created")]


@pytest.fixture
def crowd(spark, tmp_path, monkeypatch):
    """Build 60 customers with one order each. Half are new, which exceeds the broadcast limit."""
    monkeypatch.setattr("tallyloom.operators.joins.MAX_BROADCAST_KEYS", 10)
    buyers = [customer(n, RUN_TIME) if n % 2 else customer(n) for n in range(60)]
    orders = [order(n, SELLER, TOY, buyer) for n, buyer in enumerate(buyers)]
    dimensions = {"d_craftsman": [SELLER], "d_product": [TOY], "d_customer": buyers}
    return StarSchema.read(
        spark, write_tables(tmp_path / "crowd", f_order=orders, **dimensions)
    )


def test_filtering_by_many_affected_customers_does_not_shuffle_orders(
    crowd, tmp_path, shuffles
):
    affected = find_affected_entities(crowd, LOAD_DATE, CUSTOMER, str(tmp_path))
    affected_orders = crowd.of_owners(CUSTOMER, affected.ids).fact
    assert "order_id" not in "".join(shuffles(affected_orders))
    assert values(affected_orders, "order_id") == [(n,) for n in range(1, 60, 2)]


def test_with_last_action_does_not_shuffle_report_rows(
    spark, crowd, tmp_path, shuffles
):
    marts = Layer(spark, f"{tmp_path}/marts")
    write_full_mart(
        marts, CUSTOMER_MART, crowd.with_fact(crowd.fact.filter("customer_id < 40"))
    )
    recompute_entities(
        marts, CUSTOMER_MART, crowd, spark.range(20, 60).toDF("customer_id")
    )
    marts.fold_patches(CUSTOMER_MART.table)

    report = with_last_action(marts, CUSTOMER_MART)

    assert "customer_expenses" not in "".join(shuffles(report))
    expected = [(n, ("kept", "updated", "inserted")[n // 20]) for n in range(60)]
    assert values(report, "customer_id", "action") == expected


def test_months_outside_backfill_range_are_marked_kept(spark, given, tmp_path):
    marts = Layer(spark, str(tmp_path))
    star = StarSchema.read(spark, given)
    star = star.with_fact(star.fact.withColumn("customer_id", F.lit(1).cast("bigint")))
    marts.create_if_missing(*CUSTOMER_MART.tables)
    write_full_mart(marts, CUSTOMER_MART, star)
    assert values(with_last_action(marts, CUSTOMER_MART), "action") == [("kept",)] * 2

    backfill(marts, CUSTOMER_MART, star, "2024-01", "2024-01")

    actions = values(with_last_action(marts, CUSTOMER_MART), "report_period", "action")
    assert actions == [("2023-05", "kept"), ("2024-01", "updated")]
