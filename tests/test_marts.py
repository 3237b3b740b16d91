"""Tests for mart refreshes, covering each type of change on data small enough to check by hand."""

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal
from shutil import copytree

import pytest

from tallyloom.entities import CUSTOMER
from tallyloom.marts import sql
from tallyloom.marts.craftsman_report import CRAFTSMAN_MART
from tallyloom.marts.customer_report import CUSTOMER_MART
from tallyloom.marts.delta import Delta, get_changed_orders
from tallyloom.marts.load_dates import (
    INITIAL_LOAD_DATE,
    advance_load_date,
    append_load_dates,
    get_last_load_date,
    get_latest_dimension_date,
    get_latest_change_date,
)
from tallyloom.marts.mart import bootstrap
from tallyloom.marts.publish import with_last_action
from tallyloom.marts.queries import affected_customers
from tallyloom.marts.refresh import backfill, refresh, refresh_rows
from tallyloom.quality.reconciliation import compute_mart_drift
from tallyloom.schemas import CUSTOMER_REPORT, LOAD_DATES
from tallyloom.sources.star import StarSchema
from tallyloom.storage.layer import Layer
from tests.support.compare import assert_tables_equal, run_sql
from tests.support.marketplace import craftsman, customer, order, product, write_tables
from tests.support.running import values

MIDNIGHT = datetime(2024, 4, 1)
LATER = datetime(2024, 5, 2, 3)
RUN_DATE = date(2024, 6, 1)
KEY = ("customer_id", "report_period")


def write_marketplace(data_dir, changed):
    """Write the star schema tables. If `changed`, customers 2-7 each get a different change."""
    craftsman_1 = craftsman(1, MIDNIGHT)
    craftsman_2 = craftsman(2)
    toy = product(1, "10.00")
    vase = product(2, "15.05")
    customers = {n: customer(n) for n in range(1, 8)} | {5: customer(5, address=None)}
    orders = [
        order(1, craftsman_1, toy, customers[1], on="2024-01-31", days=1),
        order(
            2,
            craftsman_2,
            vase,
            customers[1],
            on="2024-01-01",
            days=4,
            status="delivery",
        ),
        order(3, craftsman_2, toy, customers[1], on="2024-02-01", status=None),
        *(
            order(10 + n, craftsman_1, toy, customers[n], on="2024-02-10")
            for n in range(2, 7)
        ),
    ]
    if changed:
        customers[2] = customer(2, LATER, address="New Place")
        customers[4], customers[5] = customer(4, LATER, birthday=None), customer(
            5, LATER
        )
        orders += [
            *(
                order(n, craftsman_2, toy, customers[3], on="2024-05-01", stamp=LATER)
                for n in (20, 21)
            ),
            order(
                22,
                craftsman_1,
                toy,
                customers[6],
                on="2024-05-01",
                stamp=datetime(2024, 5, 9),
            ),
            order(23, craftsman_1, toy, customers[7], on="2024-02-01", stamp=LATER),
        ]
    return write_tables(
        data_dir,
        d_craftsman=[craftsman_1, craftsman_2],
        d_product=[toy, vase],
        d_customer=list(customers.values()),
        f_order=orders,
    )


@pytest.fixture(scope="module")
def old_dir(tmp_path_factory):
    return write_marketplace(tmp_path_factory.mktemp("old"), changed=False)


@pytest.fixture(scope="module")
def new_dir(tmp_path_factory):
    return write_marketplace(tmp_path_factory.mktemp("new"), changed=True)


@pytest.fixture(scope="module")
def star(spark, new_dir):
    return StarSchema.read(spark, new_dir)


@pytest.fixture(scope="module")
def built(spark, old_dir, tmp_path_factory):
    marts = Layer(spark, str(tmp_path_factory.mktemp("built")))
    summary = refresh(marts, CUSTOMER_MART, StarSchema.read(spark, old_dir), RUN_DATE)
    return marts, summary


def copy_marts(marts, target_dir):
    return Layer(marts.spark, str(copytree(marts.root, target_dir / "marts")))


@pytest.fixture(scope="module")
def stopped(built, star, tmp_path_factory):
    """Simulate a refresh that was interrupted before recording its load date."""
    marts = copy_marts(built[0], tmp_path_factory.mktemp("stopped"))
    return marts, refresh_rows(marts, CUSTOMER_MART, star, RUN_DATE)


def test_initial_refresh_builds_all_customer_months(built):
    marts, summary = built
    first_customer = marts.read(CUSTOMER_REPORT).filter("customer_id = 1")
    measures = list(CUSTOMER_REPORT.columns)[6:]
    assert values(first_customer, *measures) == [
        (
            Decimal("9.00"),
            1,
            1,
            Decimal("10.00"),
            None,
            "Craftsman 2",
            0,
            0,
            0,
            0,
            0,
            "2024-02",
        ),
        (
            Decimal("22.55"),
            3,
            2,
            Decimal("12.53"),
            2.5,
            "Craftsman 2",
            0,
            0,
            1,
            1,
            1,
            "2024-01",
        ),
    ]
    rejects = values(marts.read(CUSTOMER_MART.rejects), "customer_id", "bad_columns")
    assert rejects == [(5, "customer_address")]
    assert (summary.load_date_before, summary.delta_orders, summary.delta_owners) == (
        INITIAL_LOAD_DATE,
        8,
        6,
    )
    assert values(marts.read(LOAD_DATES)) == [(1, MIDNIGHT.date())]


def test_rejected_customer_is_not_flagged_as_known(spark, built, new_dir):
    affected = affected_customers(
        spark, new_dir, MIDNIGHT.date(), mart_dir=built[0].root
    )
    is_known_by_id = dict(values(affected, "customer_id", "is_known"))
    assert is_known_by_id == {2: True, 3: True, 4: True, 5: False, 6: True, 7: False}


def test_refresh_recomputes_only_affected_customers(stopped):
    marts, summary = stopped
    assert values(marts.read(CUSTOMER_MART.changes)) == [
        (2, "2024-02", "updated"),
        (3, "2024-02", "updated"),
        (3, "2024-05", "inserted"),
        (4, "2024-02", "rejected"),
        (5, "2024-02", "inserted"),
        (6, "2024-02", "unchanged"),
        (6, "2024-05", "inserted"),
        (7, "2024-02", "inserted"),
    ]
    assert summary.rows == dict(
        inserted=4, updated=2, unchanged=1, rejected=1, removed=0
    )
    assert values(marts.read(CUSTOMER_MART.rejects), "customer_id") == [(4,)]


def test_incremental_refresh_matches_full_build(stopped, new_dir):
    expected = run_sql(new_dir, sql.CUSTOMER_REPORT).drop_columns("id")
    assert_tables_equal(
        stopped[0].read(CUSTOMER_REPORT).toArrow(), expected, ignoring=("id",)
    )


def test_refresh_preserves_ids_and_unchanged_partitions(built, stopped):
    before, after = (
        values(CUSTOMER_MART.stored_rows(m), "id", *KEY) for m, _ in (built, stopped)
    )
    assert set(before) < set(after)
    assert len({row[0] for row in after}) == len(after)
    january_paths = [
        marts.folders(CUSTOMER_REPORT, ["2024-01"]) for marts, _ in (built, stopped)
    ]
    assert len({path.split("/data/")[1] for (path,) in january_paths}) == 1


def test_changing_one_customer_writes_only_that_customers_rows(
    spark, built, old_dir, tmp_path
):
    marts = copy_marts(built[0], tmp_path)
    old_star = StarSchema.read(spark, old_dir)
    unchanged_df = old_star.dimensions[CUSTOMER].filter("customer_id <> 1")
    updated_df = spark.createDataFrame(
        [customer(1, LATER, address="New Place")], unchanged_df.schema
    )
    star = replace(
        old_star,
        dimensions=old_star.dimensions | {CUSTOMER: unchanged_df.union(updated_df)},
    )
    paths_before = [marts.folders(table) for table in CUSTOMER_MART.destinations]

    refresh(marts, CUSTOMER_MART, star, RUN_DATE)

    assert [
        marts.folders(table) for table in CUSTOMER_MART.destinations
    ] == paths_before
    assert [marts.patch_rows(table) for table in CUSTOMER_MART.destinations] == [2, 0]
    rewritten_df = marts.read(CUSTOMER_REPORT).filter("customer_address = 'New Place'")
    assert values(rewritten_df, *KEY) == [(1, "2024-01"), (1, "2024-02")]


@pytest.mark.parametrize(
    "mart", [CUSTOMER_MART, CRAFTSMAN_MART], ids=lambda mart: mart.table.name
)
def test_refresh_inserts_all_rows_into_empty_mart_with_load_date(
    spark, star, tmp_path, mart
):
    marts = Layer(spark, str(tmp_path))
    append_load_dates(marts, mart.load_dates, MIDNIGHT.date())
    refresh(marts, mart, star, RUN_DATE)
    assert set(values(with_last_action(marts, mart), "action")) == {("inserted",)}


def test_rows_are_marked_kept_unless_recomputed(stopped):
    report = with_last_action(stopped[0], CUSTOMER_MART).filter("customer_id IN (1, 6)")
    assert values(report, *KEY, "action") == [
        (1, "2024-01", "kept"),
        (1, "2024-02", "kept"),
        (6, "2024-02", "updated"),
        (6, "2024-05", "inserted"),
    ]


def test_restart_leaves_rows_unchanged_and_records_load_date(stopped, star, tmp_path):
    marts = copy_marts(stopped[0], tmp_path)
    storage_before = marts.folders(CUSTOMER_REPORT), marts.patch_rows(CUSTOMER_REPORT)
    assert get_last_load_date(marts, LOAD_DATES) == MIDNIGHT.date()

    summary = refresh(marts, CUSTOMER_MART, star, RUN_DATE)

    assert summary.rows == dict(
        inserted=0, updated=0, unchanged=7, rejected=1, removed=0
    )
    assert (
        marts.folders(CUSTOMER_REPORT),
        marts.patch_rows(CUSTOMER_REPORT),
    ) == storage_before
    assert values(marts.read(LOAD_DATES)) == [(1, MIDNIGHT.date()), (2, LATER.date())]


def test_refresh_without_changes_records_run_date(spark, built, old_dir, tmp_path):
    marts = copy_marts(built[0], tmp_path)
    summary = refresh(marts, CUSTOMER_MART, StarSchema.read(spark, old_dir), RUN_DATE)
    assert (summary.delta_orders, summary.load_date_written) == (0, RUN_DATE)
    assert not any(summary.rows.values())


def test_backfill_updates_only_requested_months_and_drift_reports_stale_ones(
    built, star, tmp_path
):
    marts = copy_marts(built[0], tmp_path)

    backfill(marts, CUSTOMER_MART, star, "2024-01", "2024-04")

    assert values(compute_mart_drift(marts, CUSTOMER_MART, star)) == [
        ("2024-01", 1, 0, 0, 0),
        ("2024-02", 7, 0, 0, 0),
        ("2024-05", 0, 0, 2, 0),
    ]
    assert values(marts.read(LOAD_DATES)) == [(1, MIDNIGHT.date())]


def test_craftsman_report_refresh_tracks_its_own_load_date(
    spark, built, old_dir, new_dir, star, tmp_path
):
    marts = copy_marts(built[0], tmp_path)
    refresh(marts, CRAFTSMAN_MART, StarSchema.read(spark, old_dir), RUN_DATE)
    refresh(marts, CRAFTSMAN_MART, star, RUN_DATE)

    report = marts.read(CRAFTSMAN_MART.table).toArrow()
    assert_tables_equal(
        report, run_sql(new_dir, sql.CRAFTSMAN_REPORT), ignoring=("id",)
    )
    assert get_last_load_date(marts, CRAFTSMAN_MART.load_dates) == LATER.date()
    assert get_last_load_date(marts, LOAD_DATES) == MIDNIGHT.date()


def test_bootstrap_preserves_populated_mart_unless_reset(built, tmp_path):
    marts = copy_marts(built[0], tmp_path)
    bootstrap(marts, CUSTOMER_MART)
    assert not CUSTOMER_MART.is_empty(marts)

    bootstrap(marts, CUSTOMER_MART, reset=True)

    marts = Layer(marts.spark, marts.root)
    assert all(map(marts.is_empty, CUSTOMER_MART.tables))
    report = marts.definition(CUSTOMER_REPORT)
    assert report.primary_key == "id"
    assert report.columns.keys() - report.required == {"median_time_order_completed"}


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_delta_is_independent_of_broadcast_limit(star, monkeypatch, broadcast_limit):
    monkeypatch.setattr("tallyloom.operators.joins.MAX_BROADCAST_KEYS", broadcast_limit)
    delta = values(get_changed_orders(star, MIDNIGHT.date()), "order_id")
    assert [order_id for (order_id,) in delta] == [12, 14, 15, 20, 21, 22, 23]


def test_advance_load_date_appends_and_preserves_history(built, star, tmp_path):
    marts = copy_marts(built[0], tmp_path)
    _, delta, _ = advance_load_date(
        marts, LOAD_DATES, replace(star, changed_only=True), RUN_DATE
    )
    assert delta == Delta(
        7, newest_order=date(2024, 5, 9), newest_dimension=LATER.date()
    )
    assert values(marts.read(LOAD_DATES)) == [
        (1, MIDNIGHT.date()),
        (2, date(2024, 5, 9)),
    ]


def test_load_date_rules_differ_for_empty_delta():
    empty_delta = Delta(0, None, None)
    last_load_date = MIDNIGHT.date()
    assert get_latest_dimension_date(empty_delta, last_load_date, RUN_DATE) == RUN_DATE
    assert (
        get_latest_change_date(empty_delta, last_load_date, RUN_DATE) == last_load_date
    )
