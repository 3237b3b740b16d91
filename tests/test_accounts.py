"""Tests for account merging, erasure and subsequent loads. All personal data is synthetic."""

from datetime import datetime

import pyarrow.parquet as pq
from tallyloom.identity.merging import merge_accounts, with_account_counts
from tallyloom.plans.nightly import run_nightly
from tallyloom.schemas import CUSTOMER_REPORT, D_CUSTOMER, MERGED_ACCOUNTS
from tallyloom.storage.layer import Layer
from tallyloom.warehouse.repair import merge_dimension_rows
from tests.support.marketplace import craftsman, customer, order, product, write_tables
from tests.support.running import values

SELLER, TOY = craftsman(1), product(1)
# Three accounts of one person: the first two share an email, the last two a name and a birthday.
PARTIAL_ACCOUNT = customer(
    1, name="V. Secretive", address=None, email="secretive@mail.example"
)
COMPLETE_ACCOUNT = customer(
    2, name="Vera Secretive", address="Secretive Way", email="secretive@mail.example"
)
REREGISTERED_ACCOUNT = COMPLETE_ACCOUNT | {
    "customer_id": 3,
    "customer_email": "new.secretive@mail.example",
}
UNRELATED_ACCOUNT = customer(4)


def nightly_run_time(day):
    return datetime(2024, 3, day, 3)


def write_marketplace(data_dir, *source_orders):
    accounts = [
        PARTIAL_ACCOUNT,
        COMPLETE_ACCOUNT,
        REREGISTERED_ACCOUNT,
        UNRELATED_ACCOUNT,
    ]
    fact = [
        order(n, SELLER, TOY, account, on=f"2024-01-0{n}")
        for n, account in enumerate(accounts, 1)
    ]
    dimensions = {"d_craftsman": [SELLER], "d_product": [TOY], "d_customer": accounts}
    return write_tables(
        data_dir, f_order=fact, src1_orders_wide=source_orders, **dimensions
    )


def test_merged_accounts_persist_across_loads_and_are_consolidated_in_report(
    spark, tmp_path
):
    existing_order = order(3, SELLER, TOY, REREGISTERED_ACCOUNT, on="2024-01-03")
    new_order = order(9, SELLER, TOY, PARTIAL_ACCOUNT, on="2024-02-01")
    initial_dir = write_marketplace(tmp_path / "given", existing_order)
    updated_dir = write_marketplace(tmp_path / "later", existing_order, new_order)
    roots = f"{tmp_path}/warehouse", f"{tmp_path}/marts"
    marts_before = run_nightly(
        spark, initial_dir, *roots, nightly_run_time(1), initial_dir=initial_dir
    ).marts

    assert merge_accounts(Layer(spark, roots[0]), nightly_run_time(2)) == 2
    run = run_nightly(spark, updated_dir, *roots, nightly_run_time(3))

    warehouse = run.load.warehouse
    report = run.marts.read(CUSTOMER_REPORT)
    assert values(warehouse.read(D_CUSTOMER), "customer_id") == [(2,), (4,)]
    columns = ("customer_id", "report_period", "count_order", "account_count")
    assert values(with_account_counts(report, warehouse), *columns) == [
        (2, "2024-01", 3, 3),
        (2, "2024-02", 1, 3),
        (4, "2024-01", 1, 1),
    ]
    january = values(report.filter("report_period = '2024-01'"), "id", "customer_id")
    assert set(january) < set(
        values(marts_before.read(CUSTOMER_REPORT), "id", "customer_id")
    )

    chained_merge_df = spark.sql(
        "SELECT 'd_customer' AS table_name, 2L AS removed_id, 4L AS kept_id"
    )
    merge_dimension_rows(warehouse, chained_merge_df, nightly_run_time(4))
    assert values(warehouse.read(MERGED_ACCOUNTS), "removed_id", "kept_id") == [
        (1, 4),
        (3, 4),
    ]
