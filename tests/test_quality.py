"""Test data quality checks on source and warehouse datasets small enough to verify by hand."""

from datetime import date

from tallyloom.quality import queries
from tests.support.marketplace import craftsman, customer, order, product, write_tables
from tests.support.running import values

SELLER = craftsman(1)
TOY = product(1, "2.50")
ANNA = customer(1)


def make_order(order_id, buyer=ANNA, **overrides):
    return order(order_id, SELLER, TOY, buyer, **overrides)


def test_unmatched_order_is_counted_once_despite_join_fanout(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        src3_orders=[make_order(1), make_order(2, customer(9))],
        src3_craftsmen=[SELLER, SELLER, craftsman(1, address="Old Place")],
        src3_customers=[ANNA],
    )
    assert values(queries.source_row_accounting(spark, data_dir)) == [
        ("external", 0, 0, 0, 0, 0, 0),
        ("source1", 0, 0, 0, 0, 0, 0),
        ("source2", 0, 0, 0, 0, 0, 0),
        ("source3", 2, 1, 3, 2, 0, 1),
    ]


def test_stalled_source_is_flagged_through_latest_date_of_any_source(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        src1_orders_wide=[make_order(n, on="2024-02-28") for n in range(4)],
        src3_orders=[make_order(9, on="2024-03-01")],
    )
    assert values(queries.source_daily_volume(spark, data_dir)) == [
        ("source1", date(2024, 2, 28), 4, None, False),
        ("source1", date(2024, 2, 29), 0, 4.0, True),
        ("source1", date(2024, 3, 1), 0, 2.0, True),
        ("source3", date(2024, 3, 1), 1, None, False),
    ]


def test_empty_warehouse_passes_all_constraints(spark, tmp_path):
    audit_df = queries.warehouse_constraint_audit(spark, write_tables(tmp_path))
    assert (
        values(audit_df, "row_count", "violating_rows", "passed") == [(0, 0, True)] * 19
    )
