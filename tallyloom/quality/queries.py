"""Entry points that run data quality checks on a directory of source and warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyloom.entities import DIMENSION_KEY_COLUMNS, DIMENSIONS
from tallyloom.marts.customer_report import CUSTOMER_MART
from tallyloom.marts.mart import is_valid_row
from tallyloom.quality.audit import (
    audit_constraints,
    find_orphan_orders,
    find_duplicate_orders,
)
from tallyloom.quality.orders import (
    compute_arrival_lags,
    find_state_anomalies,
    count_status_transitions,
)
from tallyloom.quality.profile import find_frequent_keys, profile_tables
from tallyloom.quality.reconciliation import reconcile_report, reconcile_sources
from tallyloom.quality.source_keys import (
    find_key_conflicts,
    find_order_collisions,
    compute_source_overlap,
)
from tallyloom.quality.source_rows import (
    compute_daily_volume,
    compute_row_accounting,
    find_unmatched_orders,
)
from tallyloom.schemas import F_ORDER, NULL_KEY_ROWS
from tallyloom.sources.orders import (
    ORDER_COLUMNS,
    SOURCES,
    find_null_key_rows,
    read_source_rows,
)
from tallyloom.sources.star import StarSchema
from tallyloom.sources.tables import read_table
from tallyloom.storage.layer import Layer
from tallyloom.storage.scratch import new_scratch_path


def source_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each source's raw, unmatched, joined, distinct and null-key rows and loadable keys."""
    return compute_row_accounting(spark, data_dir)


def source_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order rows per source and day, flagging days with unusually low volume."""
    return compute_daily_volume(spark, data_dir)


def source_unmatched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders a load drops because they have no match in their source's lookup tables."""
    return find_unmatched_orders(spark, data_dir)


def source_null_key_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the source rows with a null in a natural key, and return them."""
    quarantine = Layer(spark, output_dir or new_scratch_path(spark))
    quarantine.overwrite(
        NULL_KEY_ROWS, find_null_key_rows(read_source_rows(spark, data_dir))
    )
    quarantine.commit()
    return quarantine.read(NULL_KEY_ROWS)


def source_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the craftsmen, products and customers with conflicting attributes in the sources."""
    return find_key_conflicts(read_source_rows(spark, data_dir))


def source_order_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source orders that map to one fact row (same craftsman, product, customer and day)."""
    return find_order_collisions(
        read_source_rows(spark, data_dir, columns=ORDER_COLUMNS)
    )


def source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure dimension key overlap across the sources and with the warehouse."""
    source_df = read_source_rows(spark, data_dir, columns=DIMENSION_KEY_COLUMNS)
    return compute_source_overlap(source_df, Layer(spark, data_dir))


def approx_source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null, blank and approximate distinct counts and max length per source column."""
    tables = [table for source in SOURCES for table in source.tables]
    return profile_tables(
        {table.name: read_table(spark, data_dir, table) for table in tables}
    )


def approx_frequent_keys(
    spark: SparkSession, data_dir: str, share: float = 0.005
) -> DataFrame:
    """Return the customers, craftsmen and products with at least `share` of all orders."""
    fact_df = Layer(spark, data_dir).read(F_ORDER)
    return find_frequent_keys(
        fact_df, [dimension.id for dimension in DIMENSIONS], share
    )


def order_state_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders whose status or dates would distort status counts and completion times."""
    return find_state_anomalies(Layer(spark, data_dir).read(F_ORDER))


def late_order_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize order arrival lag and flag the report months reopened by late-arriving data."""
    return compute_arrival_lags(Layer(spark, data_dir).read(F_ORDER))


def warehouse_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the primary, natural and foreign key constraints of the four warehouse tables."""
    return audit_constraints(Layer(spark, data_dir))


def warehouse_orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders excluded from all reports because they reference a missing dimension row."""
    return find_orphan_orders(StarSchema.read(spark, data_dir))


def warehouse_repeated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate orders in the fact table and the turnover they add to reports."""
    return find_duplicate_orders(StarSchema.read(spark, data_dir))


def customer_report_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine customer-month rows that fail validation; return them with their invalid columns.

    This dry run writes to a scratch directory. The mart's own rejects table is maintained by
    builds and refreshes.
    """
    quarantine = Layer(spark, new_scratch_path(spark))
    report_df = CUSTOMER_MART.rows(StarSchema.read(spark, data_dir))
    quarantine.overwrite(CUSTOMER_MART.rejects, report_df.filter(~is_valid_row()))
    quarantine.commit()
    rejects_df = quarantine.read(CUSTOMER_MART.rejects)
    return rejects_df.select(*CUSTOMER_MART.key, "count_order", "bad_columns")


def source_warehouse_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per month that match, differ, or are missing from the sources or warehouse."""
    source_df = read_source_rows(spark, data_dir, columns=ORDER_COLUMNS)
    return reconcile_sources(source_df, StarSchema.read(spark, data_dir))


def report_fact_reconciliation(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Reconcile fact rows by month against the report in `mart_dir`, or a freshly computed one."""
    star = StarSchema.read(spark, data_dir)
    if mart_dir:
        return reconcile_report(star, Layer(spark, mart_dir).read(CUSTOMER_MART.table))
    return reconcile_report(star, CUSTOMER_MART.rows(star).filter(is_valid_row()))
