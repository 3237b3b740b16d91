"""Partitioning of large tables by report period, so jobs can read or overwrite single months."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.dates import month_start, format_year_month
from tallyloom.schemas import Table

# Placeholder partition value for tables that are not partitioned by month.
WHOLE_TABLE = "all"
# Enough shuffle partitions to separate most months, so adaptive execution can balance the writes.
_MONTH_PARTITIONS = 200


def month_partition(table: Table) -> Column:
    """Return the expression for a row's month partition value."""
    if not table.monthly:
        return F.lit(WHOLE_TABLE)
    if "report_period" in table.columns:
        return F.col("report_period")
    return format_year_month("order_created_date")


def in_months(table: Table, months: Collection[str]) -> Column:
    """Return a predicate matching rows of a monthly table in the given YYYY-MM partitions."""
    return month_partition(table).isin(sorted(months))


def collect_order_months(condition: Column) -> Column:
    """Aggregate the distinct YYYY-MM creation months of the orders that match `condition`."""
    return F.transform(
        F.collect_set(F.when(condition, month_start("order_created_date"))),
        format_year_month,
    )


def repartition_by_month(df: DataFrame, table: Table) -> DataFrame:
    """Rebalance a monthly table's rows to avoid small files; large months span multiple tasks."""
    if not table.monthly:
        return df
    if "report_period" in table.columns:
        return df.hint("rebalance", _MONTH_PARTITIONS, "report_period")
    with_month_df = df.withColumn("_month", month_start("order_created_date"))
    return with_month_df.hint("rebalance", _MONTH_PARTITIONS, "_month").drop("_month")
