"""Estimate the next refresh's workload from the changes since a load date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.entities import CRAFTSMAN, CUSTOMER, DIMENSIONS, ORDER, PRODUCT
from tallyloom.functions.columns import stack_rows, sum_columns, fill_nulls_with_zero
from tallyloom.marts.delta import get_changed_ids, get_changed_orders, is_loaded_after
from tallyloom.operators.joins import union_all
from tallyloom.sources.star import StarSchema


def compute_refresh_workload(
    star: StarSchema, since: date, report: DataFrame | None = None
) -> DataFrame:
    """Count changed and total orders and months per affected customer. A refresh reads them all.

    `is_known` is true if the customer exists in the stored `report`. Without a report, it is true
    if any of their orders was loaded by `since`, so a report as of that date would include them.
    """
    customer_stats = (
        star.orders(without=CUSTOMER)
        .groupBy("customer_id", "order_month")
        .agg(
            F.count("*").alias("orders"),
            F.count_if(is_loaded_after(since, ORDER, CRAFTSMAN, PRODUCT)).alias(
                "changed"
            ),
            F.bool_or(~is_loaded_after(since, ORDER)).alias("loaded_before"),
        )
        .groupBy("customer_id")
        .agg(
            F.bool_or("loaded_before").alias("is_known"),
            F.sum("changed").alias("changed_orders"),
            F.count_if(F.col("changed") > 0).alias("changed_months"),
            F.sum("orders").alias("all_orders"),
            F.count("*").alias("all_months"),
        )
    )
    if report is not None:
        existing_customers = report.select(
            "customer_id", F.lit(True).alias("is_known")
        ).distinct()
        customer_stats = (
            customer_stats.drop("is_known")
            .join(existing_customers, "customer_id", "left")
            .fillna(False)
        )
    customer_changed = is_loaded_after(since, CUSTOMER)

    def get_delta_count(changed_column: str, total_column: str) -> Column:
        return F.when(customer_changed, F.col(total_column)).otherwise(
            F.col(changed_column)
        )

    return (
        customer_stats.join(star.dimension(CUSTOMER), "customer_id")
        .select(
            "customer_id",
            "is_known",
            get_delta_count("changed_orders", "all_orders").alias("delta_orders"),
            get_delta_count("changed_months", "all_months").alias("delta_months"),
            "all_orders",
            "all_months",
        )
        .filter(F.col("delta_orders") > 0)
    )


def compute_change_impact(star: StarSchema, since: date) -> DataFrame:
    """Count the orders, customers and customer months invalidated by each changed dimension row."""
    key_columns = ["table_name", "row_id"]
    change_flags = [
        (F.lit(d.table.name), d.id, is_loaded_after(since, d)) for d in DIMENSIONS
    ]
    impact = (
        get_changed_orders(star, since)
        .select(
            "customer_id",
            "order_month",
            ORDER.stamp,
            stack_rows([*key_columns, "changed"], change_flags),
        )
        .filter(F.col("changed"))
        .groupBy(*key_columns, "customer_id", "order_month")
        .agg(
            F.count("*").alias("order_count"),
            F.count_if(~is_loaded_after(since, ORDER)).alias("unchanged_orders"),
        )
        .groupBy(*key_columns)
        .agg(
            *sum_columns("order_count", "unchanged_orders"),
            F.count_distinct("customer_id").alias("customer_count"),
            F.count("*").alias("customer_months"),
        )
    )
    changed_rows = union_all(
        get_changed_ids(star, d, since)
        .select(F.lit(d.table.name), d.id)
        .toDF(*key_columns)
        for d in DIMENSIONS
    )
    count_columns = fill_nulls_with_zero(
        "order_count", "unchanged_orders", "customer_count", "customer_months"
    )
    return changed_rows.join(impact, key_columns, "left").select(
        *key_columns, *count_columns
    )
