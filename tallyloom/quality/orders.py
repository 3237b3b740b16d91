"""Checks for order state anomalies and late arrivals that would distort the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.entities import ORDER
from tallyloom.functions.columns import alias_columns
from tallyloom.functions.dates import month_start, format_year_month
from tallyloom.functions.statuses import (
    STATUS_LIFECYCLE,
    has_status,
    is_done,
    is_open,
    status_rank,
)
from tallyloom.operators.joins import join_on_key
from tallyloom.operators.percentiles import median, with_cumulative_positions

# Loads run nightly, so an event's load timestamp falls on the following day.
EXPECTED_LAG_DAYS = 1


def find_state_anomalies(fact_df: DataFrame) -> DataFrame:
    """Return status and date anomalies, one row per order and issue."""
    completion_date = F.col("order_completion_date")
    issues = {
        "null_status": F.isnull("order_status"),
        "unknown_status": ~has_status(*STATUS_LIFECYCLE),
        "done_without_date": is_done() & completion_date.isNull(),
        "date_while_open": is_open() & completion_date.isNotNull(),
        "completed_before_created": completion_date < F.col("order_created_date"),
    }
    state_columns = ["order_created_date", *ORDER.attributes]
    return (
        fact_df.withColumns(issues)
        .unpivot(["order_id", *state_columns], list(issues), "issue", "applies")
        .filter(F.col("applies"))
        .select("order_id", "issue", *state_columns)
    )


def count_status_transitions(fact_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Count the status transitions that loading `incoming_df` would apply to stored orders.

    Loads overwrite unconditionally, so a source that sends stale states reopens completed orders.
    `moves_back` flags transitions to an earlier lifecycle status, and `dates_erased` counts the
    orders that would lose their completion date.
    """

    def select_state(df: DataFrame, prefix: str) -> DataFrame:
        return df.select(
            *ORDER.key,
            F.col("order_status").alias(f"{prefix}_status"),
            status_rank().alias(f"{prefix}_progress"),
            F.isnotnull("order_completion_date").alias(f"{prefix}_has_date"),
        )

    is_regression = F.col("source_progress").between(1, F.col("stored_progress") - 1)
    return (
        join_on_key(
            select_state(fact_df, "stored"),
            select_state(incoming_df, "source"),
            ORDER.key,
        )
        .groupBy("stored_status", "source_status", is_regression.alias("moves_back"))
        .agg(
            F.count("*").alias("order_count"),
            F.count_if(F.col("stored_has_date") & ~F.col("source_has_date")).alias(
                "dates_erased"
            ),
        )
    )


def compute_arrival_lags(fact_df: DataFrame) -> DataFrame:
    """Summarize the days from an order's latest event to its load, by order and load month."""
    load_date = F.to_date("load_dttm")
    lags_df = fact_df.groupBy(
        month_start("order_created_date").alias("order_month"),
        month_start(load_date).alias("load_month"),
        F.datediff(
            load_date, F.greatest("order_created_date", "order_completion_date")
        ).alias("lag"),
    ).agg(F.count("*").alias("orders"))

    month_columns = ["order_month", "load_month"]
    is_late = F.col("lag") > EXPECTED_LAG_DAYS
    measures = {
        "order_count": F.sum("orders"),
        "late_orders": F.sum(F.when(is_late, F.col("orders")).otherwise(0)),
        "median_lag_days": median("lag"),
        "max_lag_days": F.max("lag"),
    }
    return (
        with_cumulative_positions(lags_df, month_columns, "lag", "orders")
        .groupBy(*month_columns)
        .agg(*alias_columns(measures))
        .select(
            format_year_month("order_month").alias("report_period"),
            format_year_month("load_month").alias("load_period"),
            *measures,
            (F.col("load_month") > F.col("order_month")).alias("reopens_month"),
        )
    )
