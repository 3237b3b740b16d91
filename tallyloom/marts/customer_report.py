"""The monthly customer report: spending, platform income, orders by status, favourite craftsman."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.entities import CUSTOMER
from tallyloom.functions.columns import alias_columns
from tallyloom.functions.money import mean_price, net_amount, platform_fee
from tallyloom.functions.statuses import has_status, is_done
from tallyloom.marts.favourites import with_top_master_from_counts, with_top_master
from tallyloom.marts.mart import Mart
from tallyloom.marts.measures import (
    LATEST_TIMESTAMP_COLUMNS,
    compute_monthly_metrics,
    order_metric_columns,
    aggregate_order_totals,
)
from tallyloom.operators.sizing import build_hot_key_filter
from tallyloom.schemas import CUSTOMER_REPORT, LOAD_DATES
from tallyloom.sources.star import StarSchema


def compute_customer_report(star: StarSchema) -> DataFrame:
    """Compute the report. `top_master` uses a customer's full history and is the same each month."""
    columns = CUSTOMER_REPORT.columns
    count_conditions = {
        "count_order_created": has_status("created"),
        "count_order_in_progress": has_status("in progress"),
        "count_order_delivery": has_status("delivery"),
        "count_order_done": is_done(),
        "count_order_not_done": ~is_done(),
    }
    turnover = F.col("turnover")
    priced_orders = F.col("priced_orders")
    amounts = {
        "customer_expenses": net_amount(turnover, columns["customer_expenses"]),
        "platform_money": platform_fee(turnover),
        "avg_price_order": mean_price(
            turnover, priced_orders, columns["avg_price_order"]
        ),
    }
    orders = with_top_master_from_counts(
        _partition_metrics_by_customer(star, count_conditions)
    )
    return (
        compute_monthly_metrics(
            orders, star, CUSTOMER, count_conditions, ["top_master"]
        )
        .withColumns(amounts)
        .select(*columns, *LATEST_TIMESTAMP_COLUMNS)
    )


def _partition_metrics_by_customer(
    star: StarSchema, count_conditions: Mapping[str, Column]
) -> DataFrame:
    """Partition the order metrics by customer in a single shuffle.

    Most customers have too few orders per month to benefit from pre-aggregation. Only hot keys
    (wholesale customers) are pre-aggregated, across many tasks, and all their totals are then
    labelled with the name of the customer's top craftsman.
    """
    is_hot_key = build_hot_key_filter(star.fact, CUSTOMER.id)
    craftsman_columns = ["craftsman_id", "craftsman_name"]
    keys = ["order_month", "diff_order_date", *craftsman_columns]
    metrics = order_metric_columns(CUSTOMER, count_conditions)
    non_skewed_star = (
        star if is_hot_key is None else star.with_fact(star.fact.filter(~is_hot_key))
    )
    df = non_skewed_star.stamped_by_day().orders(without=CUSTOMER)
    df = df.select(CUSTOMER.id, *keys, *alias_columns(metrics))
    if is_hot_key is not None:
        totals = aggregate_order_totals(
            star.with_fact(star.fact.filter(is_hot_key)),
            CUSTOMER,
            count_conditions,
            craftsman_columns,
        )
        totals = with_top_master(totals).withColumn(
            "craftsman_name", F.col("top_master")
        )
        df = df.union(totals.select(*df.columns))
    grouped = df.groupBy(CUSTOMER.id).agg(
        F.collect_list(F.struct(*keys, *metrics)).alias("rows")
    )
    return grouped.select(CUSTOMER.id, F.inline("rows"))


CUSTOMER_MART = Mart(
    table=CUSTOMER_REPORT,
    load_dates=LOAD_DATES,
    owner=CUSTOMER,
    compute=compute_customer_report,
    checked=(*CUSTOMER.values, "customer_expenses", "avg_price_order", "top_master"),
    needs_history=True,
    wide=True,
)
