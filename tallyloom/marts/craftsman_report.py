"""The monthly craftsman report: earnings, orders, customers and the best-selling product type."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.entities import CRAFTSMAN
from tallyloom.functions.columns import alias_columns
from tallyloom.functions.money import mean_price, net_amount, platform_fee
from tallyloom.functions.statuses import is_done
from tallyloom.marts.mart import Mart
from tallyloom.marts.measures import (
    LATEST_TIMESTAMP_COLUMNS,
    rollup_aggregates,
    compute_monthly_metrics,
    order_metric_columns,
)
from tallyloom.operators.sizing import estimate_num_partitions
from tallyloom.schemas import CRAFTSMAN_LOAD_DATES, CRAFTSMAN_REPORT
from tallyloom.sources.star import StarSchema

_MONTH_KEY = ["craftsman_id", "order_month"]
# Salt by customer to spread a skewed craftsman-month over this many tasks.
_NUM_SALT_BUCKETS = 16


def compute_craftsman_report(star: StarSchema) -> DataFrame:
    """Compute the report independently for each month. Amounts are null without a priced order."""
    columns = CRAFTSMAN_REPORT.columns
    turnover = F.col("turnover")
    priced_orders = F.col("priced_orders")
    amounts = {
        "craftsman_money": net_amount(turnover, columns["craftsman_money"]),
        "platform_money": platform_fee(turnover),
        "avg_price_order": mean_price(
            turnover, priced_orders, columns["avg_price_order"]
        ),
    }
    count_conditions = {"count_order_done": is_done()}
    num_partitions = estimate_num_partitions(star.fact.count())
    totals = _aggregate_salted_totals(
        star, count_conditions, num_partitions
    ).repartition(num_partitions, "craftsman_id")
    enriched_totals = _with_customer_count_and_top_type(totals)
    passthrough_columns = ["count_customer", "top_product_type"]
    monthly_metrics = compute_monthly_metrics(
        enriched_totals, star, CRAFTSMAN, count_conditions, passthrough_columns
    )
    return monthly_metrics.withColumns(amounts).select(
        *columns, *LATEST_TIMESTAMP_COLUMNS
    )


def _aggregate_salted_totals(
    star: StarSchema, count_conditions: Mapping[str, Column], num_partitions: int
) -> DataFrame:
    """Aggregate orders by craftsman-month, salt bucket, duration and product type.

    `customers` counts each customer in exactly one row per craftsman-month.
    """
    salted_key = [*_MONTH_KEY, "lane"]
    detail_keys = ["diff_order_date", "product_type"]
    row_number = F.row_number().over(
        Window.partitionBy(*salted_key, "customer_id").orderBy(*detail_keys)
    )
    return (
        star.stamped_by_day()
        .orders(without=CRAFTSMAN)
        .withColumn("lane", F.pmod(F.xxhash64("customer_id"), _NUM_SALT_BUCKETS))
        .select(
            *salted_key,
            "customer_id",
            *detail_keys,
            *alias_columns(order_metric_columns(CRAFTSMAN, count_conditions)),
        )
        .repartition(num_partitions, *salted_key)
        .withColumn("is_first", row_number == 1)
        .groupBy(*salted_key, *detail_keys)
        .agg(
            F.count_if("is_first").alias("customers"),
            *rollup_aggregates(count_conditions),
        )
    )


def _with_customer_count_and_top_type(totals: DataFrame) -> DataFrame:
    """Add the distinct customer count and most-ordered product type for each craftsman-month.

    Ties go to the product type that sorts first in byte order.
    """
    month_window = Window.partitionBy(*_MONTH_KEY)
    type_window = Window.partitionBy(*_MONTH_KEY, "product_type")
    sort_key = F.when(
        F.isnotnull("product_type"), F.struct(-F.col("of_type"), "product_type")
    )
    monthly_columns = {
        "count_customer": F.sum("customers").over(month_window),
        "top_product_type": F.min(sort_key).over(month_window)["product_type"],
    }
    return totals.withColumn(
        "of_type", F.sum("count_order").over(type_window)
    ).withColumns(monthly_columns)


CRAFTSMAN_MART = Mart(
    table=CRAFTSMAN_REPORT,
    load_dates=CRAFTSMAN_LOAD_DATES,
    owner=CRAFTSMAN,
    compute=compute_craftsman_report,
    checked=("report_period",),
)
