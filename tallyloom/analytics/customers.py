"""Customer activity reports. Window functions run over monthly aggregates, never individual orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.entities import CUSTOMER
from tallyloom.functions.columns import sum_columns, fill_nulls_with_zero
from tallyloom.functions.dates import month_number, format_year_month
from tallyloom.functions.money import net_amount, total_or_zero
from tallyloom.functions.statuses import is_done
from tallyloom.operators.percentiles import median, with_cumulative_positions
from tallyloom.sources.star import StarSchema


def customer_lifetime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of lifetime metrics per customer, including customers with no orders."""
    star = StarSchema.read(spark, data_dir)
    orders = star.orders(without=CUSTOMER)
    duration_histogram = orders.groupBy(
        "customer_id", "order_month", "diff_order_date"
    ).agg(
        F.count("*").alias("count_order"),
        F.count_if(~is_done()).alias("count_order_not_done"),
        F.sum("product_price").alias("turnover"),
        F.min("order_created_date").alias("earliest"),
        F.max("order_created_date").alias("latest"),
    )
    lifetime_metrics = (
        with_cumulative_positions(
            duration_histogram, ["customer_id"], "diff_order_date", "count_order"
        )
        .groupBy("customer_id")
        .agg(
            *sum_columns("count_order", "count_order_not_done", "turnover"),
            F.count_distinct("order_month").alias("active_months"),
            F.min("earliest").alias("first_order_date"),
            F.max("latest").alias("last_order_date"),
            median("diff_order_date").alias("median_time_order_completed"),
        )
    )
    craftsman_counts = orders.groupBy("customer_id").agg(
        F.count_distinct("craftsman_id").alias("count_craftsman")
    )
    return (
        star.dimensions[CUSTOMER]
        .join(
            lifetime_metrics.join(craftsman_counts, "customer_id"),
            "customer_id",
            "left",
        )
        .select(
            "customer_id",
            *fill_nulls_with_zero(
                "count_order",
                "count_order_not_done",
                "count_craftsman",
                "active_months",
            ),
            "first_order_date",
            "last_order_date",
            net_amount(F.zeroifnull("turnover")).alias("customer_expenses"),
            "median_time_order_completed",
        )
    )


def customer_spend_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly spend per customer with previous-month, rolling three-month and running totals."""
    month_window = Window.partitionBy("customer_id").orderBy("month_number")
    months_since_previous = F.col("month_number") - F.lag("month_number").over(
        month_window
    )

    def sum_expenses(start: int, end: int) -> Column:
        return total_or_zero(
            F.sum("customer_expenses").over(month_window.rangeBetween(start, end))
        )

    return (
        _aggregate_customer_months(StarSchema.read(spark, data_dir))
        .withColumn("customer_expenses", net_amount(F.col("turnover")))
        .select(
            "customer_id",
            format_year_month("order_month").alias("report_period"),
            "customer_expenses",
            sum_expenses(-1, -1).alias("previous_month_expenses"),
            sum_expenses(-2, Window.currentRow).alias("three_month_expenses"),
            sum_expenses(Window.unboundedPreceding, Window.currentRow).alias(
                "total_expenses"
            ),
            months_since_previous.alias("months_since_previous"),
        )
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into cohorts by first order month and compute the share ordering each month."""
    # Every cohort member is active in the first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("first_month"))
    return (
        _aggregate_customer_months(StarSchema.read(spark, data_dir))
        .withColumn(
            "first_month", F.min("order_month").over(Window.partitionBy("customer_id"))
        )
        .withColumn("months_since", F.col("month_number") - month_number("first_month"))
        .groupBy("first_month", "months_since")
        .agg(
            F.count("*").alias("active_customers"),
            *sum_columns("count_order", "turnover"),
        )
        .withColumn("cohort_size", cohort_size)
        .select(
            format_year_month("first_month").alias("cohort"),
            "months_since",
            "cohort_size",
            "active_customers",
            (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
            "count_order",
            total_or_zero("turnover").alias("turnover"),
        )
    )


def _aggregate_customer_months(star: StarSchema) -> DataFrame:
    """Aggregate order count and turnover per customer and month, partitioned by customer."""
    monthly_totals = (
        star.orders(without=CUSTOMER)
        .groupBy("customer_id", "order_month")
        .agg(
            F.count("*").alias("count_order"),
            F.zeroifnull(F.sum("product_price")).alias("turnover"),
        )
        .withColumn("month_number", month_number("order_month"))
    )
    return star.known(monthly_totals.repartition("customer_id"), CUSTOMER)
