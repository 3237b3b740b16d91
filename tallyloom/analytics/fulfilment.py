"""Order completion time and backlog reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.entities import CUSTOMER
from tallyloom.functions.columns import alias_columns, stack_rows, sum_columns
from tallyloom.functions.dates import date_literal, format_year_month
from tallyloom.functions.money import total_or_zero
from tallyloom.functions.statuses import is_open
from tallyloom.operators.joins import union_all
from tallyloom.operators.percentiles import percentile, with_cumulative_positions
from tallyloom.sources.star import StarSchema
from tallyloom.storage.scratch import materialize_observed

_DAILY_METRICS = ("opened", "completed", "value")


def completion_time_percentiles(
    spark: SparkSession, data_dir: str, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Compute exact percentiles of days to completion per product type and month."""
    group_cols = ["product_type", "order_month"]
    duration_col = "diff_order_date"
    histogram = (
        StarSchema.read(spark, data_dir)
        .orders()
        .groupBy(*group_cols, duration_col)
        .count()
    )
    measures = {
        "count_order": F.sum("count"),
        "count_completed": F.sum(
            F.when(F.isnull(duration_col), 0).otherwise(F.col("count"))
        ),
        **{
            f"p{pct}_days": percentile(duration_col, pct, "decimal(12,2)")
            for pct in percentiles
        },
    }
    return (
        with_cumulative_positions(histogram, group_cols, duration_col, "count")
        .groupBy(*group_cols)
        .agg(*alias_columns(measures))
        .select(
            "product_type",
            format_year_month("order_month").alias("report_period"),
            *measures,
        )
    )


def approx_customer_median_days(
    spark: SparkSession, data_dir: str, rank_error: float = 0.002
) -> DataFrame:
    """Estimate median days to completion per customer and month, within relative `rank_error`.

    Needs one shuffle of small mergeable sketches, compared with two for the report's exact median.
    """
    star = StarSchema.read(spark, data_dir)
    accuracy = round(1 / rank_error)
    measures = {
        "count_order": F.count("*"),
        "count_completed": F.count("diff_order_date"),
        "median_days": F.percentile_approx("diff_order_date", 0.5, accuracy).cast(
            "double"
        ),
    }
    grouped_orders = star.orders(without=CUSTOMER).groupBy("customer_id", "order_month")
    return star.known(grouped_orders.agg(*alias_columns(measures)), CUSTOMER).select(
        "customer_id",
        format_year_month("order_month").alias("report_period"),
        *measures,
    )


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and value of open orders at the end of each calendar day, per product type.

    Each order is split into opened and completed events. The backlog is their running sum by day.
    """
    day = F.col("day")
    bound_exprs = {"first": F.min(day), "last": F.max(F.when(F.col("opened") > 0, day))}
    deltas, bounds = materialize_observed(
        _aggregate_daily_changes(StarSchema.read(spark, data_dir)), bound_exprs
    )
    start_date = date_literal(bounds["first"])
    end_date = date_literal(bounds["last"])

    product_types = deltas.select("product_type").distinct()
    date_spine = product_types.withColumn(
        "day", F.explode(F.sequence(start_date, end_date))
    )
    running_window = Window.partitionBy("product_type").orderBy(day)
    return (
        union_all([deltas.filter(day <= end_date), date_spine])
        .groupBy("product_type", day)
        .agg(*(F.zeroifnull(F.sum(metric)).alias(metric) for metric in _DAILY_METRICS))
        .select(
            "product_type",
            "day",
            "opened",
            "completed",
            F.sum(F.col("opened") - F.col("completed"))
            .over(running_window)
            .alias("open_orders"),
            total_or_zero(F.sum("value").over(running_window)).alias("open_value"),
        )
    )


def _aggregate_daily_changes(star: StarSchema) -> DataFrame:
    """Aggregate opened and completed orders and the change in open `value` per product type and day.

    Closed orders without a valid completion date are excluded, as they would never leave the backlog.
    """
    price = F.col("product_price")
    one = F.lit(1)
    zero = F.lit(0)
    events = [
        ("order_created_date", one, zero, price),
        ("order_completion_date", zero, one, -price),
    ]
    still_open = F.isnull("order_completion_date") & is_open()
    return (
        star.orders()
        .filter((F.col("diff_order_date") >= 0) | still_open)
        .select("product_type", stack_rows(("day", *_DAILY_METRICS), events))
        .groupBy("product_type", "day")
        .agg(*sum_columns(*_DAILY_METRICS))
    )
