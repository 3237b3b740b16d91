"""Turnover and active customer and craftsman counts by month and product type, with subtotals.

The base grain of the rollups is one product type in one month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.functions.columns import stack_rows, sum_columns
from tallyloom.functions.dates import format_year_month
from tallyloom.functions.money import platform_fee, total_or_zero
from tallyloom.functions.sketches import distinct_sketch
from tallyloom.schemas import CUSTOMER_SKETCHES
from tallyloom.sources.star import StarSchema
from tallyloom.storage.layer import Layer
from tallyloom.storage.scratch import new_scratch_path

_BASE_GRAIN = ("order_month", "product_type")
_ROLLUP_KEYS = ("level", "period", "product_type")
_DISTINCT_ID_COLUMNS = ("customer_id", "craftsman_id")


def platform_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up orders, exact customer and craftsman counts, turnover and platform fees at five levels.

    Distinct counts are not additive, and computing them at every level would shuffle each order
    fifteen times. Instead, each person's base-grain rows (at most months x product types) are
    flagged on their first occurrence in each rollup group. The flags are additive, so every level
    can be derived from the small base-grain aggregate.
    """
    levels = _get_rollup_levels()
    is_customer = F.col("is_customer")
    base_totals = (
        _flag_first_occurrences(StarSchema.read(spark, data_dir))
        .groupBy(*_BASE_GRAIN, F.isnotnull("customer_id").alias("is_customer"))
        .agg(*sum_columns("orders", "price", *(f"new_to_{level}" for level in levels)))
        .withColumn("report_period", format_year_month("order_month"))
    )
    rollup_rows = [(*keys, f"new_to_{level}") for level, keys in levels.items()]
    # Each order is counted twice in base_totals: once for its customer and once for its craftsman.
    return (
        base_totals.select(
            "is_customer",
            "orders",
            "price",
            stack_rows((*_ROLLUP_KEYS, "people"), rollup_rows),
        )
        .groupBy(*_ROLLUP_KEYS)
        .agg(
            F.sum(F.when(is_customer, F.col("orders"))).alias("count_order"),
            F.sum(F.when(is_customer, F.col("people"))).alias("count_customer"),
            F.sum(F.when(~is_customer, F.col("people"))).alias("count_craftsman"),
            total_or_zero(F.sum(F.when(is_customer, F.col("price")))).alias("turnover"),
        )
        .withColumn("platform_money", platform_fee(F.col("turnover")))
    )


def approx_active_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one HLL sketch per month and product type, then estimate distinct customers from them."""
    marts = Layer(spark, output_dir or new_scratch_path(spark))
    marts.overwrite(
        CUSTOMER_SKETCHES, build_customer_sketches(StarSchema.read(spark, data_dir))
    )
    marts.commit()
    return estimate_active_customers(marts.read(CUSTOMER_SKETCHES))


def build_customer_sketches(star: StarSchema) -> DataFrame:
    """Return the order count and an HLL sketch of customer ids per month and product type."""
    return (
        star.orders()
        .groupBy(*_BASE_GRAIN)
        .agg(
            F.count("*").alias("count_order"),
            distinct_sketch("customer_id").alias("customers"),
        )
        .withColumn("report_period", format_year_month("order_month"))
    )


def estimate_active_customers(sketches: DataFrame) -> DataFrame:
    """Merge stored sketches into monthly, yearly and overall estimates without scanning orders."""
    rollup_rows = [
        keys for level, keys in _get_rollup_levels().items() if level != "type"
    ]
    customer_estimate = F.hll_sketch_estimate(F.hll_union_agg("customers"))
    return (
        sketches.select(
            "count_order", "customers", stack_rows(_ROLLUP_KEYS, rollup_rows)
        )
        .groupBy(*_ROLLUP_KEYS)
        .agg(*sum_columns("count_order"), customer_estimate.alias("active_customers"))
    )


def _get_rollup_levels() -> dict[str, tuple[Column, Column, Column]]:
    """Return the (level, period, product type) grouping expressions for each rollup level."""
    month = F.col("report_period")
    product_type = F.col("product_type")
    null_key = F.lit(None)
    keys_by_level = {
        "month_type": (month, product_type),
        "month": (month, null_key),
        "year": (F.substring_index(month, "-", 1), null_key),
        "type": (null_key, product_type),
        "total": (null_key, null_key),
    }
    return {level: (F.lit(level), *keys) for level, keys in keys_by_level.items()}


def _flag_first_occurrences(star: StarSchema) -> DataFrame:
    """Return one row per month, product type and person (customer or craftsman).

    `new_to_<level>` is 1 on the person's first row in each group at that rollup level.
    """
    person_window = Window.partitionBy(*_DISTINCT_ID_COLUMNS).orderBy(*_BASE_GRAIN)
    person_type_window = Window.partitionBy(
        *_DISTINCT_ID_COLUMNS, "product_type"
    ).orderBy("order_month")
    month = F.col("order_month")
    previous_month = F.col("earlier_month")
    flags_by_level = {
        "month_type": F.lit(True),
        "month": ~month.eqNullSafe(previous_month),
        "year": ~F.year(month).eqNullSafe(F.year(previous_month)),
        "type": F.row_number().over(person_type_window) == 1,
        "total": previous_month.isNull(),
    }
    return (
        star.orders()
        .groupingSets(
            [[*_BASE_GRAIN, id_col] for id_col in _DISTINCT_ID_COLUMNS],
            *_BASE_GRAIN,
            *_DISTINCT_ID_COLUMNS,
        )
        .agg(F.count("*").alias("orders"), F.sum("product_price").alias("price"))
        .withColumn("earlier_month", F.lag(month).over(person_window))
        .withColumns(
            {
                f"new_to_{level}": flag.cast("int")
                for level, flag in flags_by_level.items()
            }
        )
    )
