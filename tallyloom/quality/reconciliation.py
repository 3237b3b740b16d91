"""Monthly reconciliation between the sources, warehouse and report."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.entities import CRAFTSMAN, CUSTOMER, DIMENSIONS, ORDER, PRODUCT, Entity
from tallyloom.functions.columns import alias_columns, all_not_null, fingerprint_columns
from tallyloom.functions.dates import month_start, format_year_month
from tallyloom.functions.money import total_or_zero
from tallyloom.marts.mart import Mart
from tallyloom.marts.publish import compare
from tallyloom.operators.joins import union_all
from tallyloom.sources.star import StarSchema
from tallyloom.storage.layer import Layer


def reconcile_sources(source_df: DataFrame, star: StarSchema) -> DataFrame:
    """Count order keys per month that match, differ, or exist only in the sources or warehouse."""
    key_columns = ["parties", "order_created_date"]
    in_source = F.col("sent")
    in_warehouse = F.col("stored")
    is_match = F.col("agreed")
    presence_flags = [
        F.bool_or(in_source).alias("sent"),
        F.bool_or(in_warehouse).alias("stored"),
    ]
    measures = {
        "matching": F.count_if(is_match),
        "differing": F.count_if(in_source & in_warehouse & ~is_match),
        "only_in_sources": F.count_if(~in_warehouse),
        "only_in_warehouse": F.count_if(~in_source),
    }
    return (
        _combine_source_and_warehouse_orders(source_df, star)
        .groupBy(*key_columns, *ORDER.attributes)
        .agg(*presence_flags)
        .groupBy(*key_columns)
        .agg(F.bool_or(in_source & in_warehouse).alias("agreed"), *presence_flags)
        .groupBy(month_start("order_created_date").alias("order_month"))
        .agg(*alias_columns(measures))
        .select(format_year_month("order_month").alias("report_period"), *measures)
    )


def reconcile_report(star: StarSchema, report_df: DataFrame) -> DataFrame:
    """Reconcile monthly order counts and amounts between the fact table and the report.

    If the report is up to date, the reported, rejected and orphan counts sum to `fact_orders`,
    and `rounding_gap` reflects only the rounding of each row's amounts.
    """
    order_count = F.col("orders")
    joined_count = F.col("joined")
    is_reported = F.isnotnull("count_order")
    rounding_gap = (
        F.col("reported_price") - F.col("customer_expenses") - F.col("platform_money")
    )
    return (
        _aggregate_fact_by_customer_month(star)
        .join(report_df, ["customer_id", "report_period"], "left")
        .groupBy("report_period")
        .agg(
            F.sum(order_count).alias("fact_orders"),
            F.sum(order_count - joined_count).alias("orphan_orders"),
            F.sum(F.when(is_reported, 0).otherwise(joined_count)).alias(
                "rejected_orders"
            ),
            F.zeroifnull(F.sum("count_order")).alias("reported_orders"),
            total_or_zero(F.sum(F.when(is_reported, F.col("price")))).alias(
                "reported_price"
            ),
            total_or_zero(F.sum("customer_expenses")).alias("customer_expenses"),
            F.zeroifnull(F.sum("platform_money")).alias("platform_money"),
        )
        .withColumn("rounding_gap", total_or_zero(rounding_gap))
    )


def compute_mart_drift(mart_layer: Layer, mart: Mart, star: StarSchema) -> DataFrame:
    """Compare the stored mart and its rejects with a full rebuild, by month. Writes nothing.

    After a refresh, all rows should be current. Any drift means the warehouse changed without a
    load timestamp update, and the affected months need a backfill.
    """
    differs = F.col("differs")
    is_missing = F.isnull("id")
    is_surplus = F.col("action") == "removed"
    diff_df = compare(mart, mart.stored_rows(mart_layer), mart.rows_to_compare(star))
    return diff_df.groupBy("report_period").agg(
        F.count_if(~differs).alias("current_rows"),
        F.count_if(differs & ~is_missing & ~is_surplus).alias("stale_rows"),
        F.count_if(is_missing).alias("missing_rows"),
        F.count_if(is_surplus).alias("surplus_rows"),
    )


def _combine_source_and_warehouse_orders(
    source_df: DataFrame, star: StarSchema
) -> DataFrame:
    """Union the source (`sent`) and warehouse (`stored`) orders with non-null dimension keys.

    `parties` is a fingerprint of those keys. Dimensions are fingerprinted before the join to avoid
    shuffling their string columns with the fact rows.
    """

    def with_key_fingerprint(df: DataFrame, dimension: Entity) -> DataFrame:
        valid_df = df.filter(all_not_null(dimension.key))
        return valid_df.withColumn(dimension.name, fingerprint_columns(dimension.key))

    dimension_names = [dimension.name for dimension in DIMENSIONS]
    columns = [
        fingerprint_columns(dimension_names).alias("parties"),
        "order_created_date",
        *ORDER.attributes,
    ]
    dimensions = {
        entity: with_key_fingerprint(df, entity)
        for entity, df in star.dimensions.items()
    }
    incoming_df = reduce(with_key_fingerprint, DIMENSIONS, source_df).select(
        *columns, F.lit(True).alias("sent")
    )
    stored_df = (
        StarSchema(star.fact, dimensions)
        .orders()
        .select(*columns, F.lit(False).alias("sent"))
    )
    return union_all([incoming_df, stored_df]).withColumn("stored", ~F.col("sent"))


def _aggregate_fact_by_customer_month(star: StarSchema) -> DataFrame:
    """Aggregate fact rows by customer and month.

    `orders` counts all rows and `joined` counts those matching every dimension. `price` sums the
    product prices of rows with a matching craftsman and product.
    """
    is_matched = all_not_null([CRAFTSMAN.stamp, PRODUCT.stamp])
    monthly_df = (
        star.orders(without=CUSTOMER, how="left")
        .groupBy("customer_id", "order_month")
        .agg(
            F.count("*").alias("orders"),
            F.count_if(is_matched).alias("found"),
            F.sum(F.when(is_matched, F.col("product_price"))).alias("price"),
        )
    )
    return monthly_df.join(star.dimension(CUSTOMER), "customer_id", "left").select(
        "customer_id",
        format_year_month("order_month").alias("report_period"),
        "orders",
        F.when(F.isnull(CUSTOMER.stamp), 0).otherwise(F.col("found")).alias("joined"),
        "price",
    )
