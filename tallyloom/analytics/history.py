"""Change histories that the warehouse does not store, reconstructed from order dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.entities import CUSTOMER, ORDER, PRODUCT
from tallyloom.functions.columns import all_not_null
from tallyloom.operators.joins import union_all
from tallyloom.operators.sequences import with_sequence_columns
from tallyloom.sources.orders import SOURCES
from tallyloom.sources.tables import read_table
from tallyloom.storage.layer import Layer


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prices each listing (name and description) was ordered at, versioned by date.

    Includes every fact row that matches a product, regardless of its craftsman and customer.
    """
    warehouse = Layer(spark, data_dir)
    sales = (
        warehouse.read(ORDER.table)
        .groupBy("product_id")
        .agg(
            F.min("order_created_date").alias("earliest"),
            F.max("order_created_date").alias("latest"),
            F.count("*").alias("orders"),
        )
    )
    prices = (
        warehouse.read(PRODUCT.table)
        .filter(all_not_null(PRODUCT.key))
        .join(sales, "product_id", "left")
        .groupBy(*PRODUCT.key)
        .agg(
            F.min("product_id").alias("product_id"),
            F.min("earliest").alias("first_order_date"),
            F.max("latest").alias("last_order_date"),
            F.sum("orders").alias("count_order"),
        )
        .filter(F.col("count_order") > 0)
    )
    listing_key = ["product_name", "product_description"]
    previous_price = F.col("previous.product_price")
    return with_sequence_columns(
        prices, listing_key, ["first_order_date", "product_price"]
    ).select(
        "product_id",
        *PRODUCT.key,
        F.col("place").cast("int").alias("version"),
        "first_order_date",
        "last_order_date",
        "count_order",
        previous_price.alias("previous_price"),
        (F.col("product_price") - previous_price).alias("price_change"),
        F.col("following.first_order_date").alias("next_version_date"),
    )


def customer_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of customer addresses from source orders.

    Only order tables with an address column record it as of the order date. `valid_to` is exclusive
    and equals the next `valid_from`. Windows run over daily aggregates, not individual orders.
    """
    address_col = "customer_address"
    date_col = "order_created_date"
    columns = (*CUSTOMER.key, address_col, date_col)
    tables = [
        source.orders for source in SOURCES if address_col in source.orders.columns
    ]
    customer_window = Window.partitionBy(*CUSTOMER.key)
    date_window = customer_window.orderBy(date_col)
    return (
        union_all(
            read_table(spark, data_dir, table).select(*columns) for table in tables
        )
        .filter(all_not_null(columns))
        .groupBy(*CUSTOMER.key, date_col)
        .agg(F.max(address_col).alias(address_col))
        .withColumn(
            "moved", ~F.equal_null(address_col, F.lag(address_col).over(date_window))
        )
        .withColumn("version", F.count_if("moved").over(date_window).cast("int"))
        .groupBy(*CUSTOMER.key, "version", address_col)
        .agg(F.min(date_col).alias("valid_from"), F.count("*").alias("order_days"))
        .withColumn(
            "valid_to", F.lead("valid_from").over(customer_window.orderBy("version"))
        )
        .select(
            *CUSTOMER.key,
            "version",
            address_col,
            "valid_from",
            "valid_to",
            "order_days",
        )
    )
