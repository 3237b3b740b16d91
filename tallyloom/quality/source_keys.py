"""Checks for natural key conflicts, collisions and overlap across the sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.entities import DIMENSIONS, ORDER, PRODUCT, SOURCE_ORDER_KEY, Entity
from tallyloom.functions.columns import all_not_null, stack_rows
from tallyloom.operators.joins import union_all
from tallyloom.schemas import SOURCE_ROW
from tallyloom.sources.orders import SOURCES
from tallyloom.storage.layer import Layer

# Common key schema for all dimensions: `detail` is an email or a description.
_GENERIC_KEY_COLUMNS = ("entity", "name", "detail", "price")
# One bit per source, so `bit_or` yields a bitmask of the sources present in a group.
_SOURCE_BITS = {source.name: 1 << index for index, source in enumerate(SOURCES)}


def find_key_conflicts(source_df: DataFrame) -> DataFrame:
    """Return the natural keys that have more than one version of their attributes."""
    attribute_columns = ("text_attribute", "date_attribute")
    stacked_dimensions = stack_rows(
        (*_GENERIC_KEY_COLUMNS, "complete", *attribute_columns),
        [
            [*_generic_key_columns(dimension), *_generic_attribute_columns(dimension)]
            for dimension in DIMENSIONS
        ],
    )
    return (
        source_df.select("source", "order_created_date", stacked_dimensions)
        .filter(F.col("complete"))
        .groupBy(*_GENERIC_KEY_COLUMNS, *attribute_columns)
        .agg(
            F.bit_or(_source_bit()).alias("sources"),
            F.min("order_created_date").alias("earliest"),
            F.max("order_created_date").alias("latest"),
        )
        .groupBy(*_GENERIC_KEY_COLUMNS)
        .agg(
            F.count("*").alias("version_count"),
            F.bit_count(F.bit_or("sources")).cast("bigint").alias("source_count"),
            F.min("earliest").alias("first_order_date"),
            F.max("latest").alias("last_order_date"),
        )
        .filter(F.col("version_count") > 1)
    )


def find_order_collisions(source_df: DataFrame) -> DataFrame:
    """Return the order keys for which multiple source orders or states map to one fact row."""
    order_grouping = [*SOURCE_ORDER_KEY, "source", "order_id"]
    state_grouping = [*SOURCE_ORDER_KEY, "state"]
    return (
        source_df.filter(all_not_null(SOURCE_ORDER_KEY))
        .withColumn("state", F.struct(*ORDER.attributes))
        .groupingSets([order_grouping, state_grouping], *order_grouping, "state")
        .count()
        .groupBy(*SOURCE_ORDER_KEY)
        .agg(
            F.count("source").alias("source_orders"),
            F.bit_count(F.bit_or(_source_bit())).cast("bigint").alias("source_count"),
            F.count("state").alias("state_count"),
        )
        .filter((F.col("source_orders") > 1) | (F.col("state_count") > 1))
    )


def compute_source_overlap(source_df: DataFrame, warehouse: Layer) -> DataFrame:
    """Count keys per entity and source combination, and how many are already in the warehouse."""
    columns = (*_GENERIC_KEY_COLUMNS, "complete")
    keys = {dimension: _generic_key_columns(dimension) for dimension in DIMENSIONS}
    source_keys_df = source_df.select(
        _source_bit().alias("bit"), stack_rows(columns, [*keys.values()])
    )
    warehouse_key_dfs = [
        warehouse.read(dimension.table)
        .select(F.lit(True), *key)
        .toDF("known", *columns)
        for dimension, key in keys.items()
    ]
    source_flags = [
        (F.col("sources").bitwiseAND(bit) > 0).alias(f"in_{name}")
        for name, bit in _SOURCE_BITS.items()
    ]
    return (
        union_all([source_keys_df, *warehouse_key_dfs])
        .filter(F.col("complete"))
        .groupBy(*_GENERIC_KEY_COLUMNS)
        .agg(F.bit_or("bit").alias("sources"), F.bool_or("known").alias("known"))
        .filter(F.isnotnull("sources"))
        .groupBy("entity", "sources")
        .agg(F.count("*").alias("key_count"), F.count("known").alias("known_count"))
        .select("entity", *source_flags, "key_count", "known_count")
    )


def _source_bit() -> Column:
    source = F.col("source")
    return F.coalesce(
        *(F.when(source == name, bit) for name, bit in _SOURCE_BITS.items())
    )


def _generic_key_columns(dimension: Entity) -> list[Column | str]:
    """Map the dimension's key to `_GENERIC_KEY_COLUMNS`, followed by an all-non-null flag."""
    price_padding = (
        [] if dimension is PRODUCT else [F.lit(None).cast(SOURCE_ROW["product_price"])]
    )
    return [
        F.lit(dimension.name),
        *dimension.key,
        *price_padding,
        all_not_null(dimension.key),
    ]


def _generic_attribute_columns(dimension: Entity) -> list[Column | str]:
    """Return the dimension's attributes as a string column and a date column."""
    date_padding = [F.lit(None).cast("date")] if dimension is PRODUCT else []
    return [*dimension.attributes, *date_padding]
