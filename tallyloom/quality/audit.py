"""Post-load audit of the warehouse's primary, natural and foreign key constraints."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.entities import DIMENSIONS, ENTITIES, ORDER, PRODUCT, Entity
from tallyloom.functions.columns import (
    all_not_null,
    concat_matching_labels,
    sum_columns,
)
from tallyloom.functions.money import total_or_zero
from tallyloom.operators.joins import join_on_id, union_all
from tallyloom.sources.star import StarSchema
from tallyloom.storage.layer import Layer


class _Rule(NamedTuple):
    """A constraint on grouped rows: `rows` names the count column, `broken` flags violations."""

    table: str
    name: str
    rows: str
    broken: Column


def audit_constraints(warehouse: Layer) -> DataFrame:
    """Count the rows violating primary, natural and foreign key constraints, per table and rule."""
    results_df = union_all(
        check(warehouse, entity)
        for entity in ENTITIES
        for check in (_check_ids, _check_keys)
    )
    return results_df.withColumn("passed", F.col("violating_rows") == 0)


def find_orphan_orders(star: StarSchema) -> DataFrame:
    """Return orphan fact rows, which all reports exclude, with their `missing` dimensions."""
    missing = concat_matching_labels(
        {entity.name: F.isnull(entity.stamp) for entity in DIMENSIONS}
    )
    orphans_df = star.orders(how="left").filter(
        ~all_not_null(entity.stamp for entity in DIMENSIONS)
    )
    return orphans_df.select("order_id", *ORDER.key, missing.alias("missing"))


def find_duplicate_orders(star: StarSchema) -> DataFrame:
    """Return order keys with multiple fact rows, and the turnover added by the extra rows.

    Reports count every row, whether it is a second purchase that day or was loaded twice.
    """
    keys_df = star.fact.groupBy(*ORDER.key).agg(
        F.min("order_id").alias("first_order_id"), F.count("*").alias("row_count")
    )
    dup_count = F.col("row_count") - 1
    priced_df = join_on_id(
        keys_df.filter(dup_count > 0), star.dimension(PRODUCT), PRODUCT.id, "left"
    )
    turnover = total_or_zero(F.col("product_price") * dup_count)
    return priced_df.select(*keys_df.columns, turnover.alias("repeated_turnover"))


def _check_ids(warehouse: Layer, entity: Entity) -> DataFrame:
    """Check primary and foreign keys, aggregating a union of both to avoid a join."""
    table = entity.table.name
    is_null_id = F.isnull(entity.id)
    id_count = F.col("own")
    ids_df = warehouse.read(entity.table).select(entity.id, F.lit(1).alias("own"))
    rules = [
        _Rule(table, "null_id", "own", is_null_id),
        _Rule(table, "repeated_id", "own", ~is_null_id & (id_count > 1)),
    ]
    if entity is ORDER:
        return _evaluate_rules(
            ids_df.groupBy(entity.id).agg(*sum_columns("own")), rules
        )

    orders_df = warehouse.read(ORDER.table).select(entity.id, F.lit(1).alias("orders"))
    rules.append(
        _Rule(
            ORDER.table.name,
            f"missing_{entity.name}",
            "orders",
            is_null_id | id_count.isNull(),
        )
    )
    counts_df = (
        union_all([ids_df, orders_df])
        .groupBy(entity.id)
        .agg(*sum_columns("own", "orders"))
    )
    return _evaluate_rules(counts_df, rules)


def _check_keys(warehouse: Layer, entity: Entity) -> DataFrame:
    table = entity.table.name
    has_complete_key = all_not_null(entity.key)
    rules = [
        _Rule(table, "null_key", "count", ~has_complete_key),
        _Rule(table, "repeated_key", "count", has_complete_key & (F.col("count") > 1)),
    ]
    return _evaluate_rules(
        warehouse.read(entity.table).groupBy(*entity.key).count(), rules
    )


def _evaluate_rules(counts_df: DataFrame, rules: list[_Rule]) -> DataFrame:
    results = [
        F.struct(
            F.lit(rule.table).alias("table_name"),
            F.lit(rule.name).alias("rule"),
            F.zeroifnull(F.sum(rule.rows)).alias("row_count"),
            F.zeroifnull(F.sum(F.when(rule.broken, F.col(rule.rows)))).alias(
                "violating_rows"
            ),
        )
        for rule in rules
    ]
    return counts_df.agg(F.array(results).alias("results")).select(F.inline("results"))
