"""Detect warehouse changes since a load date.

An order has changed if its own row, or that of its craftsman, product or customer, has a load
timestamp later than midnight at the start of the load date.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.entities import CRAFTSMAN, CUSTOMER, DIMENSIONS, ORDER, PRODUCT, Entity
from tallyloom.functions.columns import alias_columns, any_of
from tallyloom.functions.dates import format_year_month, timestamp_ntz_literal
from tallyloom.operators.id_sets import build_id_set
from tallyloom.operators.joins import broadcast_if_small, join_on_id, union_all
from tallyloom.sources.star import StarSchema
from tallyloom.storage.scratch import materialize_observed


@dataclass(frozen=True)
class Delta:
    """The changed order count and the latest load dates, which are None if no orders changed."""

    orders: int
    newest_order: date | None
    newest_dimension: date | None


@dataclass(frozen=True)
class AffectedEntities:
    """The `ids` to recompute (None if there are none) and how many of them have changed orders."""

    ids: DataFrame | None
    with_changed_orders: int
    delta: Delta


def is_loaded_after(since: date, *entities: Entity) -> Column:
    """Check whether any entity's load timestamp is later than midnight at the start of `since`."""
    midnight = timestamp_ntz_literal(since)
    return any_of(F.col(entity.stamp) > midnight for entity in entities)


def get_changed_ids(star: StarSchema, dimension: Entity, since: date) -> DataFrame:
    """Return the ids of a dimension's changed rows, using predicate pushdown."""
    return (
        star.dimension(dimension)
        .filter(is_loaded_after(since, dimension))
        .select(dimension.id)
    )


def get_changed_orders(star: StarSchema, since: date) -> DataFrame:
    """Return the changed orders, joined to all three dimensions.

    A predicate spanning four tables cannot be pushed down, so orders are selected in two parts
    before the join. Orders whose own row changed are found with a pushed-down filter. The rest are
    matched against each dimension's changed ids, whose count only affects the join strategy.
    """
    changed_ids = {
        dimension: get_changed_ids(star, dimension, since) for dimension in DIMENSIONS
    }
    counts = (
        union_all(changed_ids.values())
        .agg(*(F.count(entity.id) for entity in changed_ids))
        .first()
    )
    is_fact_changed = F.col("load_dttm") > timestamp_ntz_literal(since)
    older_orders = star.fact.filter(~is_fact_changed)
    change_flags = [F.lit(False)]
    for (dimension, ids), count in zip(changed_ids.items(), counts):
        if count:
            flagged_ids = ids.withColumn(f"{dimension.name}_changed", F.lit(True))
            older_orders = join_on_id(
                older_orders,
                broadcast_if_small(flagged_ids, count),
                dimension.id,
                "left",
            )
            change_flags.append(F.col(f"{dimension.name}_changed"))
    changed_via_dimension = older_orders.filter(any_of(change_flags)).select(
        *star.fact.columns
    )
    return star.with_fact(
        star.fact.filter(is_fact_changed).union(changed_via_dimension)
    ).orders()


def get_delta_rows(star: StarSchema, since: date) -> DataFrame:
    """Return the changed orders with the customer report's inputs and all four load timestamps."""
    return get_changed_orders(star, since).select(
        "order_id",
        "customer_id",
        *CUSTOMER.values,
        "craftsman_id",
        "craftsman_name",
        "product_id",
        "product_price",
        "product_type",
        "diff_order_date",
        "order_status",
        format_year_month("order_month").alias("report_period"),
        *(entity.stamp for entity in (ORDER, CRAFTSMAN, CUSTOMER, PRODUCT)),
    )


def delta_metrics() -> dict[str, Column]:
    """Return expressions that compute the `Delta` fields from pre-aggregated changed orders."""
    return {
        "orders": F.zeroifnull(F.sum("count_order")),
        "newest_order": F.max("newest_order").cast("date"),
        "newest_dimension": F.max("newest_dimension").cast("date"),
    }


def compute_delta_stats(star: StarSchema, since: date) -> Delta:
    """Compute the delta's order count and latest load dates without materializing its orders."""
    totals = _aggregate_changed_orders(get_changed_orders(star, since)).agg(
        *alias_columns(delta_metrics())
    )
    return Delta(**totals.first().asDict())


def find_affected_entities(
    star: StarSchema, since: date, entity: Entity, scratch: str
) -> AffectedEntities:
    """Find the customers or craftsmen that a refresh must recompute.

    Includes ids removed by a repair after `since`, whose rows must be deleted from the mart. The
    ids are materialized in `scratch` and returned as an id set (see `build_id_set`).
    """
    affected = _aggregate_changed_orders(get_changed_orders(star, since), entity.id)
    if star.removed is not None:
        removed = star.removed.filter(
            (F.col("table_name") == entity.table.name)
            & (F.col("load_dttm") > timestamp_ntz_literal(since))
        )
        affected = union_all(
            [affected, removed.select(F.col("removed_id").alias(entity.id))]
        )

    metrics = {
        "ids": F.count("*"),
        "with_changed_orders": F.count("count_order"),
        "delta": F.struct(*alias_columns(delta_metrics())),
    }
    affected, observed = materialize_observed(affected, metrics, scratch)
    ids = (
        build_id_set(affected.select(entity.id), entity.id, observed["ids"])
        if observed["ids"]
        else None
    )
    return AffectedEntities(
        ids, observed["with_changed_orders"], Delta(**observed["delta"].asDict())
    )


def _aggregate_changed_orders(orders: DataFrame, *group_keys: str) -> DataFrame:
    return orders.groupBy(*group_keys).agg(
        F.count("*").alias("count_order"),
        F.max(ORDER.stamp).alias("newest_order"),
        F.max(F.greatest(*(entity.stamp for entity in DIMENSIONS))).alias(
            "newest_dimension"
        ),
    )
