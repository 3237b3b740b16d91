"""Audit metrics for a warehouse load, computed from the stored tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.entities import CRAFTSMAN, CUSTOMER, ENTITIES, ORDER, Entity
from tallyloom.functions.columns import fill_nulls_with_zero
from tallyloom.functions.dates import timestamp_ntz_literal
from tallyloom.operators.joins import union_all
from tallyloom.storage.layer import Layer
from tallyloom.warehouse.exclusions import get_lowest_ids
from tallyloom.warehouse.load import Load


def summarize_loaded_people(load: Load) -> DataFrame:
    """Return each loaded craftsman and customer with any prior id and before/after order counts."""
    fact_df = load.warehouse.read(ORDER.table)

    def summarize_role(role: Entity) -> DataFrame:
        upsert_result = load.upserts[role]
        name_column, email_column = role.key
        loaded_df = get_lowest_ids(
            upsert_result.read().filter(F.col("action") != "kept"), role
        )
        order_counts_df = fact_df.groupBy(role.id).agg(
            F.count(load.upserts[ORDER].prior_id).alias("orders_before"),
            F.count("*").alias("orders_after"),
        )
        return loaded_df.join(order_counts_df, role.id, "left").select(
            F.lit(role.name).alias("role"),
            F.col(name_column).alias("name"),
            F.col(email_column).alias("email"),
            upsert_result.prior_id.alias("prior_id"),
            *fill_nulls_with_zero("orders_before", "orders_after"),
        )

    return union_all(map(summarize_role, (CRAFTSMAN, CUSTOMER)))


def compare_states(before: Layer, after: Layer, run_time: datetime) -> DataFrame:
    """Count each table's rows, distinct ids, new rows, rows loaded at `run_time` and lost rows.

    A row counts as lost if its id is missing or now maps to a different natural key.
    """
    metrics = [
        F.count("new_key").alias("row_count"),
        F.count_distinct(F.when(F.isnotnull("new_key"), F.col("id"))).alias(
            "distinct_ids"
        ),
        F.count_if(F.isnull("old_key")).alias("new_rows"),
        F.count_if(F.col("load_dttm") == timestamp_ntz_literal(run_time)).alias(
            "stamped_rows"
        ),
        F.count_if(F.isnotnull("old_key") & ~F.equal_null("old_key", "new_key")).alias(
            "lost_rows"
        ),
    ]

    def compare_table(entity: Entity) -> DataFrame:
        row_id = F.col(entity.id).alias("id")
        natural_key = F.struct(*entity.key)
        before_df = before.read(entity.table).select(
            row_id, natural_key.alias("old_key")
        )
        after_df = after.read(entity.table).select(
            row_id, natural_key.alias("new_key"), "load_dttm"
        )
        table_name = F.lit(entity.table.name).alias("table_name")
        return after_df.join(before_df, "id", "full").agg(table_name, *metrics)

    return union_all(map(compare_table, ENTITIES))
