"""Exclusion rules that stop later loads from undoing customer erasures and account merges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.entities import CUSTOMER, Entity
from tallyloom.functions.columns import all_not_null, sha256_columns
from tallyloom.operators.joins import broadcast_if_small, join_on_key, union_all
from tallyloom.operators.merge import find_new_keys
from tallyloom.schemas import MERGED_ACCOUNTS, SUPPRESSED_KEYS
from tallyloom.storage.layer import Layer


def exclude_erased_customers(df: DataFrame, warehouse: Layer) -> DataFrame:
    """Filter out rows whose customer key is on the warehouse's suppression list."""
    if not warehouse.holds(SUPPRESSED_KEYS) or not set(CUSTOMER.key) <= set(df.columns):
        return df
    hashed_df = df.withColumn("key_digest", sha256_columns(CUSTOMER.key))
    suppressed_df = warehouse.read(SUPPRESSED_KEYS)
    lookup_df = broadcast_if_small(suppressed_df, suppressed_df.count())
    return join_on_key(hashed_df, lookup_df, ["key_digest"], "left_anti").select(
        *df.columns
    )


def apply_exclusions(
    incoming_df: DataFrame, warehouse: Layer, entity: Entity
) -> DataFrame:
    """Return the rows to upsert, excluding erased customers and keys removed by account merges."""
    incoming_df = exclude_erased_customers(incoming_df, warehouse)
    if not _has_merges(warehouse, entity):
        return incoming_df
    removed_df = find_new_keys(
        warehouse.read(MERGED_ACCOUNTS), warehouse.read(entity.table), entity.key
    )
    return find_new_keys(incoming_df, removed_df, entity.key)


def get_lowest_ids(df: DataFrame, dimension: Entity) -> DataFrame:
    """Return the lowest id per fully non-null key, as earlier loads may have left duplicates."""
    grouped = df.filter(all_not_null(dimension.key)).groupBy(*dimension.key)
    return grouped.agg(F.min(dimension.id).alias(dimension.id))


def get_canonical_ids(warehouse: Layer, dimension: Entity) -> DataFrame:
    """Map each fully non-null key to its lowest id, or to the surviving id if that was merged."""
    dimension_df = warehouse.read(dimension.table)
    if not _has_merges(warehouse, dimension):
        return get_lowest_ids(dimension_df, dimension)
    all_accounts_df = union_all([dimension_df, warehouse.read(MERGED_ACCOUNTS)]).filter(
        all_not_null(dimension.key)
    )
    canonical_id = F.min_by(
        F.coalesce("kept_id", dimension.id), F.coalesce("removed_id", dimension.id)
    )
    return all_accounts_df.groupBy(*dimension.key).agg(canonical_id.alias(dimension.id))


def _has_merges(warehouse: Layer, entity: Entity) -> bool:
    return entity is CUSTOMER and warehouse.holds(MERGED_ACCOUNTS)
