"""Merge-on-read patches for updating a few rows of a large table without rewriting it.

Changed rows go to a small patch table, each with a `patch` sequence number and a `deleted` flag.
Readers resolve each primary key to its latest patch, falling back to the base table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.operators.id_sets import build_id_set, exclude_ids
from tallyloom.schemas import Table


def patch_table(table: Table) -> Table:
    """Return the patch table definition for `table`. Its key is unique within each patch."""
    columns = table.columns | {"patch": "bigint", "deleted": "boolean"}
    return Table(f"{table.name}_patches", columns, table.primary_key)


def apply_patches(
    table: Table, base_df: DataFrame, patches_df: DataFrame, patch_row_count: int
) -> DataFrame:
    """Merge patches into the base rows. Only keys are shuffled, provided they fit in an id set."""
    key = table.primary_key
    is_outdated = F.col("patch") < F.max("patch").over(Window.partitionBy(key))
    outdated_df = (
        patches_df.withColumn("_outdated", is_outdated)
        .filter("_outdated")
        .select(key, "patch")
    )
    latest_df = exclude_ids(
        patches_df, build_id_set(outdated_df, key, patch_row_count), key
    ).filter(~F.col("deleted"))
    unchanged_df = exclude_ids(
        base_df, build_id_set(patches_df.select(key), key, patch_row_count), key
    )
    return unchanged_df.union(latest_df.select(*table.columns))


def apply_patches_sql(table: Table, base_sql: str, patches_sql: str) -> str:
    """Build the view SQL equivalent to `apply_patches` from the base and patch queries."""
    key = table.primary_key
    columns = ", ".join(table.columns)
    return f"""
        WITH patches AS ({patches_sql})
        SELECT {columns} FROM ({base_sql}) ANTI JOIN patches USING ({key})
        UNION ALL
        SELECT {columns}
        FROM (SELECT *, max(patch) OVER (PARTITION BY {key}) AS latest FROM patches)
        WHERE patch = latest AND NOT deleted"""
