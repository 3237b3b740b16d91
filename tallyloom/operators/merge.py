"""Upsert by natural key, implemented as a DataFrame transformation."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.entities import Entity
from tallyloom.functions.dates import timestamp_ntz_literal
from tallyloom.operators.joins import join_on_key, union_all
from tallyloom.operators.keys import with_surrogate_ids


def merge(
    target: DataFrame,
    source: DataFrame,
    entity: Entity,
    run_time: datetime,
    last_id: int,
    changed_only: bool = False,
    broadcast: bool = False,
) -> DataFrame:
    """Return `target` after upserting `source`, which must have unique, non-null keys.

    Matched target rows take the source attributes, including nulls, and have `load_dttm` set to
    `run_time` (with `changed_only`, only if a value differs). New keys are inserted with ids above
    `last_id`. Two columns are added: `action` is 'inserted', 'updated', 'unchanged' (matched but
    equal) or 'kept' (not matched), and `previous` holds the old attributes of an updated row.

    A full outer join would do this in one step, but Spark can neither broadcast it nor split its
    skewed partitions, and the target may have any number of duplicate or null keys. Set
    `broadcast` if `source` is known to be small enough; only matched keys are then shuffled.
    """
    load_timestamp = timestamp_ntz_literal(run_time)
    source = source.select(*entity.values)
    updates = F.broadcast(source) if broadcast else source
    existing = _update_matched_rows(
        target, updates, entity, load_timestamp, changed_only
    )

    candidates = existing.filter(F.col("action") != "kept") if broadcast else target
    new_rows = find_new_keys(source, candidates, entity.key)
    inserted = with_surrogate_ids(new_rows, entity.id, entity.key, last_id).withColumns(
        {"load_dttm": load_timestamp, "action": F.lit("inserted")}
    )
    return union_all([existing, inserted])


def merge_by_range(
    target: DataFrame,
    source: DataFrame,
    entity: Entity,
    run_time: datetime,
    last_id: int,
    changed_only: bool,
    leading: str,
) -> tuple[DataFrame, DataFrame]:
    """Return the existing and inserted rows of a `merge`, with one target shuffle instead of two.

    Both sides are range-partitioned by the key, with the `leading` column first, and the existing
    rows keep that order. The target rows for any single key must fit in one task.
    """
    load_timestamp = timestamp_ntz_literal(run_time)
    key = [leading, *(name for name in entity.key if name != leading)]
    updates = source.select(*key, F.struct(*entity.attributes).alias("_incoming"))
    key_window = Window.partitionBy(*key)
    window_columns = {
        "_new": F.first("_incoming", ignorenulls=True).over(key_window),
        "_stored": F.count(entity.id).over(key_window),
    }
    combined = (
        union_all([target, updates])
        .repartitionByRange(*key)
        .withColumns(window_columns)
    )
    # Both branches need the same columns so that Spark reuses the shuffle exchange.
    merged = _with_updated_values(combined, entity, load_timestamp, changed_only)
    existing = merged.filter(F.isnull("_incoming")).drop("_incoming", "_stored")
    unmatched = merged.filter(F.isnotnull("_incoming") & (F.col("_stored") == 0))
    new_rows = unmatched.select(
        *entity.values, F.coalesce("load_dttm", load_timestamp).alias("load_dttm")
    )
    inserted = with_surrogate_ids(new_rows, entity.id, entity.key, last_id)
    return existing, inserted.withColumn("action", F.lit("inserted"))


def find_new_keys(
    source: DataFrame, target: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows of a deduplicated `source` whose key is not in `target`.

    Avoids an anti join, which the optimiser may push below the deduplicating aggregation. All
    source rows of a hot key would then be shuffled to one task.
    """
    existing_keys = target.select(*key).distinct().withColumn("_known", F.lit(True))
    return (
        source.join(existing_keys, list(key), "left")
        .filter(F.isnull("_known"))
        .drop("_known")
    )


def _update_matched_rows(
    target: DataFrame,
    source: DataFrame,
    entity: Entity,
    load_timestamp: Column,
    changed_only: bool,
) -> DataFrame:
    updates = source.select(*entity.key, F.struct(*entity.attributes).alias("_new"))
    joined = join_on_key(target, updates, entity.key, "left")
    return _with_updated_values(joined, entity, load_timestamp, changed_only)


def _with_updated_values(
    df: DataFrame, entity: Entity, load_timestamp: Column, changed_only: bool
) -> DataFrame:
    # Struct comparison checks all attributes at once and is null-safe for each field.
    old_values = F.struct(*entity.attributes)
    new_values = F.col("_new")
    is_matched = new_values.isNotNull()
    is_changed = new_values != old_values
    needs_timestamp = is_changed if changed_only else is_matched

    columns = {
        name: F.when(is_matched, new_values[name]).otherwise(F.col(name))
        for name in entity.attributes
    }
    columns["load_dttm"] = F.when(needs_timestamp, load_timestamp).otherwise(
        F.col("load_dttm")
    )
    columns["action"] = (
        F.when(is_changed, "updated").when(is_matched, "unchanged").otherwise("kept")
    )
    columns["previous"] = F.when(is_changed, old_values)
    return df.withColumns(columns).drop("_new")
