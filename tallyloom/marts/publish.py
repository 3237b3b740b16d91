"""Write computed rows to a mart, either as an initial full load or as an incremental merge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.concurrency import parallel_map
from tallyloom.functions.columns import fingerprint_columns
from tallyloom.marts.delta import delta_metrics
from tallyloom.marts.mart import Mart, is_valid_row
from tallyloom.operators.id_sets import with_membership_flag, build_id_set
from tallyloom.operators.joins import union_all
from tallyloom.operators.keys import with_surrogate_ids
from tallyloom.schemas import Table
from tallyloom.sources.star import StarSchema
from tallyloom.storage.layer import Layer, WriteResult
from tallyloom.storage.months import repartition_by_month, in_months

ACTIONS = ("inserted", "updated", "unchanged", "rejected", "removed")


def write_full_mart(marts: Layer, mart: Mart, star: StarSchema) -> WriteResult:
    """Populate an empty mart and its rejects in one pass. The write metrics are `Delta` fields."""
    rows = (
        mart.rows(star)
        if mart.wide
        else repartition_by_month(mart.rows(star), mart.table)
    )
    return marts.append_split(
        rows, is_valid_row(), mart.table, mart.rejects, delta_metrics()
    )


def record_initial_changes(marts: Layer, mart: Mart, rows: DataFrame) -> None:
    """Record the rows written by `write_full_mart` in the change table as inserted or rejected."""
    action = F.when(is_valid_row(), "inserted").otherwise("rejected")
    marts.overwrite(mart.changes, rows.select(*mart.key, action.alias("action")))


def recompute_entities(
    marts: Layer, mart: Mart, star: StarSchema, owner_ids: DataFrame
) -> dict[str, int]:
    """Recompute the given owners from their full order history and return row counts per action."""
    recomputed = mart.rows_to_compare(star.of_owners(mart.owner, owner_ids))
    return replace_rows(marts, mart, mart.stored_rows(marts), recomputed, owner_ids)


def replace_rows(
    marts: Layer,
    mart: Mart,
    stored: DataFrame,
    recomputed: DataFrame,
    owner_ids: DataFrame | None = None,
) -> dict[str, int]:
    """Replace `stored`, a subset of the mart, with `recomputed` and return row counts per action.

    Existing rows keep their ids, even while rejected. The diff is saved as the mart's change
    table, and only changed rows are written, as a patch. If `owner_ids` is given, only those
    owners' stored rows are replaced.
    """
    metrics = {action: F.count_if(F.col("action") == action) for action in ACTIONS}
    metrics["without_id"] = F.count_if(F.isnull("id"))
    metrics |= {
        table.name: F.count_if(_is_table_change(mart, table))
        for table in mart.destinations
    }

    marts.clear(mart.changes)
    diff = compare(mart, stored, recomputed, owner_ids)
    extra_columns = ("id", "differs", "was_valid", "new_values")
    changes = marts.append(mart.changes, diff, metrics, extra_columns)
    _apply_changes(marts, mart, changes)
    return {action: changes.metrics[action] for action in ACTIONS}


def compare(
    mart: Mart,
    stored: DataFrame,
    recomputed: DataFrame,
    owner_ids: DataFrame | None = None,
) -> DataFrame:
    """Diff rows by key, returning the stored `id`, the `action` and, if changed, the `new_values`.

    Stored values are reduced to a fingerprint before the shuffle, and stored rows are filtered to
    `owner_ids` if given. Recomputed rows are already partitioned by owner and are not reshuffled.
    """
    value_columns = [
        name for name in mart.rejects.columns if name not in ("id", *mart.key)
    ]
    owner, month = map(F.col, mart.key)
    before = stored.select(
        *mart.key,
        "id",
        fingerprint_columns(value_columns).alias("old_print"),
        is_valid_row().alias("was_valid"),
    )
    if owner_ids is not None:
        # Avoid a semi join: the optimiser would push it down to the full-width rows.
        before = with_membership_flag(
            before, owner_ids, mart.owner.id, "is_theirs"
        ).filter("is_theirs")
    before = before.withColumnsRenamed(
        {mart.owner.id: "old_owner", "report_period": "old_month"}
    )
    after = recomputed.select(
        *mart.key,
        F.struct(*value_columns).alias("new"),
        fingerprint_columns(value_columns).alias("new_print"),
    )

    new_values = F.col("new")
    old_month = F.col("old_month")
    is_changed = ~F.equal_null("new_print", "old_print")
    action = (
        F.when(new_values.isNull(), "removed")
        .when(new_values["bad_columns"] != "", "rejected")
        .when(~F.col("was_valid").eqNullSafe(True), "inserted")
        .when(is_changed, "updated")
        .otherwise("unchanged")
    )
    # An equality predicate would make the month a join key and reshuffle both sides.
    join_condition = (owner == F.col("old_owner")) & month.between(old_month, old_month)
    return after.join(before, join_condition, "full").select(
        F.coalesce(owner, "old_owner").alias(mart.owner.id),
        F.coalesce(month, old_month).alias("report_period"),
        action.alias("action"),
        "id",
        is_changed.alias("differs"),
        "was_valid",
        F.when(is_changed, new_values).alias("new_values"),
    )


def with_last_action(marts: Layer, mart: Mart) -> DataFrame:
    """Return the mart with the last refresh's `action` for each row.

    `action` is 'inserted', 'updated' (recomputed, whether or not it changed) or 'kept'. A run
    recomputes whole owners or whole months, so a row was recomputed if both its owner and its month
    appear in the change table. This classifies the rows without shuffling them.
    """
    changes = marts.read(mart.changes)
    owner_key = mart.owner.id
    is_inserted = F.col("action") == "inserted"
    change_stats = changes.agg(
        F.count("*"), F.count_if(is_inserted), F.collect_set("report_period")
    )
    change_count, insert_count, months = change_stats.first()
    owner_ids = build_id_set(changes.select(owner_key), owner_key, change_count)
    inserted_keys = build_id_set(
        changes.filter(is_inserted).select(*mart.key), owner_key, insert_count
    )

    rows = with_membership_flag(
        marts.read(mart.table), owner_ids, owner_key, "owner_changed"
    )
    action = (
        F.when(F.col("is_new"), "inserted")
        .when(F.col("owner_changed") & in_months(mart.table, months), "updated")
        .otherwise("kept")
    )
    rows = with_membership_flag(rows, inserted_keys, owner_key, "is_new")
    return rows.select(*mart.table.columns, action.alias("action"))


def _is_table_change(mart: Mart, table: Table) -> Column:
    """Return a predicate for diff rows that insert, update or delete a row in `table`."""
    is_main_table = table is mart.table
    is_now_valid = F.col("new_values.bad_columns") == ""
    return F.col("differs") & (
        (F.col("was_valid") == is_main_table) | (is_now_valid == is_main_table)
    )


def _apply_changes(marts: Layer, mart: Mart, changes: WriteResult) -> None:
    """Patch the mart and rejects tables. A row that moves to one is deleted from the other."""
    changed_tables = [
        table for table in mart.destinations if changes.metrics[table.name]
    ]
    last_id = max(map(marts.last_id, mart.destinations))

    def patch_table(table: Table) -> None:
        # New rows of the other table are included in id assignment, but only their keys are needed.
        affects_table = _is_table_change(mart, table)
        new_values = F.when(affects_table, F.col("new_values")).alias("new_values")
        rows = changes.read().select(
            "id", *mart.key, affects_table.alias("due"), new_values
        )
        if changes.metrics["without_id"]:
            rows = _assign_missing_ids(rows, mart, last_id)
        rows = rows.filter("due").select("id", *mart.key, "new_values.*")
        marts.patch(
            table, rows, deleted=~is_valid_row().eqNullSafe(table is mart.table)
        )

    parallel_map(marts.spark, patch_table, changed_tables)


def _assign_missing_ids(rows: DataFrame, mart: Mart, last_id: int) -> DataFrame:
    """Fill null ids with surrogate ids above `last_id`, the maximum in the mart and its rejects."""
    new_rows = with_surrogate_ids(rows.filter(F.isnull("id")), "id", mart.key, last_id)
    return union_all([rows.filter(F.isnotnull("id")), new_rows])
