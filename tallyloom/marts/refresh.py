"""Full builds, incremental refreshes and backfills of a mart.

A refresh commits twice: first the mart, then its load date. If it fails in between, the next run
finds the same delta, recomputes the same rows, detects no changes and only records the date.
Stored measures are replaced rather than incremented, so retries cannot double-count.
"""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass
from datetime import date

from tallyloom.concurrency import run_in_parallel
from tallyloom.functions.dates import periods_between
from tallyloom.marts.delta import Delta, find_affected_entities
from tallyloom.marts.load_dates import (
    append_load_dates,
    get_last_load_date,
    get_next_load_date,
)
from tallyloom.marts.mart import Mart
from tallyloom.marts.publish import (
    ACTIONS,
    record_initial_changes,
    replace_rows,
    recompute_entities,
    write_full_mart,
)
from tallyloom.operators.constraints import require_unique
from tallyloom.sources.star import StarSchema
from tallyloom.storage.layer import Layer
from tallyloom.storage.months import in_months
from tallyloom.storage.scratch import scratch_folder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshResult:
    """Summary of a refresh. `rows` holds the number of recomputed rows per action."""

    mart: str
    load_date_before: date
    delta_orders: int
    delta_owners: int
    load_date_written: date
    rows: dict[str, int]


def refresh(
    marts: Layer, mart: Mart, star: StarSchema, run_date: date
) -> RefreshResult:
    """Bring the mart up to date and record the load date. A missing mart is built in full."""
    summary = refresh_rows(marts, mart, star, run_date)
    marts.properties[f"last_refresh_of_{mart.table.name}"] = asdict(summary)
    append_load_dates(marts, mart.load_dates, summary.load_date_written)
    log.info("refreshed %s", summary)
    return summary


def rebuild(
    marts: Layer, mart: Mart, star: StarSchema, run_date: date
) -> RefreshResult:
    """Reset the mart and its load dates, then rebuild. Readers see the old mart until commit."""
    for table in mart.tables:
        marts.create(table)
    return refresh(marts, mart, star, run_date)


def refresh_rows(
    marts: Layer, mart: Mart, star: StarSchema, run_date: date
) -> RefreshResult:
    """Run the first refresh phase: publish the mart and compute, but do not save, the load date."""
    marts.create_if_missing(*mart.tables)
    last_load_date = get_last_load_date(marts, mart.load_dates)
    if mart.is_empty(marts):
        delta, owner_count, action_counts = _build_full(marts, mart, star)
    else:
        delta, owner_count, action_counts = _update_incremental(
            marts, mart, star, last_load_date
        )
    marts.commit()
    action_counts = dict.fromkeys(ACTIONS, 0) | action_counts
    next_load_date = get_next_load_date(star, delta, last_load_date, run_date)
    return RefreshResult(
        mart.table.name,
        last_load_date,
        delta.orders,
        owner_count,
        next_load_date,
        action_counts,
    )


def backfill(
    marts: Layer, mart: Mart, star: StarSchema, start_month: str, end_month: str
) -> dict[str, int]:
    """Recompute an inclusive YYYY-MM range, leaving other months and the load date unchanged."""
    months = periods_between(start_month, end_month)
    source_star = (
        star if mart.needs_history else star.created_between(months[0], months[-1])
    )
    recomputed = mart.rows_to_compare(source_star).filter(in_months(mart.table, months))
    marts.create_if_missing(*mart.tables)
    action_counts = replace_rows(
        marts, mart, mart.stored_rows(marts, months), recomputed
    )
    marts.commit()
    log.info(
        "backfilled %s from %s to %s: %s",
        mart.table.name,
        start_month,
        end_month,
        action_counts,
    )
    return action_counts


def _build_full(
    marts: Layer, mart: Mart, star: StarSchema
) -> tuple[Delta, int, dict[str, int]]:
    write_result = write_full_mart(marts, mart, star)
    rows = write_result.read()
    *_, owner_count = run_in_parallel(
        marts.spark,
        lambda: record_initial_changes(marts, mart, rows),
        lambda: require_unique(rows, ["id"], mart.table.name),
        lambda: rows.select(mart.owner.id).distinct().count(),
    )
    row_counts = write_result.row_counts
    action_counts = {
        "inserted": row_counts[mart.table],
        "rejected": row_counts[mart.rejects],
    }
    return Delta(**write_result.metrics), owner_count, action_counts


def _update_incremental(
    marts: Layer, mart: Mart, star: StarSchema, since: date
) -> tuple[Delta, int, dict[str, int]]:
    marts.clear(mart.changes)
    with scratch_folder(marts.spark) as scratch_dir:
        affected = find_affected_entities(star, since, mart.owner, scratch_dir)
        action_counts = (
            {}
            if affected.ids is None
            else recompute_entities(marts, mart, star, affected.ids)
        )
    return affected.delta, affected.with_changed_orders, action_counts
