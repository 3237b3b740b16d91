"""The load-date table: one row per refresh, holding the watermark for the next one.

Watermarks are dates rather than timestamps, so rows loaded on the last day are selected again.
This adds a little work but is safe, because recomputing a customer is idempotent.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from tallyloom.functions.columns import stack_rows
from tallyloom.functions.dates import date_literal
from tallyloom.marts.delta import Delta, compute_delta_stats
from tallyloom.schemas import Table
from tallyloom.sources.star import StarSchema
from tallyloom.storage.layer import Layer

# Watermark for a mart that has never been refreshed, early enough to select all rows.
INITIAL_LOAD_DATE = date(1900, 1, 1)


def get_latest_dimension_date(delta: Delta, last: date, run_date: date) -> date:
    """Return the delta's latest dimension load date, or `run_date` if the delta is empty."""
    return delta.newest_dimension or run_date


def get_latest_change_date(delta: Delta, last: date, run_date: date) -> date:
    """Return the delta's latest order or dimension load date, or `last` if the delta is empty.

    Intended for loads that timestamp only changed rows, where orders can change without any
    dimension changing. It never advances past a load that is timestamped but not yet published.
    """
    return max(delta.newest_order, delta.newest_dimension) if delta.orders else last


def get_next_load_date(
    star: StarSchema, delta: Delta, last: date, run_date: date
) -> date:
    """Return the next load date, using the strategy that matches the warehouse's load mode.

    The date does not advance during a partial load, because the pending orders will arrive with
    that load's earlier timestamp.
    """
    if star.half_loaded:
        return last
    strategy = (
        get_latest_change_date if star.changed_only else get_latest_dimension_date
    )
    return strategy(delta, last, run_date)


def get_last_load_date(marts: Layer, table: Table) -> date:
    """Return the maximum stored date, so appending an older one never rewinds the watermark."""
    if marts.is_empty(table):
        return INITIAL_LOAD_DATE
    return marts.read(table).orderBy("load_dttm", ascending=False).first()["load_dttm"]


def append_load_dates(marts: Layer, table: Table, *load_dates: date) -> None:
    """Append the load dates with new ids and commit."""
    dates_with_ids = enumerate(load_dates, marts.last_id(table) + 1)
    rows = [
        (F.lit(row_id).cast("bigint"), date_literal(load_date))
        for row_id, load_date in dates_with_ids
    ]
    single_row = marts.spark.range(1, numPartitions=1)
    marts.append(table, single_row.select(stack_rows(("id", "load_dttm"), rows)))
    marts.commit()


def advance_load_date(
    marts: Layer, table: Table, star: StarSchema, run_date: date
) -> tuple[date, Delta, date]:
    """Advance the load date past the current delta, for a consumer that has already processed it.

    Returns the previous load date, the delta and the appended load date.
    """
    last_load_date = get_last_load_date(marts, table)
    delta = compute_delta_stats(star, last_load_date)
    next_load_date = get_next_load_date(star, delta, last_load_date, run_date)
    append_load_dates(marts, table, next_load_date)
    return last_load_date, delta, next_load_date
