"""Random test tables drawn from small pools of edge-case values to force collisions."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from random import Random

from tallyloom.entities import DIMENSIONS, ORDER
from tallyloom.schemas import Table
from tests.support.marketplace import TABLES

_IDS = [-(2**62), -3, -1, 0, 1, 2, 3, 5, 8, 2**31, 2**40, 2**62]
_TEXTS = ["", " ", "A", "a", "İ\x00'", "ΑΣ"]
_DAYS = [
    date(2024, *day) for day in ((2, 29), (5, 5), (7, 1), (9, 1), (11, 30), (12, 31))
]
_TIMESTAMPS = [
    datetime(1890, 5, 5),
    datetime(1900, 1, 1),
    *[datetime(2023, 3, 3)] * 8,
    datetime(2024, 12, 10),
    datetime(2024, 12, 14, 23, 59, 59),
    datetime(2024, 12, 16, 1),
    datetime(2025, 1, 1, 3),
    datetime(2031, 1, 1),
]
_PRICES = [*["0.00", "-0.05", "0.01", "5.00"] * 3, "9999999999999.99"]

# Candidate values by column name suffix; the first matching suffix is used.
_VALUES_BY_SUFFIX = {
    "_id": _IDS,
    "load_dttm": _TIMESTAMPS,
    "created_date": [date(1969, 12, 31), *_DAYS],
    "completion_date": [date.min, date.max, *_DAYS[2:4], None, None],
    "birthday": [*[date.min, date(1900, 1, 1), date(1980, 1, 1), date.max] * 3, None],
    "status": ["created", "in progress", "delivery", "done", "Done", "done ", "", None],
    "price": [*map(Decimal, _PRICES), None],
    "type": ["", "overall", "a,b", "null", None],
    "description": [*_TEXTS[:2] * 6, None],
    "": [*_TEXTS * 2, None],
}


def random_rows(seed: int) -> dict[str, list[dict]]:
    """Generate random rows for every table.

    Only primary keys are unique, and only ids, load timestamps and creation dates are never null.
    """
    rng = Random(seed)
    tables = {table.name: _generate_table_rows(table, rng) for table in TABLES}
    tables["src1_orders_wide"] += [
        _generate_order_update(row, tables, rng) for row in tables["f_order"][::2]
    ]
    return tables


def _generate_table_rows(table: Table, rng: Random) -> list[dict]:
    ids = (
        range(-100, 300)
        if "order_id" in table.columns
        else rng.sample(_IDS, len(_IDS) - 1)
    )
    rows = [
        {name: rng.choice(_candidate_values(name)) for name in table.columns}
        for _ in ids
    ]
    if table.primary_key:
        return [row | {table.primary_key: row_id} for row, row_id in zip(rows, ids)]
    return rows + rng.sample(rows, len(rows) // 4)


def _generate_order_update(
    existing_order: dict, tables: dict[str, list[dict]], rng: Random
) -> dict:
    """Generate a source row for an existing warehouse order, with new random attributes."""
    row = existing_order | {
        name: rng.choice(_candidate_values(name)) for name in ORDER.attributes
    }
    for dimension in DIMENSIONS:
        by_id = {
            dim_row[dimension.id]: dim_row for dim_row in tables[dimension.table.name]
        }
        row |= by_id.get(existing_order[dimension.id], {})
    return row


def _candidate_values(column: str) -> list:
    return next(
        values
        for suffix, values in _VALUES_BY_SUFFIX.items()
        if column.endswith(suffix)
    )
