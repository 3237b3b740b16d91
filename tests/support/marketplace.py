"""Builders for small marketplace test datasets. All people, addresses and emails are synthetic."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyloom.entities import ENTITIES
from tallyloom.schemas import Table
from tallyloom.sources.orders import SOURCES

TABLES = [
    *(t for source in SOURCES for t in source.tables),
    *(e.table for e in ENTITIES),
]
DEFAULT_LOAD_TIME = datetime(2024, 1, 2, 2, 0)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "date": pa.date32(),
    "decimal(15,2)": pa.decimal128(15, 2),
    "timestamp_ntz": pa.timestamp("us"),
}


def _row(entity: str, entity_id: int, stamp: datetime, attributes: dict) -> dict:
    prefixed = {f"{entity}_{name}": value for name, value in attributes.items()}
    return {f"{entity}_id": entity_id, **prefixed, "load_dttm": stamp}


def _person(entity: str, entity_id: int, stamp: datetime, overrides: dict) -> dict:
    defaults = {
        "name": f"{entity.title()} {entity_id}",
        "address": f"{entity_id} Test Lane",
        "birthday": date(1980, 1, 1) + timedelta(days=entity_id % 5000),
        "email": f"{entity}{entity_id}@mail.example",
    }
    return _row(entity, entity_id, stamp, defaults | overrides)


def craftsman(
    craftsman_id: int, stamp: datetime = DEFAULT_LOAD_TIME, **overrides
) -> dict:
    return _person("craftsman", craftsman_id, stamp, overrides)


def customer(
    customer_id: int, stamp: datetime = DEFAULT_LOAD_TIME, **overrides
) -> dict:
    return _person("customer", customer_id, stamp, overrides)


def product(
    product_id: int,
    price: str | None = "10",
    stamp: datetime = DEFAULT_LOAD_TIME,
    **overrides,
) -> dict:
    defaults = {
        "name": f"Product {product_id}",
        "description": "Made by hand",
        "type": "toys",
    }
    return _row(
        "product",
        product_id,
        stamp,
        defaults | {"price": price and Decimal(price)} | overrides,
    )


def order(
    order_id: int,
    *dimension_rows: dict,
    on: str = "2024-01-01",
    days: int | None = None,
    status: str | None = "done",
    stamp: datetime = DEFAULT_LOAD_TIME,
) -> dict:
    """Build an order row with all its dimension columns; each table selects those in its schema."""
    created_date = date.fromisoformat(on)
    return {name: value for row in dimension_rows for name, value in row.items()} | {
        "order_id": order_id,
        "order_created_date": created_date,
        "order_completion_date": (
            None if days is None else created_date + timedelta(days=days)
        ),
        "order_status": status,
        "load_dttm": stamp,
    }


def as_arrow(table: Table, rows: list[dict]) -> pa.Table:
    schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in table.columns.items()]
    )
    return pa.Table.from_pylist(rows, schema)


def write_tables(
    output_dir: Path, base_dir: str | None = None, **rows: list[dict]
) -> str:
    """Write all twelve tables with the given rows, preceded by the rows in `base_dir` if set."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for table in TABLES:
        data = as_arrow(table, rows.pop(table.name, []))
        if base_dir:
            base_data = pq.read_table(f"{base_dir}/{table.name}.parquet").cast(
                data.schema
            )
            data = pa.concat_tables([base_data, data])
        pq.write_table(data, output_dir / f"{table.name}.parquet")
    assert not rows, f"unknown tables: {list(rows)}"
    return str(output_dir)


def write_stream_file(source_dir: Path, table: Table, rows: list[dict]) -> None:
    """Add a Parquet file to a table's streaming source directory."""
    table_dir = source_dir / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        as_arrow(table, rows), table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )
