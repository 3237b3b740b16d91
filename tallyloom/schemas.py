"""Schemas and constraints for all input and output tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, columns with their Spark types, and constraints.

    A `monthly` table is partitioned by report period (the order creation month) and must list
    the column that determines the period in `required`. Data files are sorted by the
    `clustered_by` ID column, so selective ID lookups can skip most files.
    """

    name: str
    columns: dict[str, str]
    primary_key: str | None = None
    required: Sequence[str] = ()
    monthly: bool = False
    clustered_by: str | None = None


def to_ddl(columns: dict[str, str]) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def _id_columns(*entities: str) -> dict[str, str]:
    return {f"{entity}_id": "bigint" for entity in entities}


def _person_columns(role: str) -> dict[str, str]:
    return {
        f"{role}_id": "bigint",
        f"{role}_name": "string",
        f"{role}_address": "string",
        f"{role}_birthday": "date",
        f"{role}_email": "string",
    }


def _exclude_columns(columns: dict[str, str], *names: str) -> dict[str, str]:
    return {name: data_type for name, data_type in columns.items() if name not in names}


_ORDER_STATE = {
    "order_created_date": "date",
    "order_completion_date": "date",
    "order_status": "string",
}
_ORDER = _id_columns("order") | _ORDER_STATE
_CRAFTSMAN = _person_columns("craftsman")
_CUSTOMER = _person_columns("customer")
_PRODUCT = {
    "product_id": "bigint",
    "product_name": "string",
    "product_description": "string",
    "product_type": "string",
    "product_price": "decimal(15,2)",
}
_LOAD_TIMESTAMP = {"load_dttm": "timestamp_ntz"}

# Common schema for all sources: an order with its craftsman, product and customer.
SOURCE_ROW = _ORDER | _CRAFTSMAN | _PRODUCT | _CUSTOMER

# Sources

SRC1_ORDERS_WIDE = Table("src1_orders_wide", SOURCE_ROW)
SRC2_MASTERS_PRODUCTS = Table("src2_masters_products", _PRODUCT | _CRAFTSMAN)
SRC2_ORDERS_CUSTOMERS = Table(
    "src2_orders_customers", _ORDER | _id_columns("craftsman", "product") | _CUSTOMER
)
SRC3_ORDERS = Table(
    "src3_orders",
    _ORDER | _id_columns("craftsman") | _PRODUCT | _id_columns("customer"),
)
SRC3_CRAFTSMEN = Table("src3_craftsmen", _CRAFTSMAN)
SRC3_CUSTOMERS = Table("src3_customers", _CUSTOMER)
EXT_PRODUCTS_ORDERS = Table(
    "ext_products_orders", _ORDER | _CRAFTSMAN | _PRODUCT | _id_columns("customer")
)
EXT_CUSTOMERS = Table("ext_customers", _CUSTOMER)

# Staging and quarantine

_SOURCE = {"source": "string"}
UNIFIED_SOURCE_ROWS = Table("unified_source_rows", SOURCE_ROW)
STAGED_SOURCE_ROWS = Table("staged_source_rows", _SOURCE | SOURCE_ROW)
NULL_KEY_ROWS = Table(
    "null_key_rows", _SOURCE | SOURCE_ROW | {"null_columns": "string"}
)

_RESOLVED_ORDER = (
    _id_columns("source_order", "product", "craftsman", "customer") | _ORDER_STATE
)
STAGED_ORDERS = Table("staged_orders", _RESOLVED_ORDER)
UNRESOLVED_ORDERS = Table(
    "unresolved_orders", _RESOLVED_ORDER | {"unknown_keys": "string"}
)

# Warehouse

D_CRAFTSMAN = Table(
    "d_craftsman",
    _CRAFTSMAN | _LOAD_TIMESTAMP,
    "craftsman_id",
    required=("craftsman_id", "load_dttm"),
)
D_PRODUCT = Table(
    "d_product",
    _PRODUCT | _LOAD_TIMESTAMP,
    "product_id",
    required=("product_id", "load_dttm"),
)
D_CUSTOMER = Table(
    "d_customer",
    _CUSTOMER | _LOAD_TIMESTAMP,
    "customer_id",
    required=("customer_id", "load_dttm"),
)
_FACT = (
    _id_columns("order", "product", "craftsman", "customer")
    | _ORDER_STATE
    | _LOAD_TIMESTAMP
)
F_ORDER = Table(
    "f_order",
    _FACT,
    "order_id",
    required=tuple(_exclude_columns(_FACT, "order_completion_date", "order_status")),
    monthly=True,
)
REMOVED_DUPLICATES = Table(
    "removed_duplicates",
    {"table_name": "string"} | _id_columns("removed", "kept") | _LOAD_TIMESTAMP,
)
_CUSTOMER_KEY = {"customer_name": "string", "customer_email": "string"}
MERGED_ACCOUNTS = Table(
    "merged_accounts", _id_columns("removed", "kept") | _CUSTOMER_KEY
)
ERASURE_REQUESTS = Table("erasure_requests", _CUSTOMER_KEY)
ERASED_CUSTOMERS = Table("erased_customers", _id_columns("customer"))
SUPPRESSED_KEYS = Table("suppressed_keys", {"key_digest": "binary"})

# Marts

_CUSTOMER_MONTH = {
    "id": "bigint",
    **_CUSTOMER,
    "customer_expenses": "decimal(15,2)",
    "platform_money": "bigint",
    "count_order": "bigint",
    "avg_price_order": "decimal(10,2)",
    "median_time_order_completed": "decimal(10,1)",
    "top_master": "string",
    "count_order_created": "bigint",
    "count_order_in_progress": "bigint",
    "count_order_delivery": "bigint",
    "count_order_done": "bigint",
    "count_order_not_done": "bigint",
    "report_period": "string",
}
CUSTOMER_REPORT = Table(
    "customer_report",
    _CUSTOMER_MONTH,
    "id",
    required=tuple(_exclude_columns(_CUSTOMER_MONTH, "median_time_order_completed")),
    monthly=True,
)

CRAFTSMAN_REPORT = Table(
    "craftsman_report",
    {
        "id": "bigint",
        "craftsman_id": "bigint",
        "report_period": "string",
        "craftsman_name": "string",
        "craftsman_money": "decimal(38,2)",
        "platform_money": "bigint",
        "avg_price_order": "decimal(15,2)",
        "median_time_order_completed": "decimal(10,1)",
        "count_order": "bigint",
        "count_customer": "bigint",
        "count_order_done": "bigint",
        "top_product_type": "string",
    },
    "id",
    required=("id", "craftsman_id", "report_period", "count_order", "count_customer"),
    monthly=True,
)

_LOAD_DATE = {"id": "bigint", "load_dttm": "date"}
LOAD_DATES = Table("load_dates", _LOAD_DATE, "id", required=tuple(_LOAD_DATE))
CRAFTSMAN_LOAD_DATES = Table(
    "craftsman_load_dates", _LOAD_DATE, "id", required=tuple(_LOAD_DATE)
)

ORDER_DETAIL = Table(
    "order_detail",
    SOURCE_ROW
    | {
        "diff_order_date": "int",
        "report_period": "string",
        "last_load_dttm": "timestamp_ntz",
    },
    "order_id",
    required=("order_id", "report_period"),
    monthly=True,
)
CUSTOMER_SKETCHES = Table(
    "customer_sketches",
    {
        "report_period": "string",
        "product_type": "string",
        "count_order": "bigint",
        "customers": "binary",
    },
)

# Streaming tables

_DIGEST = {"row_digest": "binary"}
STREAMED_SOURCE_ROWS, STREAMED_NULL_KEY_ROWS = (
    Table(
        f"streamed_{name}",
        table.columns | _DIGEST,
        None,
        ("order_created_date",),
        monthly=True,
    )
    for name, table in (
        ("source_rows", STAGED_SOURCE_ROWS),
        ("null_key_rows", NULL_KEY_ROWS),
    )
)
RECEIVED_ORDERS, RECEIVED_CUSTOMERS = (
    Table(f"received_{name}", table.columns | _DIGEST, clustered_by="customer_id")
    for name, table in (("orders", EXT_PRODUCTS_ORDERS), ("customers", EXT_CUSTOMERS))
)
STREAMED_ORDER_STATES = Table(
    "streamed_order_states",
    _RESOLVED_ORDER,
    required=("order_created_date",),
    monthly=True,
)
STREAMED_FACT = Table("streamed_fact", _FACT, clustered_by="customer_id")
LOAD_ACTIVITY = Table(
    "load_activity",
    {
        "load_date": "date",
        "count_order": "bigint",
        "count_order_done": "bigint",
        "count_order_not_done": "bigint",
        "oldest_created_date": "date",
        "seven_day_orders": "bigint",
    },
)
_OPEN_ORDER = _id_columns("order", "customer") | {
    "order_created_date": "date",
    "order_status": "string",
    "age_days": "int",
}
OVERDUE_ORDERS = Table("overdue_orders", _OPEN_ORDER)
RECENT_OPEN_ORDERS = Table("recent_open_orders", _OPEN_ORDER)
