"""The four warehouse entities and the natural keys that identify them across sources."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from tallyloom import schemas
from tallyloom.schemas import Table


@dataclass(frozen=True, eq=False)
class Entity:
    """A warehouse entity. Upserts match on its natural `key` and overwrite its `attributes`.

    String key columns are compared exactly, and a key containing a null never matches.
    """

    name: str
    table: Table
    key: tuple[str, ...]
    attributes: tuple[str, ...]

    @property
    def id(self) -> str:
        """The surrogate key column name."""
        return f"{self.name}_id"

    @property
    def values(self) -> tuple[str, ...]:
        """The natural key and attribute column names, in schema order."""
        return tuple(
            name for name in self.table.columns if name in self.key + self.attributes
        )

    @property
    def stamp(self) -> str:
        """The alias for this entity's `load_dttm` column in joins."""
        return f"{self.name}_load_dttm"

    @cached_property
    def changes(self) -> Table:
        """The change log table for existing rows whose load timestamp was set by the last upsert.

        Updated rows include their previous and current attribute values.
        """
        fields = ",".join(
            f"{name}:{self.table.columns[name]}" for name in self.attributes
        )
        version_columns = dict.fromkeys(("previous", "current"), f"struct<{fields}>")
        columns = {self.id: "bigint", "action": "string"} | version_columns
        return Table(f"{self.table.name}_changes", columns)


CRAFTSMAN = Entity(
    "craftsman",
    schemas.D_CRAFTSMAN,
    key=("craftsman_name", "craftsman_email"),
    attributes=("craftsman_address", "craftsman_birthday"),
)
# Price is part of the natural key: a price change inserts a new row, so past orders keep their price.
PRODUCT = Entity(
    "product",
    schemas.D_PRODUCT,
    key=("product_name", "product_description", "product_price"),
    attributes=("product_type",),
)
CUSTOMER = Entity(
    "customer",
    schemas.D_CUSTOMER,
    key=("customer_name", "customer_email"),
    attributes=("customer_address", "customer_birthday"),
)
ORDER = Entity(
    "order",
    schemas.F_ORDER,
    key=("product_id", "craftsman_id", "customer_id", "order_created_date"),
    attributes=("order_completion_date", "order_status"),
)

DIMENSIONS = (CRAFTSMAN, PRODUCT, CUSTOMER)
ENTITIES = (*DIMENSIONS, ORDER)

DIMENSION_KEY_COLUMNS = tuple(
    column for dimension in DIMENSIONS for column in dimension.key
)
# An order's natural key in the source systems, which have no warehouse surrogate keys.
SOURCE_ORDER_KEY = (*DIMENSION_KEY_COLUMNS, "order_created_date")
