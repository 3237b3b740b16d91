"""Monthly mart definition and table creation."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.entities import Entity
from tallyloom.functions.columns import null_column_names
from tallyloom.operators.joins import union_all
from tallyloom.schemas import Table
from tallyloom.sources.star import StarSchema
from tallyloom.storage.layer import Layer
from tallyloom.storage.months import in_months

MART_NAMESPACE = "marts"


@dataclass(frozen=True, eq=False)
class Mart:
    """A report with one row per `owner` and month, derived only from that owner's orders.

    The owner is the entity being reported on: the customer or the craftsman. `compute` builds the
    rows from a star schema. Set `needs_history` if a measure depends on other months. A row with a
    null in any `checked` column goes to the rejects table, so one invalid customer does not fail
    the run; values that overflow their type are computed as null. Set `wide` if rows cost more to
    shuffle than to store; each task then writes its own file for every month it holds.
    """

    table: Table
    load_dates: Table
    owner: Entity
    compute: Callable[[StarSchema], DataFrame]
    checked: tuple[str, ...]
    needs_history: bool = False
    wide: bool = False

    @property
    def key(self) -> list[str]:
        """The merge key that matches recomputed rows to stored rows."""
        return [self.owner.id, "report_period"]

    @cached_property
    def rejects(self) -> Table:
        """The quarantine table for invalid rows, with the failing columns in `bad_columns`."""
        columns = self.table.columns | {"bad_columns": "string"}
        return Table(f"{self.table.name}_rejects", columns, "id")

    @cached_property
    def changes(self) -> Table:
        """The change table, which records the last refresh's action for each recomputed row."""
        columns = {name: self.table.columns[name] for name in self.key}
        return Table(f"{self.table.name}_changes", columns | {"action": "string"})

    @property
    def destinations(self) -> tuple[Table, Table]:
        """The target tables for valid and invalid rows, in that order."""
        return self.table, self.rejects

    @property
    def tables(self) -> tuple[Table, ...]:
        return (self.table, self.load_dates, self.rejects, self.changes)

    def is_empty(self, marts: Layer) -> bool:
        """Return whether both the mart table and its rejects table are empty."""
        return all(map(marts.is_empty, self.destinations))

    def rows(self, star: StarSchema) -> DataFrame:
        """Compute all rows, valid and invalid, with their `bad_columns`."""
        return self.compute(star).withColumn(
            "bad_columns", null_column_names(self.checked)
        )

    def rows_to_compare(self, star: StarSchema) -> DataFrame:
        """Compute `rows` without the ids and load timestamps that only the initial build needs."""
        return self.rows(star.without_bookkeeping())

    def stored_rows(
        self, marts: Layer, months: Collection[str] | None = None
    ) -> DataFrame:
        """Read the published and rejected rows, with their `bad_columns`."""
        published = marts.read(self.table, months).withColumn("bad_columns", F.lit(""))
        rejected = marts.read(self.rejects)
        if months is not None:
            rejected = rejected.filter(in_months(self.table, months))
        return union_all([published, rejected])


def is_valid_row() -> Column:
    """Return a predicate that is true for computed rows that pass validation."""
    return F.col("bad_columns") == ""


def bootstrap(marts: Layer, mart: Mart, reset: bool = False) -> None:
    """Create any missing mart tables. With `reset`, drop and recreate all of them."""
    if reset:
        for table in mart.tables:
            marts.create(table)
    else:
        marts.create_if_missing(*mart.tables)
    marts.commit()


def get_mart_views(mart: Mart, namespace: str = MART_NAMESPACE) -> dict[str, Table]:
    """Map view names to the report and load-date tables, for use with `publish`."""
    view_name = f"{mart.table.name}_datamart"
    return {
        f"{namespace}.{view_name}": mart.table,
        f"{namespace}.load_dates_{view_name}": mart.load_dates,
    }


def describe_table(marts: Layer, table: Table) -> DataFrame:
    """Return one row with the stored table's name, comma-separated column names and row count."""
    return marts.read(table).select(
        F.lit(table.name).alias("table_name"),
        F.lit(",".join(marts.definition(table).columns)).alias("column_list"),
        F.count("*").alias("row_count"),
    )
