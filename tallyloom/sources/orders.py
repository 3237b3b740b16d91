"""Definitions of the four order sources and readers that normalize them to a common schema."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom import schemas
from tallyloom.concurrency import run_in_parallel
from tallyloom.entities import DIMENSION_KEY_COLUMNS, ENTITIES, ORDER, SOURCE_ORDER_KEY
from tallyloom.functions.columns import all_not_null, null_column_names
from tallyloom.operators.joins import join_on_key, union_all
from tallyloom.schemas import SOURCE_ROW, Table
from tallyloom.sources.tables import Locations, validate_table_schemas, read_table


@dataclass(frozen=True)
class LookupTable:
    """A lookup that enriches orders. `on` holds the join keys; `supplies` names the entity it adds."""

    table: Table
    on: tuple[str, ...]
    supplies: str


@dataclass(frozen=True)
class Source:
    """An orders table and its lookup tables (`partners`). Adding a source only requires declaring one."""

    name: str
    orders: Table
    partners: tuple[LookupTable, ...] = ()

    @property
    def tables(self) -> tuple[Table, ...]:
        return (self.orders, *(lookup.table for lookup in self.partners))


SOURCE1 = Source("source1", schemas.SRC1_ORDERS_WIDE)
SOURCE2 = Source(
    "source2",
    schemas.SRC2_ORDERS_CUSTOMERS,
    (
        LookupTable(
            schemas.SRC2_MASTERS_PRODUCTS,
            ("product_id", "craftsman_id"),
            "product_craftsman",
        ),
    ),
)
SOURCE3 = Source(
    "source3",
    schemas.SRC3_ORDERS,
    (
        LookupTable(schemas.SRC3_CRAFTSMEN, ("craftsman_id",), "craftsman"),
        LookupTable(schemas.SRC3_CUSTOMERS, ("customer_id",), "customer"),
    ),
)
EXTERNAL = Source(
    "external",
    schemas.EXT_PRODUCTS_ORDERS,
    (LookupTable(schemas.EXT_CUSTOMERS, ("customer_id",), "customer"),),
)
SOURCES = (SOURCE1, SOURCE2, SOURCE3, EXTERNAL)

ALL_COLUMNS = tuple(SOURCE_ROW)
# Columns that identify an order and its state; excludes addresses, birthdays and product types.
ORDER_COLUMNS = (
    *(entity.id for entity in ENTITIES),
    *SOURCE_ORDER_KEY,
    *ORDER.attributes,
)


def read_enriched_orders(
    spark: SparkSession,
    locations: Locations,
    source: Source,
    columns: Sequence[str] = ALL_COLUMNS,
) -> DataFrame:
    """Join a source's orders to its lookup tables and return `source`, `columns` and `copies`.

    Unmatched orders are dropped, and an order matching two distinct lookup rows yields two rows.
    Lookup rows are deduplicated on the join keys and `columns`, with their counts in `copies`,
    to avoid join fan-out when a high-volume customer has duplicate rows.
    """
    orders_df = read_table(spark, locations, source.orders)
    copies = F.lit(1).cast("bigint")
    for lookup in source.partners:
        lookup_columns = [
            name for name in lookup.table.columns if name in (*lookup.on, *columns)
        ]
        grouped = read_table(spark, locations, lookup.table).groupBy(*lookup_columns)
        lookup_df = grouped.agg(F.count("*").alias(f"{lookup.supplies}_copies"))
        orders_df = join_on_key(orders_df, lookup_df, lookup.on)
        copies *= F.col(f"{lookup.supplies}_copies")
    return orders_df.select(
        F.lit(source.name).alias("source"), *columns, copies.alias("copies")
    )


def read_source_rows(
    spark: SparkSession,
    locations: Locations,
    sources: Sequence[Source] = SOURCES,
    columns: Sequence[str] = ALL_COLUMNS,
) -> DataFrame:
    """Read and union all sources, returning `source` and `columns` with source-system IDs.

    Raises if a column is missing or has the wrong type. Duplicate orders are kept: loads aggregate
    by key anyway, so deduplicating here would needlessly shuffle the widest rows of the run.
    """
    tables = [table for source in sources for table in source.tables]
    _, source_df = run_in_parallel(
        spark,
        lambda: validate_table_schemas(spark, locations, tables),
        lambda: union_all(
            read_enriched_orders(spark, locations, source, columns)
            for source in sources
        ),
    )
    return source_df.drop("copies")


def deduplicate_source_rows(source_df: DataFrame) -> DataFrame:
    """Deduplicate rows across sources on all 19 data columns, treating nulls as equal."""
    return source_df.drop("source").distinct()


def has_complete_keys() -> Column:
    """Return a predicate that all craftsman, product and customer key columns are non-null."""
    return all_not_null(DIMENSION_KEY_COLUMNS)


def with_null_key_names(source_df: DataFrame) -> DataFrame:
    """Add `null_columns`, listing each row's null key columns, for the quarantine table."""
    return source_df.withColumn(
        "null_columns", null_column_names(DIMENSION_KEY_COLUMNS)
    )


def find_null_key_rows(source_df: DataFrame) -> DataFrame:
    """Return distinct rows whose null keys prevent a warehouse match, with `null_columns` added."""
    return with_null_key_names(source_df.filter(~has_complete_keys()).distinct())
