"""Read access to the warehouse star schema: the order fact table and its three dimensions."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.entities import CRAFTSMAN, CUSTOMER, DIMENSIONS, ORDER, PRODUCT, Entity
from tallyloom.functions.dates import month_start, timestamp_ntz_literal
from tallyloom.operators.id_sets import filter_by_ids
from tallyloom.operators.joins import salted_join_on_id, join_on_id
from tallyloom.schemas import REMOVED_DUPLICATES
from tallyloom.storage.layer import Layer

# Warehouse property keys for the summaries of an in-progress load and the last completed load.
UNFINISHED_LOAD_KEY = "unfinished_load"
LAST_LOAD_KEY = "last_load"

# Orders for a product mostly share a craftsman, so they stay adjacent and their repeated strings
# compress well in the craftsman shuffle. The customer join breaks this locality, so it runs last,
# or first if the job then groups by craftsman.
_JOIN_ORDER = (PRODUCT, CRAFTSMAN, CUSTOMER)
_JOIN_ORDER_WITHOUT = {CRAFTSMAN: (CUSTOMER, PRODUCT)}


@dataclass(frozen=True)
class StarSchema:
    """A consistent snapshot of the fact table and its three dimensions.

    `removed` logs rows deleted by repairs and merges. `half_loaded` means a load has yet to publish
    its orders. `changed_only` means the last load updated timestamps only on changed rows.
    """

    fact: DataFrame
    dimensions: dict[Entity, DataFrame]
    removed: DataFrame | None = None
    half_loaded: bool = False
    changed_only: bool = False

    @classmethod
    def of(cls, warehouse: Layer) -> StarSchema:
        """Build a snapshot from the layer's current tables."""
        return cls(
            warehouse.read(ORDER.table),
            {dimension: warehouse.read(dimension.table) for dimension in DIMENSIONS},
            (
                warehouse.read(REMOVED_DUPLICATES)
                if warehouse.holds(REMOVED_DUPLICATES)
                else None
            ),
            half_loaded=UNFINISHED_LOAD_KEY in warehouse.properties,
            changed_only=warehouse.properties.get(LAST_LOAD_KEY, {}).get(
                "changed_only", False
            ),
        )

    @classmethod
    def read(cls, spark: SparkSession, warehouse_dir: str) -> StarSchema:
        """Read a warehouse written by the load job, or a directory of plain Parquet tables."""
        return cls.of(Layer(spark, warehouse_dir))

    def with_fact(self, fact_df: DataFrame) -> StarSchema:
        """Return a copy with the fact table replaced."""
        return replace(self, fact=fact_df)

    def created_between(self, first_month: str, last_month: str) -> StarSchema:
        """Filter to orders created between two YYYY-MM months, inclusive."""
        start, end = (
            F.to_date(F.lit(f"{month}-01")) for month in (first_month, last_month)
        )
        in_range = F.col("order_created_date").between(start, F.last_day(end))
        return self.with_fact(self.fact.filter(in_range))

    def stamped_until(self, cutoff_date: date) -> StarSchema:
        """Filter to rows loaded on or before `cutoff_date`; an order needs all four rows to qualify."""
        within_cutoff = F.col("load_dttm") < timestamp_ntz_literal(
            cutoff_date + timedelta(days=1)
        )
        dimensions = {
            entity: df.filter(within_cutoff) for entity, df in self.dimensions.items()
        }
        return replace(
            self, fact=self.fact.filter(within_cutoff), dimensions=dimensions
        )

    def stamped_by_day(self) -> StarSchema:
        """Cast load timestamps to dates to reduce shuffle size."""
        load_date = {"load_dttm": F.col("load_dttm").cast("date")}
        dimensions = {
            entity: df.withColumns(load_date) for entity, df in self.dimensions.items()
        }
        return replace(
            self, fact=self.fact.withColumns(load_date), dimensions=dimensions
        )

    def without_bookkeeping(self) -> StarSchema:
        """Set order IDs and load timestamps to null to avoid shuffling their values."""
        null_timestamp = {"load_dttm": F.lit(None).cast("timestamp_ntz")}
        dimensions = {
            entity: df.withColumns(null_timestamp)
            for entity, df in self.dimensions.items()
        }
        fact_df = self.fact.withColumns(
            null_timestamp | {ORDER.id: F.lit(None).cast("bigint")}
        )
        return replace(self, fact=fact_df, dimensions=dimensions)

    def of_owners(self, entity: Entity, ids_df: DataFrame) -> StarSchema:
        """Filter the fact table and the customer or craftsman dimension to the IDs in `ids_df`."""
        dimension_df = filter_by_ids(self.dimensions[entity], ids_df, entity.id)
        fact_df = filter_by_ids(self.fact, ids_df, entity.id)
        return replace(
            self, fact=fact_df, dimensions=self.dimensions | {entity: dimension_df}
        )

    def dimension(self, entity: Entity) -> DataFrame:
        """Return a dimension with its load timestamp renamed for joining, e.g. `customer_load_dttm`."""
        return self.dimensions[entity].withColumnRenamed("load_dttm", entity.stamp)

    def known(self, df: DataFrame, entity: Entity) -> DataFrame:
        """Keep rows whose ID exists in the dimension. Intended for aggregates with few rows per ID."""
        return df.join(self.dimensions[entity].select(entity.id), entity.id)

    def orders(self, *, without: Entity | None = None, how: str = "inner") -> DataFrame:
        """Join the fact table to the dimensions, including their attributes and load timestamps.

        Adds `order_month` (first day of the creation month) and `diff_order_date` (days to
        completion). Jobs that aggregate by customer or craftsman can exclude that dimension with
        `without` and join it after aggregating, which saves a shuffle of the fact table.
        """
        orders_df = self.fact.withColumnRenamed("load_dttm", ORDER.stamp)
        for entity in _JOIN_ORDER_WITHOUT.get(without, _JOIN_ORDER):
            if entity is not without:
                orders_df = join_on_id(
                    orders_df, self.dimension(entity), entity.id, how
                )
        return orders_df.withColumns(
            {
                "order_month": month_start("order_created_date"),
                "diff_order_date": F.datediff(
                    "order_completion_date", "order_created_date"
                ),
            }
        )

    def wide_orders(self, how: str = "inner") -> DataFrame:
        """Like `orders`, but salt the customer join to avoid skew in jobs that keep every column."""
        orders_df = self.orders(without=CUSTOMER, how=how)
        customers_df = self.dimension(CUSTOMER)
        return salted_join_on_id(
            orders_df, customers_df, CUSTOMER.id, self.fact, ORDER.id, how
        )
