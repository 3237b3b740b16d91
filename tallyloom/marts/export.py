"""Export the star schema as a denormalized orders table for analysts and downstream marts."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyloom.entities import ENTITIES
from tallyloom.functions.dates import format_year_month
from tallyloom.schemas import ORDER_DETAIL, SOURCE_ROW
from tallyloom.sources.star import StarSchema
from tallyloom.storage.layer import Layer


def export_orders(marts: Layer, star: StarSchema) -> int:
    """Publish the orders by month, overwriting any previous export, and return the row count."""
    orders = star.wide_orders().select(
        *SOURCE_ROW,
        "diff_order_date",
        format_year_month("order_month").alias("report_period"),
        F.greatest(*(entity.stamp for entity in ENTITIES)).alias("last_load_dttm"),
    )
    # Repartitioning these wide rows by month would shuffle several times the stored data size.
    marts.clear(ORDER_DETAIL)
    write_result = marts.append(ORDER_DETAIL, orders)
    marts.commit()
    return write_result.row_counts[ORDER_DETAIL]
