"""Nightly pipeline: load the sources into the warehouse, then refresh the marts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import SparkSession

from tallyloom.marts.customer_report import CUSTOMER_MART
from tallyloom.marts.mart import Mart, get_mart_views
from tallyloom.marts.refresh import RefreshResult, refresh
from tallyloom.sources.star import StarSchema
from tallyloom.sources.tables import Locations
from tallyloom.storage.layer import Layer
from tallyloom.warehouse.load import WAREHOUSE_NAMESPACE, Load, load_warehouse


@dataclass(frozen=True)
class NightlyRun:
    """Result of a nightly run: the warehouse load, the mart layer and one refresh per report."""

    load: Load
    marts: Layer
    refreshes: list[RefreshResult]

    @property
    def summary(self) -> dict:
        return {
            "load": self.load.summary,
            "refreshes": [asdict(result) for result in self.refreshes],
        }


def run_nightly(
    spark: SparkSession,
    source_tables: Locations,
    warehouse_dir: str,
    mart_dir: str,
    run_time: datetime,
    *,
    initial_dir: str | None = None,
    changed_only: bool = False,
    reports: Sequence[Mart] = (CUSTOMER_MART,),
    publish: bool = False,
) -> NightlyRun:
    """Load the warehouse, then refresh `reports` from the loaded tables.

    An interrupted run can be resumed at any point by rerunning it with the same arguments. If
    `publish` is set, the results are exposed to SQL users in the `dwh` and `marts` namespaces.
    """
    load = load_warehouse(
        spark,
        source_tables,
        warehouse_dir,
        run_time,
        initial_dir=initial_dir,
        changed_only=changed_only,
        namespace=WAREHOUSE_NAMESPACE if publish else None,
    )
    star = StarSchema.of(load.warehouse)
    mart_layer = Layer(spark, mart_dir)
    if publish:
        for mart in reports:
            mart_layer.create_if_missing(*mart.tables)
            mart_layer.publish(get_mart_views(mart))
    refreshes = [refresh(mart_layer, mart, star, run_time.date()) for mart in reports]
    return NightlyRun(load, mart_layer, refreshes)
