"""Streaming upserts into warehouse tables. Late-arriving rows never overwrite newer ones."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyloom.concurrency import run_in_parallel
from tallyloom.entities import ORDER, Entity
from tallyloom.functions.dates import utc_now
from tallyloom.operators.joins import fits_broadcast, join_on_key
from tallyloom.schemas import STREAMED_ORDER_STATES, UNRESOLVED_ORDERS
from tallyloom.storage.layer import Layer
from tallyloom.storage.months import repartition_by_month, collect_order_months
from tallyloom.storage.scratch import materialize, scratch_folder
from tallyloom.streaming.sink import Sink
from tallyloom.warehouse.dimensions import current_versions
from tallyloom.warehouse.orders import is_resolved, latest_states, order_states
from tallyloom.warehouse.upsert import BatchExtent, adopt_initial_tables, upsert

Clock = Callable[[], datetime]


def upsert_dimension(
    orders: DataFrame, sink: Sink, dimension: Entity, clock: Clock = utc_now
) -> StreamingQuery:
    """Upsert a dimension from a stream of orders that contain its key and attributes.

    The streaming state holds the current version of each key, which is the version upserted.
    Each micro-batch writes only its own rows, as a patch.
    """

    def process_batch(warehouse: Layer, batch_df: DataFrame) -> None:
        with scratch_folder(warehouse.spark) as scratch_dir:
            updates_df, _ = run_in_parallel(
                warehouse.spark,
                lambda: materialize(batch_df, scratch_dir, warehouse.spark),
                lambda: adopt_initial_tables(warehouse, [dimension]),
            )
            upsert(warehouse, dimension, updates_df, clock(), sparse=True)

    current_df = current_versions(orders, dimension)
    return sink.start(
        f"{dimension.name}_upsert", current_df, process_batch, mode="update"
    )


def upsert_orders(
    source_rows: DataFrame, sink: Sink, clock: Clock = utc_now
) -> StreamingQuery:
    """Upsert the fact table from streamed 19-column rows, quarantining those with unresolved keys.

    All received order states are stored alongside the fact table, partitioned by month. Each
    micro-batch reads and rewrites only the partitions for its orders' creation months.
    """
    resolved = is_resolved()
    tables = (STREAMED_ORDER_STATES, UNRESOLVED_ORDERS)
    metrics = {"months": collect_order_months(resolved)}

    def process_batch(warehouse: Layer, batch_df: DataFrame) -> None:
        states_df = repartition_by_month(
            order_states(batch_df, warehouse), STREAMED_ORDER_STATES
        )
        write_result, _ = run_in_parallel(
            warehouse.spark,
            lambda: warehouse.append_split(states_df, resolved, *tables, metrics),
            lambda: adopt_initial_tables(warehouse, [ORDER]),
        )
        extent = BatchExtent(
            write_result.metrics["months"],
            write_result.row_counts[STREAMED_ORDER_STATES],
        )
        if extent.rows:
            keys_df = write_result.read().filter(resolved).select(*ORDER.key).distinct()
            history_df = warehouse.read(STREAMED_ORDER_STATES, extent.months)
            latest_df = _get_latest_states(history_df, keys_df, extent.rows)
            upsert(warehouse, ORDER, latest_df, clock(), extent=extent)

    return sink.start("order_upsert", source_rows, process_batch)


def _get_latest_states(
    history_df: DataFrame, keys_df: DataFrame, key_count: int
) -> DataFrame:
    """Return the latest order state for each key in `keys_df`, which must be deduplicated."""
    if fits_broadcast(key_count):
        return latest_states(
            join_on_key(history_df, F.broadcast(keys_df), ORDER.key, "left_semi")
        )
    # Both sides are already partitioned by the join key, so the join needs no extra shuffle.
    return latest_states(history_df).join(keys_df, list(ORDER.key))
