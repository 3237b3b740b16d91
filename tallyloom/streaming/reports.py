"""Incremental refresh of a monthly mart from a stream of fact rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyloom.entities import DIMENSIONS
from tallyloom.marts.mart import Mart
from tallyloom.marts.publish import (
    record_initial_changes,
    recompute_entities,
    write_full_mart,
)
from tallyloom.operators.id_sets import build_id_set
from tallyloom.schemas import STREAMED_FACT
from tallyloom.sources.star import StarSchema
from tallyloom.storage.clustering import build_data_skipping_filter
from tallyloom.storage.layer import Layer
from tallyloom.streaming.sink import Sink


def maintain_mart(fact_df: DataFrame, sink: Sink, mart: Mart) -> StreamingQuery:
    """Recompute the entities affected by each micro-batch, using the warehouse at `sink.initial`.

    Every streamed row is a new order. A median or mode cannot be updated from the batch alone, so
    the orders are stored alongside the mart, sorted by customer, and committed with it.
    """

    def process_batch(marts: Layer, batch_df: DataFrame) -> None:
        marts.create_if_missing(*mart.tables)
        write_result = marts.append(STREAMED_FACT, batch_df)
        warehouse = Layer(marts.spark, marts.initial)
        star = StarSchema(
            marts.read(STREAMED_FACT), {d: warehouse.read(d.table) for d in DIMENSIONS}
        )
        if mart.is_empty(marts):
            record_initial_changes(
                marts, mart, write_full_mart(marts, mart, star).read()
            )
        else:
            ids_df = write_result.read().select(mart.owner.id).distinct()
            star = star.with_fact(
                star.fact.filter(build_data_skipping_filter(ids_df, mart.owner.id))
            )
            affected_ids = build_id_set(
                ids_df, mart.owner.id, write_result.row_counts[STREAMED_FACT]
            )
            recompute_entities(marts, mart, star, affected_ids)

    return sink.start(mart.table.name, fact_df, process_batch)
