"""A streaming sink that applies each micro-batch to a layer exactly once."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyloom.storage.layer import Layer

log = logging.getLogger(__name__)

ApplyBatch = Callable[[Layer, DataFrame], None]


@dataclass(frozen=True)
class Sink:
    """The target layer and trigger interval of a streaming query.

    With an `interval` such as "10 minutes" the query keeps running. Without one it processes all
    available data and stops; restarting it resumes from the checkpoint.
    """

    spark: SparkSession
    root: str
    initial: str | None = None
    interval: str | None = None

    def layer(self) -> Layer:
        """Open the layer at its latest commit."""
        return Layer(self.spark, self.root, self.initial)

    def start(
        self,
        name: str,
        stream_df: DataFrame,
        process_batch: ApplyBatch,
        mode: str = "append",
    ) -> StreamingQuery:
        """Start or resume the named query; `process_batch` writes each micro-batch to the layer."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.outputMode(mode)
            .option("checkpointLocation", f"{self.root.rstrip('/')}/_streams/{name}")
            .trigger(**trigger)
            .foreachBatch(
                lambda batch_df, batch_id: self.commit_batch(
                    name, batch_id, batch_df, process_batch
                )
            )
            .start()
        )

    def commit_batch(
        self, name: str, batch_id: int, batch_df: DataFrame, process_batch: ApplyBatch
    ) -> None:
        """Commit a micro-batch's changes atomically with its id, making replays idempotent."""
        layer = self.layer()
        property_key = f"last_batch_of_{name}"
        last_batch_id = layer.properties.get(property_key, -1)
        if batch_id not in (last_batch_id, last_batch_id + 1):
            raise RuntimeError(
                f"{name}: got batch {batch_id}, but {self.root} is at batch {last_batch_id}"
            )
        if batch_id == last_batch_id:
            # Spark stopped before checkpointing this batch and only saves its state if it is run.
            batch_df.write.format("noop").mode("append").save()
            return
        process_batch(layer, batch_df)
        layer.properties[property_key] = batch_id
        layer.commit()
        log.info("%s: committed batch %d", name, batch_id)
