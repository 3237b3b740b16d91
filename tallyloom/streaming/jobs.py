"""Registry of streaming jobs and their input tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql.streaming import StreamingQuery

from tallyloom.entities import CUSTOMER
from tallyloom.marts.customer_report import CUSTOMER_MART
from tallyloom.schemas import F_ORDER
from tallyloom.sources.orders import EXTERNAL, SOURCE1, SOURCE2
from tallyloom.sources.streams import read_stream, build_streaming_session
from tallyloom.sources.tables import table_path
from tallyloom.streaming.monitors import track_load_activity, track_overdue_orders
from tallyloom.streaming.reports import maintain_mart
from tallyloom.streaming.sink import Sink
from tallyloom.streaming.staging import stage_external_orders, stage_source
from tallyloom.streaming.upserts import upsert_dimension, upsert_orders

# Each job is called with one stream per input table, followed by the sink.
STREAMS = {
    "source_staging": (SOURCE1.tables, partial(stage_source, source=SOURCE1.name)),
    "external_orders": (EXTERNAL.tables, stage_external_orders),
    "customer_upsert": (
        [SOURCE2.orders],
        partial(upsert_dimension, dimension=CUSTOMER),
    ),
    "order_upsert": (SOURCE1.tables, upsert_orders),
    "customer_report": ([F_ORDER], partial(maintain_mart, mart=CUSTOMER_MART)),
    "load_activity": ([F_ORDER], track_load_activity),
    "overdue_orders": (SOURCE1.tables, track_overdue_orders),
}


def start_stream(
    name: str,
    input_dir: str,
    sink: Sink,
    max_files_per_batch: int | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start or resume a job on the files that arrive in `<input_dir>/<table>.parquet/`."""
    tables, job = STREAMS[name]
    session = build_streaming_session(sink.spark, state_partitions)
    streams = [
        read_stream(session, table_path(input_dir, table), table, max_files_per_batch)
        for table in tables
    ]
    return job(*streams, sink)
