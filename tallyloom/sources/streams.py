"""Structured Streaming sources for Parquet files arriving in a directory."""

from __future__ import annotations

from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallyloom.schemas import Table, to_ddl

STREAM_SETTINGS = {
    # These jobs accept arbitrarily late data, so state is never evicted and must be stored on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would require a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Lets a restarted query reuse the compiled code from its previous run.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_streaming_session(
    spark: SparkSession, state_partitions: int | None = None
) -> SparkSession:
    """Copy the session, defaulting to the RocksDB state store unless another is configured.

    The number of state partitions is fixed on a query's first run and defaults to the session's
    shuffle partition count, so size `state_partitions` for the expected state growth.
    """
    session = spark.newSession()
    settings = STREAM_SETTINGS | spark.conf.getAll
    for key, value in settings.items() - session.conf.getAll.items():
        # The settings may include application-level configs, which cannot be set per session.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    if state_partitions:
        session.conf.set("spark.sql.shuffle.partitions", state_partitions)
    return session


def read_stream(
    spark: SparkSession,
    input_dir: str,
    table: Table,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from `input_dir` and its subdirectories using the table's schema."""
    reader = spark.readStream.schema(to_ddl(table.columns)).option(
        "recursiveFileLookup", "true"
    )
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(input_dir)
