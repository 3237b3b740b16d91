"""Materialization of intermediate results as Parquet in the shared checkpoint directory.

A materialized result survives executor loss, is computed once however often it is read, and gives
the query planner accurate size statistics.
"""

from __future__ import annotations

import tempfile
from collections.abc import Mapping
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallyloom.functions.columns import alias_columns
from tallyloom.storage.files import Files, unique_path

# Names, addresses and descriptions compress much better with this codec than with Snappy.
COMPRESSION = "zstd"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory; only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the checkpoint directory, for output with no explicit destination."""
    return unique_path(get_checkpoint_dir(spark))


def scratch_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Create a temporary folder for materialized results, deleted when the `with` block exits."""
    checkpoint_dir = get_checkpoint_dir(spark)
    return Files(spark, checkpoint_dir).own_folder(checkpoint_dir)


def observe_metrics(
    rows: DataFrame, metrics: Mapping[str, Column]
) -> tuple[DataFrame, Observation]:
    """Attach aggregates that Spark computes during the write, without an extra pass."""
    observation = Observation()
    return rows.observe(observation, *alias_columns(metrics)), observation


def materialize(
    rows: DataFrame, folder: str | None = None, spark: SparkSession | None = None
) -> DataFrame:
    """Write `rows` to Parquet and read them back, in their own session or in `spark` if given.

    Without a `folder`, the files remain in the checkpoint directory, as the result is read lazily.
    Prefer another session for a stateful micro-batch: its own disables adaptive query execution.
    """
    spark = spark or rows.sparkSession
    path = unique_path(folder or get_checkpoint_dir(spark))
    rows.write.parquet(path, compression=COMPRESSION)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_observed(
    rows: DataFrame,
    metrics: Mapping[str, Column],
    folder: str | None = None,
    spark: SparkSession | None = None,
) -> tuple[DataFrame, dict]:
    """Materialize rows and return them with the values of the aggregates in `metrics`."""
    rows, observation = observe_metrics(rows, metrics)
    return materialize(rows, folder, spark), observation.get
