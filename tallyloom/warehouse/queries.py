"""Query entry points that run warehouse jobs on a directory of source and warehouse tables.

The tables in `data_dir` are read-only. Jobs write to `output_dir`, which defaults to a new
directory under `spark.checkpoint.dir`, and results are read back from the committed output. Jobs
that write load timestamps require an explicit `run_time` when `output_dir` is set.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.defaults import RUN_TIME, resolve_run_time
from tallyloom.entities import CRAFTSMAN, CUSTOMER, DIMENSIONS, ORDER, PRODUCT, Entity
from tallyloom.operators.joins import union_all
from tallyloom.schemas import STAGED_ORDERS, UNIFIED_SOURCE_ROWS
from tallyloom.sources.orders import (
    EXTERNAL,
    ORDER_COLUMNS,
    deduplicate_source_rows,
    read_source_rows,
)
from tallyloom.sources.star import StarSchema
from tallyloom.storage.layer import Layer
from tallyloom.storage.scratch import new_scratch_path
from tallyloom.warehouse.repair import repair_duplicates
from tallyloom.warehouse.review import compare_states, summarize_loaded_people
from tallyloom.warehouse.upsert import UpsertResult

RunTime = datetime | None

_ORDER_WITH_ATTRIBUTES = (
    "order_created_date",
    *ORDER.attributes,
    "load_dttm",
    *(name for dimension in DIMENSIONS for name in dimension.values),
)


def unified_source_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the staging table with deduplicated rows from all four sources in one schema."""
    staging = Layer(spark, output_dir or new_scratch_path(spark))
    staging.overwrite(
        UNIFIED_SOURCE_ROWS, deduplicate_source_rows(read_source_rows(spark, data_dir))
    )
    staging.commit()
    return staging.read(UNIFIED_SOURCE_ROWS)


def dimension_duplicate_repair(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: RunTime = None,
) -> DataFrame:
    """Deduplicate dimensions by natural key. Return the removed ids and their replacements."""
    output_dir, run_time = _resolve_output_and_run_time(spark, output_dir, run_time)
    return repair_duplicates(Layer(spark, output_dir, data_dir), run_time)


def _resolve_output_and_run_time(
    spark: SparkSession, output_dir: str | None, run_time: RunTime
) -> tuple[str, datetime]:
    return output_dir or new_scratch_path(spark), resolve_run_time(
        run_time, RUN_TIME, output_dir
    )


def _with_actions(result: UpsertResult) -> DataFrame:
    entity = result.entity
    prior_id = result.prior_id.alias("prior_id")
    return result.read().select(
        entity.id, prior_id, *entity.values, "load_dttm", "action"
    )
