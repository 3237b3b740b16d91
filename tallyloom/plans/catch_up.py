"""Process a backlog of warehouse changes as a series of smaller incremental refreshes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.defaults import MISSED_RUN_DATES
from tallyloom.functions.dates import date_literal
from tallyloom.marts.customer_report import CUSTOMER_MART
from tallyloom.marts.mart import Mart
from tallyloom.marts.refresh import refresh
from tallyloom.operators.joins import union_all
from tallyloom.sources.star import StarSchema
from tallyloom.storage.layer import Layer
from tallyloom.storage.scratch import new_scratch_path


def catch_up(
    mart_layer: Layer, mart: Mart, star: StarSchema, run_dates: Sequence[date]
) -> DataFrame:
    """Refresh the mart once per date, using only data loaded by that date, and return a run log.

    As with separate nightly runs, progress is tracked only through the stored load date watermark.
    """

    def run_refresh(run_date: date) -> DataFrame:
        result = refresh(mart_layer, mart, star.stamped_until(run_date), run_date)
        return mart_layer.read(mart.table).select(
            date_literal(run_date).alias("run_date"),
            date_literal(result.load_date_before).alias("load_date_before"),
            F.lit(result.delta_orders).cast("bigint").alias("delta_orders"),
            F.lit(result.delta_owners).cast("bigint").alias("delta_owners"),
            date_literal(result.load_date_written).alias("load_date_written"),
            F.count("*").alias("mart_rows"),
            F.zeroifnull(F.sum("count_order")).alias("mart_orders"),
        )

    return union_all([run_refresh(run_date) for run_date in sorted(run_dates)])


def customer_report_catch_up(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date] = MISSED_RUN_DATES
) -> DataFrame:
    """Build a new customer report through successive refreshes and return the run log."""
    mart_layer = Layer(spark, new_scratch_path(spark))
    run_log = catch_up(
        mart_layer, CUSTOMER_MART, StarSchema.read(spark, data_dir), run_dates
    )
    return run_log.withColumnRenamed("delta_owners", "delta_customers")
