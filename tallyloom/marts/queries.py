"""Query entry points that run mart jobs against the warehouse in `data_dir`.

Jobs publish to `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`. The
returned rows are read back from the published output.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.defaults import LOAD_DATE, RUN_DATE, resolve_run_time
from tallyloom.marts.craftsman_report import CRAFTSMAN_MART
from tallyloom.marts.customer_report import CUSTOMER_MART
from tallyloom.marts.delta import get_delta_rows
from tallyloom.marts.export import export_orders
from tallyloom.marts.favourites import rank_craftsmen_by_popularity, get_top_craftsmen
from tallyloom.marts.impact import compute_change_impact, compute_refresh_workload
from tallyloom.marts.mart import bootstrap, describe_table
from tallyloom.marts.refresh import rebuild, refresh
from tallyloom.operators.joins import union_all
from tallyloom.schemas import CUSTOMER_REPORT, LOAD_DATES, ORDER_DETAIL
from tallyloom.sources.star import StarSchema
from tallyloom.storage.layer import Layer
from tallyloom.storage.scratch import new_scratch_path


def customer_report_full_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Build and return the monthly customer report from all orders."""
    marts = Layer(spark, output_dir or new_scratch_path(spark))
    run_date = resolve_run_time(run_date, RUN_DATE, output_dir)
    rebuild(marts, CUSTOMER_MART, StarSchema.read(spark, data_dir), run_date)
    return marts.read(CUSTOMER_REPORT)


def craftsman_report_full_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Build and return the monthly craftsman report from all orders."""
    marts = Layer(spark, output_dir or new_scratch_path(spark))
    run_date = resolve_run_time(run_date, RUN_DATE, output_dir)
    rebuild(marts, CRAFTSMAN_MART, StarSchema.read(spark, data_dir), run_date)
    return marts.read(CRAFTSMAN_MART.table).drop("id")


def mart_bootstrap(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Create, populate and reset a new mart, and return a summary of its tables at each stage."""
    marts = Layer(spark, new_scratch_path(spark))

    def describe_stage(stage: str) -> DataFrame:
        published = Layer(spark, marts.root)
        summaries = union_all(
            describe_table(published, table) for table in (CUSTOMER_REPORT, LOAD_DATES)
        )
        return summaries.select(F.lit(stage).alias("stage"), "*")

    bootstrap(marts, CUSTOMER_MART)
    after_create = describe_stage("created")
    refresh(marts, CUSTOMER_MART, StarSchema.read(spark, data_dir), run_date)
    after_refresh = describe_stage("filled")
    bootstrap(marts, CUSTOMER_MART, reset=True)
    return union_all([after_create, after_refresh, describe_stage("reset")])


def order_delta(
    spark: SparkSession, data_dir: str, load_date: date = LOAD_DATE
) -> DataFrame:
    """Return the orders whose fact or dimension rows changed since the load date."""
    return get_delta_rows(StarSchema.read(spark, data_dir), load_date)


def affected_customers(
    spark: SparkSession,
    data_dir: str,
    load_date: date = LOAD_DATE,
    mart_dir: str | None = None,
) -> DataFrame:
    """Return the new and existing customers the next refresh recomputes, with their workload."""
    report = Layer(spark, mart_dir).read(CUSTOMER_REPORT) if mart_dir else None
    return compute_refresh_workload(StarSchema.read(spark, data_dir), load_date, report)


def dimension_change_impact(
    spark: SparkSession, data_dir: str, load_date: date = LOAD_DATE
) -> DataFrame:
    """Count the orders and report rows that each changed dimension row adds to the next refresh."""
    return compute_change_impact(StarSchema.read(spark, data_dir), load_date)


def customer_craftsman_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's craftsmen, ranked by order count."""
    return rank_craftsmen_by_popularity(StarSchema.read(spark, data_dir))


def customer_top_craftsman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's top craftsman by order count."""
    return get_top_craftsmen(StarSchema.read(spark, data_dir))


def order_detail_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and return all orders as a denormalised table partitioned by month."""
    marts = Layer(spark, output_dir or new_scratch_path(spark))
    export_orders(marts, StarSchema.read(spark, data_dir))
    return marts.read(ORDER_DETAIL)
