"""Per-source order volumes and row counts at each stage of the warehouse load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.entities import SOURCE_ORDER_KEY
from tallyloom.functions.columns import alias_columns, fingerprint_columns, sum_columns
from tallyloom.functions.dates import date_literal
from tallyloom.operators.joins import join_on_key, union_all
from tallyloom.sources.orders import (
    ALL_COLUMNS,
    SOURCES,
    Source,
    read_enriched_orders,
    has_complete_keys,
)
from tallyloom.sources.tables import read_table
from tallyloom.storage.scratch import materialize_observed

# A day is low-volume if its row count is below this fraction of the trailing average.
LOW_VOLUME_RATIO = 0.5
BASELINE_DAYS = 28

_ID_COLUMNS = ("order_id", "craftsman_id", "product_id", "customer_id")


def compute_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per source with counts at each stage, from raw orders to loadable keys."""
    raw_count_dfs = [
        read_table(spark, data_dir, source.orders).agg(
            F.lit(source.name).alias("source"), F.count("*").alias("order_rows")
        )
        for source in SOURCES
    ]
    key_counts_df = (
        union_all(read_enriched_orders(spark, data_dir, source) for source in SOURCES)
        .withColumns(
            {
                "complete": has_complete_keys(),
                "key": fingerprint_columns(SOURCE_ORDER_KEY),
            }
        )
        .groupBy(
            "source", "complete", "key", fingerprint_columns(ALL_COLUMNS).alias("row")
        )
        .agg(*sum_columns("copies"))
        .groupBy("source", "complete", "key")
        .agg(*sum_columns("copies"), F.count("*").alias("variants"))
    )
    totals = {
        "order_rows": F.sum("order_rows"),
        "unmatched_rows": F.count("missing"),
        "joined_rows": F.sum("copies"),
        "distinct_rows": F.sum("variants"),
        "null_key_rows": F.sum(F.when(~F.col("complete"), F.col("variants"))),
        "order_keys": F.count_if("complete"),
    }
    combined_df = union_all(
        [*raw_count_dfs, _find_unmatched_rows(spark, data_dir), key_counts_df]
    )
    return combined_df.groupBy("source").agg(*alias_columns(totals)).fillna(0)


def find_unmatched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders dropped by source lookup joins; `missing` names the failed lookup."""
    grouped = _find_unmatched_rows(spark, data_dir).groupBy(
        "source", *_ID_COLUMNS, "missing"
    )
    return grouped.agg(F.count("*").alias("row_count"))


def compute_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order rows per source and creation date, and compare with the trailing average.

    Every date from a source's first order to the latest order in any source gets a row, so a
    source that has stopped sending data is flagged as `is_quiet`.
    """
    day = F.col("order_created_date").alias("day")
    row_count = F.col("order_rows")
    orders_df = union_all(
        read_table(spark, data_dir, source.orders).select(
            F.lit(source.name).alias("source"), day
        )
        for source in SOURCES
    )
    counts_df = orders_df.groupBy("source", "day").count()
    counts_df, metrics = materialize_observed(counts_df, {"last": F.max("day")})

    days = F.explode(F.sequence("first", date_literal(metrics["last"]))).alias("day")
    calendar_df = (
        counts_df.groupBy("source")
        .agg(F.min("day").alias("first"))
        .select("source", days)
    )
    baseline_window = (
        Window.partitionBy("source").orderBy("day").rowsBetween(-BASELINE_DAYS, -1)
    )
    return (
        calendar_df.join(counts_df, ["source", "day"], "left")
        .select("source", "day", F.zeroifnull("count").alias("order_rows"))
        .withColumn("usual_rows", F.avg(row_count).over(baseline_window))
        .withColumn(
            "is_quiet", row_count < F.zeroifnull("usual_rows") * LOW_VOLUME_RATIO
        )
    )


def _find_unmatched_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    def find_unmatched(source: Source) -> DataFrame:
        orders_df = read_table(spark, data_dir, source.orders)
        missing_labels = []
        for lookup in source.partners:
            match_flag = f"has_{lookup.supplies}"
            keys_df = (
                read_table(spark, data_dir, lookup.table).select(*lookup.on).distinct()
            )
            orders_df = join_on_key(
                orders_df,
                keys_df.withColumn(match_flag, F.lit(True)),
                lookup.on,
                "left",
            )
            missing_labels.append(F.when(F.isnull(match_flag), lookup.supplies))
        missing_count = sum(label.isNotNull().cast("int") for label in missing_labels)
        missing = F.when(missing_count > 1, "both").otherwise(
            F.coalesce(*missing_labels)
        )
        return orders_df.filter(missing_count > 0).select(
            F.lit(source.name).alias("source"), *_ID_COLUMNS, missing.alias("missing")
        )

    return union_all(find_unmatched(source) for source in SOURCES if source.partners)
