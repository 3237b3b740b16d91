"""Craftsman rankings by monthly sales and by PageRank over shared customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.entities import CRAFTSMAN
from tallyloom.functions.dates import format_year_month
from tallyloom.functions.money import total_or_zero
from tallyloom.operators.pagerank import compute_pagerank
from tallyloom.operators.ranking import top_n_per_group
from tallyloom.sources.star import StarSchema


def top_craftsmen_by_month(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return the top craftsmen by order count per month and product type, with their order share.

    Each group's total is carried as an extra row that sorts first, so orders are scanned once and
    only the group's top rows are shuffled to a single task.
    """
    star = StarSchema.read(spark, data_dir)
    group_cols = ["order_month", "product_type"]
    sales = (
        star.orders()
        .groupBy(*group_cols, "craftsman_id", "customer_id")
        .agg(F.count("*").alias("orders"), F.sum("product_price").alias("price"))
        .groupingSets(
            [[*group_cols, "craftsman_id"], group_cols], *group_cols, "craftsman_id"
        )
        .agg(
            F.sum("orders").alias("count_order"),
            total_or_zero(F.sum("price")).alias("turnover"),
            F.count("*").alias("count_customer"),
        )
    )
    order_by = [
        F.isnotnull("craftsman_id"),
        F.desc("count_order"),
        F.desc("turnover"),
        "craftsman_id",
    ]
    group_order_count = F.max("count_order").over(Window.partitionBy(*group_cols))
    return (
        top_n_per_group(sales, group_cols, order_by, top_n + 1)
        .withColumn("order_share", F.col("count_order") / group_order_count)
        .join(star.dimensions[CRAFTSMAN], "craftsman_id")
        .select(
            format_year_month("order_month").alias("report_period"),
            "product_type",
            (F.col("place") - 1).alias("place"),
            "craftsman_id",
            "craftsman_name",
            "count_order",
            "turnover",
            "count_customer",
            "order_share",
        )
    )


def craftsman_network_rank(
    spark: SparkSession, data_dir: str, damping: float = 0.85, tolerance: float = 1e-6
) -> DataFrame:
    """Compute each craftsman's PageRank in the shared-customer graph. Scores have a mean of 1.

    Customer-craftsman edges are deduplicated, so a bulk buyer cannot inflate a craftsman's score
    with repeat orders.
    """
    orders = StarSchema.read(spark, data_dir).orders()
    edges = orders.select("craftsman_id", "customer_id").distinct().toDF("node", "via")
    return compute_pagerank(edges, damping, tolerance).toDF(
        "craftsman_id", "count_customer", "score"
    )
