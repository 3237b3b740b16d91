"""Craftsman popularity rankings and the top craftsman for each customer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.entities import CRAFTSMAN, CUSTOMER, PRODUCT
from tallyloom.operators.joins import join_on_key, join_on_id
from tallyloom.operators.ranking import max_per_group
from tallyloom.sources.star import StarSchema
from tallyloom.storage.scratch import materialize


def with_top_master(totals: DataFrame) -> DataFrame:
    """Return the by-duration totals with the customer's top craftsman name as `top_master`.

    Expects `aggregate_order_totals` output grouped by duration and by craftsman. A customer's
    by-duration rows all get rank 1 and the top craftsman gets rank 2. Spark applies the rank limit
    in each task before the shuffle, which avoids skew from wholesale customers with many craftsmen.
    """
    by_duration = F.col("by_duration")
    customer_window = Window.partitionBy("customer_id")
    count_desc = F.when(~by_duration, -F.col("count_order")).asc_nulls_first()
    return (
        totals.withColumn(
            "rank",
            F.dense_rank().over(
                customer_window.orderBy(count_desc, *_tie_break_columns())
            ),
        )
        .filter(F.col("rank") <= 2)
        .withColumn("top_master", F.max("craftsman_name").over(customer_window))
        .filter(by_duration)
    )


def with_top_master_from_counts(order_counts: DataFrame) -> DataFrame:
    """Add the top craftsman's name as `top_master`, given partial order counts per craftsman.

    Each customer's rows must fit in a single task.
    """
    pair_window = Window.partitionBy("customer_id", "craftsman_id", "craftsman_name")
    top_craftsman = F.min(F.struct(-F.col("_together"), *_tie_break_columns()))
    return (
        order_counts.withColumn("_together", F.sum("count_order").over(pair_window))
        .withColumn(
            "top_master",
            top_craftsman.over(Window.partitionBy("customer_id"))["craftsman_name"],
        )
        .drop("_together")
    )


def get_top_craftsmen(star: StarSchema) -> DataFrame:
    """Return each customer's top craftsman, the pair's order count and how many craftsmen tie."""
    count_groups = (
        _count_orders_by_customer_craftsman(star)
        .groupBy("customer_id", "count_craftsman")
        .agg(
            F.count("*").alias("tied_craftsmen"),
            F.min(F.struct(*_tie_break_columns())).alias("pick"),
        )
    )
    top_craftsmen = max_per_group(
        count_groups, ["customer_id"], ["count_craftsman", "tied_craftsmen", "pick"]
    )
    return star.known(top_craftsmen, CUSTOMER).select(
        "customer_id",
        "pick.craftsman_id",
        F.col("pick.craftsman_name").alias("top_master"),
        "count_craftsman",
        "tied_craftsmen",
    )


def rank_craftsmen_by_popularity(star: StarSchema) -> DataFrame:
    """Rank each customer's craftsmen by order count. Ties share a rank.

    A wholesale customer may order from most craftsmen, too many rows for one window partition.
    Ranks are computed per distinct count instead: n orders yield fewer than sqrt(2n) such counts.
    """
    pair_counts = materialize(_count_orders_by_customer_craftsman(star))
    group_keys = ["customer_id", "count_craftsman"]
    count_groups = pair_counts.groupBy(*group_keys).agg(F.count("*").alias("tied"))

    customer_window = Window.partitionBy("customer_id")
    tie_count = F.col("tied")
    preceding_count = (
        F.sum(tie_count).over(customer_window.orderBy(F.desc("count_craftsman")))
        - tie_count
    )
    ranks = count_groups.select(
        *group_keys,
        F.sum(tie_count * F.col("count_craftsman"))
        .over(customer_window)
        .alias("customer_orders"),
        (preceding_count + 1).alias("popularity_rank"),
    )
    return join_on_key(pair_counts, star.known(ranks, CUSTOMER), group_keys).select(
        "customer_id",
        "craftsman_id",
        "craftsman_name",
        "count_craftsman",
        "customer_orders",
        "popularity_rank",
    )


def _count_orders_by_customer_craftsman(star: StarSchema) -> DataFrame:
    """Count orders per customer and craftsman. Names are added afterwards to join fewer rows."""
    pair_counts = (
        join_on_id(star.fact, star.dimension(PRODUCT), "product_id")
        .groupBy("customer_id", "craftsman_id")
        .agg(F.count("*").alias("count_craftsman"))
    )
    craftsman_names = star.dimensions[CRAFTSMAN].select(
        "craftsman_id", "craftsman_name"
    )
    return join_on_id(pair_counts, craftsman_names, "craftsman_id")


def _tie_break_columns() -> list[Column | str]:
    """Return the sort keys for tied craftsmen: non-null names first, then the lowest id."""
    return [F.isnull("craftsman_name"), "craftsman_id", "craftsman_name"]
