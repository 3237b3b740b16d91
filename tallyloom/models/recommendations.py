"""Recommend craftsmen a customer has not ordered from, based on their preferred product type.

Craftsmen are ranked by distinct customer count, both per product type and overall; the `chart`
column identifies the ranking. Each customer's candidates come from the overall ranking and that of
their preferred type. The top N of each are taken, where N is the requested count plus the number of
craftsmen in that ranking the customer has already ordered from. This leaves enough new craftsmen,
and the candidate set scales with orders rather than customers times craftsmen. Each candidate is
then scored against both rankings, even if it is in the top N of only one.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.defaults import ORDER_CUTOFF
from tallyloom.functions.dates import date_literal
from tallyloom.operators.joins import join_on_key, join_on_id
from tallyloom.operators.merge import find_new_keys
from tallyloom.operators.ranking import max_per_group, top_n_per_group
from tallyloom.operators.sequences import with_sequence_columns
from tallyloom.sources.star import StarSchema
from tallyloom.storage.scratch import materialize

# Weight of the overall ranking, equivalent to this many known craftsmen in the preferred type.
OVERALL_WEIGHT = 2
# Wholesale customers need many candidate ranks; spread them across tasks in pages of this size.
PAGE_SIZE = 1000

_OVERALL_RANKING = "overall"


def craftsman_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = ORDER_CUTOFF
) -> DataFrame:
    """Recommend ten new craftsmen per customer, based on orders created before the cutoff."""
    orders = StarSchema.read(spark, data_dir).orders()
    return recommend(orders.filter(F.col("order_created_date") < date_literal(cutoff)))


def recommend(orders: DataFrame, count: int = 10) -> DataFrame:
    """Return the top `count` new craftsmen per customer in `orders`, with `place` and `score`."""
    pair_key = ["customer_id", "craftsman_id"]
    ranking_names = F.array(
        F.lit(_OVERALL_RANKING), F.concat(F.lit("type "), "product_type")
    )
    interactions = orders.select(*pair_key, F.explode(ranking_names).alias("chart"))
    interactions = materialize(interactions.filter(F.isnotnull("chart")).distinct())

    popularity = materialize(_build_popularity_rankings(interactions))
    customer_rankings = materialize(_get_customer_rankings(interactions))
    top_ranked = join_on_key(
        _explode_candidate_ranks(customer_rankings, count),
        popularity,
        ["chart", "place"],
    )
    known_pairs = interactions.filter(F.col("chart") == _OVERALL_RANKING)
    candidates = find_new_keys(
        top_ranked.select(*pair_key).distinct(), known_pairs, pair_key
    )
    weighted_candidates = join_on_id(candidates, customer_rankings, "customer_id")
    score_terms = join_on_key(
        weighted_candidates, popularity, ["chart", "craftsman_id"]
    )
    scores = score_terms.groupBy(*pair_key).agg(
        F.sum(F.col("weight") * F.col("share")).alias("score")
    )
    recommendations = top_n_per_group(
        scores, ["customer_id"], [F.desc("score"), "craftsman_id"], count
    )
    return recommendations.select("customer_id", "place", "craftsman_id", "score")


def _build_popularity_rankings(interactions: DataFrame) -> DataFrame:
    """Return each craftsman's rank (`place`) and `share` of the interactions in each ranking."""
    customer_counts = interactions.groupBy("chart", "craftsman_id").agg(
        F.count("*").alias("customers")
    )
    with_sort_key = customer_counts.withColumn("most_first", -F.col("customers"))
    ranked = with_sequence_columns(
        with_sort_key, ["chart"], ["most_first", "craftsman_id"]
    )
    totals = interactions.groupBy("chart").agg(F.count("*").alias("links"))
    return join_on_key(ranked, totals, ["chart"]).select(
        "chart",
        "place",
        "craftsman_id",
        (F.col("customers") / F.col("links")).alias("share"),
    )


def _get_customer_rankings(interactions: DataFrame) -> DataFrame:
    """Return each customer's two rankings, with the `known` craftsman count and `weight` of each."""
    known_counts = interactions.groupBy("customer_id", "chart").agg(
        F.count("*").alias("known")
    )
    known_counts = known_counts.withColumn(
        "is_overall", F.col("chart") == _OVERALL_RANKING
    )
    customer_rankings = max_per_group(
        known_counts, ["customer_id", "is_overall"], ["known", "chart"]
    )
    weight = F.when(F.col("is_overall"), OVERALL_WEIGHT).otherwise(F.col("known"))
    return customer_rankings.withColumn("weight", weight)


def _explode_candidate_ranks(customer_rankings: DataFrame, count: int) -> DataFrame:
    """Explode to one row per customer, ranking and candidate rank (`place`)."""
    max_rank = F.col("known") + count
    page_start = F.col("top_of_page")
    pages = customer_rankings.withColumn(
        "top_of_page", F.explode(F.sequence(F.lit(1), max_rank, F.lit(PAGE_SIZE)))
    )
    return pages.hint("rebalance", "customer_id", "top_of_page").select(
        "customer_id",
        "chart",
        F.explode(
            F.sequence(page_start, F.least(page_start + (PAGE_SIZE - 1), max_rank))
        ).alias("place"),
    )
