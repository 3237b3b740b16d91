"""Cluster accounts that are transitively linked by email, or by name and birthday."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.text import trim_and_lower
from tallyloom.identity.accounts import read_accounts, birthday_or_null
from tallyloom.operators.components import connected_components
from tallyloom.operators.joins import join_on_key, union_all


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every warehouse and external account with its cluster's representative and size.

    The representative is chosen by preferring warehouse accounts, then the lowest id.
    """
    warehouse, external = read_accounts(spark, data_dir)
    accounts = union_all(
        [
            _with_node_id(warehouse, external=False),
            _with_node_id(external, external=True),
        ]
    )
    components = cluster_accounts(accounts)
    clusters = components.groupBy("component").agg(
        F.min("node").alias("first"), F.count("*").alias("size")
    )
    node = F.col("node")
    representative = F.coalesce("first", "node")
    return (
        accounts.select(node)
        .distinct()
        .join(join_on_key(components, clusters, ["component"]), "node", "left")
        .select(
            _account_source(node).alias("origin"),
            node["customer_id"].alias("customer_id"),
            _account_source(representative).alias("cluster_origin"),
            representative["customer_id"].alias("cluster_id"),
            F.coalesce("size", F.lit(1)).alias("cluster_size"),
        )
    )


def cluster_accounts(accounts: DataFrame) -> DataFrame:
    """Return the connected `component` of each linked account, identified by its `node` column."""
    return connected_components(_build_edges(accounts))


def _with_node_id(accounts: DataFrame, external: bool) -> DataFrame:
    return accounts.withColumn(
        "node", F.struct(F.lit(external).alias("external"), "customer_id")
    )


def _account_source(node: Column) -> Column:
    return F.when(node["external"], "external").otherwise("warehouse")


def _build_edges(accounts: DataFrame) -> DataFrame:
    """Link each account to the smallest node sharing a match key, giving O(n) edges, not O(n^2)."""
    email_key = F.concat(F.lit("email "), trim_and_lower("customer_email"))
    birthday_name_key = F.concat(
        F.lit("born "), birthday_or_null(), F.lit(" "), trim_and_lower("customer_name")
    )
    match_keys = accounts.select(
        "node", F.explode(F.array(email_key, birthday_name_key)).alias("trait")
    )
    match_keys = match_keys.filter(F.isnotnull("trait"))
    shared_keys = (
        match_keys.groupBy("trait")
        .agg(F.min("node").alias("first"), F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    return (
        join_on_key(match_keys, shared_keys, ["trait"])
        .select("node", "first")
        .toDF("a", "b")
    )
