"""Permanently merge each person's duplicate warehouse accounts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.entities import CUSTOMER
from tallyloom.functions.columns import all_not_null
from tallyloom.identity.clusters import cluster_accounts
from tallyloom.operators.joins import join_on_id
from tallyloom.schemas import D_CUSTOMER, MERGED_ACCOUNTS
from tallyloom.storage.layer import Layer
from tallyloom.warehouse.repair import merge_dimension_rows


def merge_accounts(warehouse: Layer, run_time: datetime) -> int:
    """Merge each identity cluster into one account, and return the number of accounts removed.

    The survivor is the lowest id among rows without nulls, falling back to the lowest id overall.
    It is left unchanged and inherits the duplicates' orders. Their ids and keys are mapped to it,
    so later loads assign it their new orders instead of reinserting them. This is a single commit;
    the next mart refresh recomputes the survivors and drops the duplicates' rows.
    """
    appended = warehouse.append(
        MERGED_ACCOUNTS, _build_merge_mapping(warehouse.read(D_CUSTOMER))
    )
    table_name = F.lit(D_CUSTOMER.name).alias("table_name")
    merge_dimension_rows(
        warehouse, appended.read().select(table_name, "removed_id", "kept_id"), run_time
    )
    warehouse.commit()
    return appended.row_counts[MERGED_ACCOUNTS]


def with_account_counts(df: DataFrame, warehouse: Layer) -> DataFrame:
    """Add `account_count`: the number of accounts merged into each `customer_id`, plus itself."""
    merged_counts = warehouse.read(MERGED_ACCOUNTS).groupBy("kept_id").count()
    joined = join_on_id(
        df, merged_counts.toDF("customer_id", "absorbed"), "customer_id", "left"
    )
    return joined.select(
        *df.columns, (F.zeroifnull("absorbed") + 1).alias("account_count")
    )


def _build_merge_mapping(customers: DataFrame) -> DataFrame:
    accounts = customers.withColumn("node", F.col("customer_id"))
    members = accounts.join(cluster_accounts(accounts), "node")
    survivor = F.min(F.struct(~all_not_null(CUSTOMER.values), "node"))["node"]
    survivors = members.groupBy("component").agg(survivor.alias("kept_id"))
    return (
        join_on_id(members, survivors, "component")
        .filter(F.col("node") != F.col("kept_id"))
        .select(F.col("node").alias("removed_id"), "kept_id", *CUSTOMER.key)
    )
