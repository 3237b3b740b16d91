"""Erase customers' personal data while preserving their order history.

An erased customer keeps their id, orders and report rows, with personal attributes masked by
placeholders. Source rows that identify them are dropped from staging and quarantine, and their
hashed keys are added to a suppression list that applies to all later loads. Anyone who can guess a
name and email can check them against that list, so it needs the same protection as the warehouse.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.entities import CUSTOMER
from tallyloom.functions.columns import (
    all_not_null,
    sha256_columns,
    fill_nulls_with_zero,
)
from tallyloom.functions.dates import date_literal, timestamp_ntz_literal
from tallyloom.identity.accounts import PLACEHOLDER_BIRTHDAY
from tallyloom.marts.customer_report import CUSTOMER_MART
from tallyloom.operators.joins import (
    broadcast_if_small,
    join_on_key,
    join_on_id,
    union_all,
)
from tallyloom.operators.merge import find_new_keys
from tallyloom.schemas import (
    D_CUSTOMER,
    ERASED_CUSTOMERS,
    ERASURE_REQUESTS,
    F_ORDER,
    MERGED_ACCOUNTS,
    ORDER_DETAIL,
    SUPPRESSED_KEYS,
    UNRESOLVED_ORDERS,
    Table,
    to_ddl,
)
from tallyloom.storage.layer import Layer
from tallyloom.storage.months import month_partition
from tallyloom.warehouse.exclusions import exclude_erased_customers
from tallyloom.warehouse.upsert import adopt_initial_tables

ERASED = "erased"

# Tables that store customers by warehouse id. Any other table with customer data is staging.
_WAREHOUSE_ID_TABLES = (D_CUSTOMER, ORDER_DETAIL, *CUSTOMER_MART.destinations)
_CHANGE_TABLES = (CUSTOMER.changes, CUSTOMER_MART.changes)


@dataclass(frozen=True)
class ErasureResult:
    """The number of newly erased customers, and old run folders that may still hold their data.

    No commit references those folders any more. Erasure is complete once they are deleted, which is
    left to the storage system's cleanup: the library only deletes what it wrote in the same run.
    """

    erased_customers: int
    folders_to_delete: list[str]


def erase_customers(
    warehouse: Layer, requests: DataFrame, run_time: datetime, *other_layers: Layer
) -> ErasureResult:
    """Erase every account matching a requested name and email from the warehouse and its marts.

    A request for any account in a merged group erases the whole group. Requests with a null key
    column are ignored; unknown keys are still added to the suppression list. The operation is
    idempotent, and rerunning it completes an erasure that was interrupted between layers.
    """
    adopt_initial_tables(warehouse, [CUSTOMER])
    erased_count = _record_erasure_requests(
        warehouse, requests.select(*CUSTOMER.key).filter(all_not_null(CUSTOMER.key))
    )
    folders_to_delete = []
    for layer in (warehouse, *other_layers):
        _erase_from_layer(layer, warehouse, run_time)
        layer.commit()
        folders_to_delete += layer.discard_unused()
    return ErasureResult(erased_count, folders_to_delete)


def erasure_audit(warehouse: Layer, marts: Layer) -> DataFrame:
    """Return each customer with an `erased` flag and counts of orders and matching report rows."""
    customer_columns = ["customer_id", *CUSTOMER.values]
    erased = warehouse.read(ERASED_CUSTOMERS).withColumn("erased", F.lit(True))
    order_counts = (
        warehouse.read(F_ORDER)
        .groupBy("customer_id")
        .agg(F.count("*").alias("count_order"))
    )
    report_groups = marts.read(CUSTOMER_MART.table).groupBy(*customer_columns)
    return (
        warehouse.read(D_CUSTOMER)
        .join(erased, "customer_id", "left")
        .join(order_counts, "customer_id", "left")
        .join(
            report_groups.agg(F.count("*").alias("report_rows")),
            customer_columns,
            "left",
        )
        .withColumn("erased", F.isnotnull("erased"))
        .select(
            *customer_columns,
            "erased",
            *fill_nulls_with_zero("count_order", "report_rows"),
        )
    )


def _record_erasure_requests(warehouse: Layer, requests: DataFrame) -> int:
    """Record the ids to erase and the keys to suppress, and return the number of new ids."""
    accounts = warehouse.read(D_CUSTOMER)
    if warehouse.holds(MERGED_ACCOUNTS):
        merged = warehouse.read(MERGED_ACCOUNTS).withColumnRenamed(
            "kept_id", "customer_id"
        )
        accounts = union_all([accounts, merged])
    new_id_count = _append_new_rows(
        warehouse,
        ERASED_CUSTOMERS,
        join_on_key(accounts, requests, CUSTOMER.key, "semi"),
    )

    erased_accounts = join_on_id(
        accounts, warehouse.read(ERASED_CUSTOMERS), "customer_id", "semi"
    )
    keys = union_all([requests, erased_accounts.filter(all_not_null(CUSTOMER.key))])
    _append_new_rows(
        warehouse,
        SUPPRESSED_KEYS,
        keys.select(sha256_columns(CUSTOMER.key).alias("key_digest")),
    )
    return new_id_count


def _append_new_rows(warehouse: Layer, table: Table, df: DataFrame) -> int:
    warehouse.create_if_missing(table)
    columns = list(table.columns)
    new_rows = find_new_keys(
        df.select(*columns).distinct(), warehouse.read(table), columns
    )
    return warehouse.append(table, new_rows).row_counts[table]


def _erase_from_layer(layer: Layer, warehouse: Layer, run_time: datetime) -> None:
    erased_ids = warehouse.read(ERASED_CUSTOMERS)
    erased_ids = broadcast_if_small(erased_ids, erased_ids.count())
    for table in filter(layer.holds, _CHANGE_TABLES):
        layer.clear(table)
    for table in _WAREHOUSE_ID_TABLES:
        if layer.holds(table) or (layer is warehouse and table is D_CUSTOMER):
            _mask_erased_customers(layer, table, erased_ids, run_time)

    masked_tables = {table.name for table in _WAREHOUSE_ID_TABLES}
    for table in layer.tables:
        df = layer.read(table)
        if table.name == MERGED_ACCOUNTS.name:
            df = join_on_id(df, erased_ids.toDF("kept_id"), "kept_id", "anti")
        elif table.name == UNRESOLVED_ORDERS.name:
            df = df.withColumn("key", _unresolved_customer_key()).select("*", "key.*")
        if table.name not in masked_tables and set(CUSTOMER.key) <= set(df.columns):
            layer.overwrite(table, exclude_erased_customers(df, warehouse))


def _mask_erased_customers(
    layer: Layer, table: Table, erased_ids: DataFrame, run_time: datetime
) -> None:
    """Rewrite the month partitions that still contain unmasked rows for erased customers."""
    placeholders = {
        "customer_name": F.lit(ERASED),
        "customer_address": F.lit(ERASED),
        "customer_birthday": date_literal(PLACEHOLDER_BIRTHDAY),
        "customer_email": F.concat(
            F.lit(f"{ERASED}-"), F.col("customer_id").cast("string")
        ),
    }
    is_masked = F.col("customer_email").eqNullSafe(placeholders["customer_email"])
    if table is D_CUSTOMER:
        placeholders["load_dttm"] = timestamp_ntz_literal(run_time)

    def flag_rows_to_mask(df: DataFrame) -> DataFrame:
        joined = join_on_id(
            df, erased_ids.withColumn("listed", F.lit(True)), "customer_id", "left"
        )
        return joined.withColumn("is_due", F.col("listed") & ~is_masked)

    # Compact patches first: the rows they supersede are still in the data files.
    layer.fold_patches(table)
    months, needs_masking = None, F.col("is_due")
    if layer.holds(table):
        rows_to_mask = flag_rows_to_mask(layer.read(table)).filter(needs_masking)
        months = rows_to_mask.agg(F.collect_set(month_partition(table))).first()[0]
        if not months:
            return
    masked_columns = {
        c: F.when(needs_masking, value).otherwise(F.col(c))
        for c, value in placeholders.items()
    }
    masked = flag_rows_to_mask(layer.read(table, months)).withColumns(masked_columns)
    layer.clear(table, months)
    layer.append(table, masked)


def _unresolved_customer_key() -> Column:
    """Parse the customer key from an unresolved order's `unknown_keys`, if present."""
    key_json = F.regexp_substr("unknown_keys", F.lit(r'(?s)\{"customer_name":.*'))
    return F.from_json(key_json, to_ddl(ERASURE_REQUESTS.columns))
