"""Customer accounts from the warehouse and the acquired store."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.dates import date_literal
from tallyloom.schemas import D_CUSTOMER, EXT_CUSTOMERS
from tallyloom.sources.tables import read_table
from tallyloom.storage.layer import Layer

# Sentinel value that the source systems use for an unknown birthday.
PLACEHOLDER_BIRTHDAY = date(1900, 1, 1)


def read_accounts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the warehouse and acquired-store customer tables. The latter may contain duplicate ids."""
    return Layer(spark, data_dir).read(D_CUSTOMER), read_table(
        spark, data_dir, EXT_CUSTOMERS
    )


def birthday_or_null() -> Column:
    """Return the customer's birthday, or null for the placeholder, which must not count as a match."""
    return F.nullif("customer_birthday", date_literal(PLACEHOLDER_BIRTHDAY))
