"""Monetary expressions. Amounts stay decimal throughout and are rounded once, half away from zero."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Split of an order's price between the net amount and the platform fee.
NET_SHARE = Decimal("0.9")
PLATFORM_SHARE = Decimal("0.1")

TOTAL_TYPE = "decimal(38,2)"


def total_or_zero(amount: Column | str) -> Column:
    """Cast a summed amount to the reporting type, replacing null with 0."""
    return F.zeroifnull(amount).cast(TOTAL_TYPE)


def net_amount(turnover: Column, data_type: str = TOTAL_TYPE) -> Column:
    """Return turnover net of the platform fee, rounded to cents; null if it overflows `data_type`."""
    return (turnover * NET_SHARE).try_cast(data_type)


def platform_fee(turnover: Column) -> Column:
    """Return the platform fee rounded to whole currency units. A plain cast would truncate it."""
    return F.round(turnover * PLATFORM_SHARE).try_cast("bigint")


def mean_price(turnover: Column, priced_order_count: Column, data_type: str) -> Column:
    """Return turnover per priced order, rounded to cents.

    The result is null if there are no priced orders or if it overflows `data_type`.

    `avg` keeps six decimal places, so double rounding can be off by a cent for groups of 10,000 or
    more orders. Dividing a lower-precision decimal keeps thirteen, enough for 100 billion orders.
    """
    return F.try_divide(turnover.cast("decimal(27,2)"), priced_order_count).try_cast(
        data_type
    )
