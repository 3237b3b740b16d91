"""Predicates on `order_status`. Matching is exact: 'Done' and 'done ' do not match 'done'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Statuses in lifecycle order. Sources may also send statuses not listed here.
STATUS_LIFECYCLE = ("created", "in progress", "delivery", "done")


def has_status(*statuses: str) -> Column:
    """Return true if the status is in `statuses`, or null if the status is null."""
    return F.col("order_status").isin(*statuses)


def is_open() -> Column:
    """Return true for lifecycle statuses before 'done'."""
    return has_status(*STATUS_LIFECYCLE[:-1])


def is_done() -> Column:
    """Return true for 'done'. For a null status, both this predicate and its negation are null."""
    return has_status("done")


def status_rank() -> Column:
    """Return the 1-based lifecycle rank of the status, or 0 if it is null or unknown."""
    return F.zeroifnull(
        F.array_position(F.lit(list(STATUS_LIFECYCLE)), F.col("order_status"))
    )


def status_from_rank(rank: Column) -> Column:
    """Return the status with the given lifecycle rank; the inverse of `status_rank`."""
    return F.get(F.lit(list(STATUS_LIFECYCLE)), rank.cast("int") - 1)
