"""Approximate distinct counts using HyperLogLog (HLL) sketches, which can be stored and merged."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers: at most 16 KB per sketch, and a standard error of about 0.8%.
REGISTER_BITS = 14


def distinct_sketch(column: Column | str) -> Column:
    """Aggregate the non-null values of a bigint column into an HLL sketch."""
    return F.hll_sketch_agg(column, REGISTER_BITS)
